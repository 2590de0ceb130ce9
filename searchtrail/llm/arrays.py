"""Hashing and ragged-array steps that the operators use inside their tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_bits(seeds: np.ndarray | int, count: int) -> np.ndarray:
    """Return `count` random 64-bit values for each seed, the same on every machine."""
    origins = mix64(np.asarray(seeds, np.uint64)[..., None])
    return mix64(origins + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sequence_hashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Hash stretches of 64-bit symbols, in constant time each. Seeds give independent hashes."""
    base = int(random_bits(seed, 1)[0]) | 1
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(symbols), pow(base, -1, 2**64), np.uint64))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=sums[1:])
    return mix64((sums[starts + lengths] - sums[starts]) * inverse_powers[starts])


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return where each of consecutive groups starts, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.asarray(counts, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the row before in any column, and the first row."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each group that overlap or lie at most `gap` apart, and sort them.

    Groups and bounds are not negative. Returns the groups, starts and stops of the united spans.
    """
    if not len(groups):
        return groups, starts, stops
    stride = int(stops.max()) + gap + 1
    shift = groups.astype(np.int64) * stride
    starts = np.sort(starts + shift)
    stops = np.sort(stops + shift)
    breaks = starts[1:] > stops[:-1] + gap
    starts = starts[np.append(True, breaks)]
    stops = stops[np.append(breaks, True)]
    return starts // stride, starts % stride, stops % stride


def unnest(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row number and the value of every element of a list column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy()


def nest(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut `values` into a list column with `counts` elements per row."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
