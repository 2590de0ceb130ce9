"""Executor-side computation of word shingle sets, MinHash half-keys and exact Jaccard matches."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from searchtrail.llm.arrays import (
    mix64,
    nest,
    counts_to_offsets,
    flag_run_starts,
    random_bits,
    concat_ranges,
    sequence_hashes,
    unnest,
)
from searchtrail.llm.text import Texts, Words, text_slices

Batches = Iterator[pa.RecordBatch]

SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, half_keys array<long>"
)
SHINGLE_SETS_SCHEMA = "doc_id long, shingles array<long>"
LINKS_SCHEMA = "doc_id long, partner long"

_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the count per text."""
    words = Words.of([text.lower() for text in texts])
    counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    lengths = np.repeat(np.minimum(words.counts, length), counts)
    shingles = sequence_hashes(
        words.hashes(), concat_ranges(words.offsets[:-1], counts), lengths
    )
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    row_indices = np.repeat(np.arange(len(texts)), counts)
    is_distinct = flag_run_starts(row_indices, shingles)
    return shingles[is_distinct], np.bincount(
        row_indices[is_distinct], minlength=len(texts)
    )


def sets(length: int, batches: Batches) -> Batches:
    """Convert batches of `doc_id` and `text` to shingle sets (`SHINGLE_SETS_SCHEMA`)."""
    for rows, texts in text_slices(batches):
        shingles, counts = shingle_sets(texts, length)
        shingle_lists = nest(shingles.view(np.int64), counts)
        yield pa.record_batch({"doc_id": rows["doc_id"], "shingles": shingle_lists})


def signatures(
    length: int, half_keys: int, minhashes: int, batches: Batches
) -> Batches:
    """Convert batches of `doc_id` and `text` to MinHash signatures (`SIGNATURES_SCHEMA`).

    Each half-key is a hash of its index and `minhashes` MinHash values. An empty set has none.
    """
    multipliers = random_bits(np.arange(half_keys), minhashes).astype(np.uint32) | 1
    for rows, texts in text_slices(batches):
        shingles, counts = shingle_sets(texts, length)
        offsets = counts_to_offsets(counts)
        starts = offsets[:-1][counts > 0]
        shingles32 = shingles.astype(np.uint32)
        keys = np.repeat(random_bits(0, half_keys)[:, None], len(starts), axis=1)
        for key, permutations in zip(keys, multipliers, strict=True):
            for multiplier in permutations:
                key[:] = mix64(
                    key + np.minimum.reduceat(shingles32 * multiplier, starts)
                )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": counts,
                "fingerprint": digests,
                "half_keys": nest(
                    keys.T.ravel().view(np.int64), (counts > 0) * half_keys
                ),
            }
        )


def find_tile_links(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare the shingle sets of a tile's `low` and `high` blocks by exact Jaccard similarity.

    Returns at most one link (`LINKS_SCHEMA`) per document. The links form the same connected
    components as the full set of similar pairs.
    """
    ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    roots = np.arange(len(ids))
    if len(left) and len(right):
        sides = [unnest(tile["shingles"].take(rows)) for rows in (left, right)]
        n_shared = _count_shared_shingles(*sides)
        n_union = (
            np.add.outer(*(np.bincount(row_indices) for row_indices, _ in sides))
            - n_shared
        )
        src, dst = np.nonzero(
            n_shared * threshold.denominator >= n_union * threshold.numerator
        )
        roots = _find_component_roots(len(ids), left[src], right[dst])
    is_linked = ids != ids[roots]
    return pa.table({"doc_id": ids[is_linked], "partner": ids[roots][is_linked]})


def _count_shared_shingles(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compute the intersection size of each (left, right) set pair via incidence matrices."""
    shared = np.intersect1d(left[1], right[1])

    def iter_incidence_blocks(
        row_indices: np.ndarray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        order = np.flatnonzero(np.isin(shingles, shared))
        order = order[np.argsort(shingles[order])]
        col_indices = np.searchsorted(shared, shingles[order])
        for start in range(0, len(shared), _SHINGLE_BATCH_SIZE):
            width = min(_SHINGLE_BATCH_SIZE, len(shared) - start)
            entries = slice(*np.searchsorted(col_indices, [start, start + width]))
            matrix = np.zeros((row_indices[-1] + 1, width), np.float32)
            matrix[row_indices[order[entries]], col_indices[entries] - start] = 1
            yield matrix

    n_shared = np.zeros((left[0][-1] + 1, right[0][-1] + 1), np.int64)
    for left_block, right_block in zip(
        iter_incidence_blocks(*left), iter_incidence_blocks(*right), strict=True
    ):
        n_shared += (left_block @ right_block.T).astype(np.int64)
    return n_shared


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using vectorized union-find."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
