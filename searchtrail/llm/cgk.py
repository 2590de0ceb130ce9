"""Find word sequences within a small edit distance using CGK embedding and sampling.

The embedding is a random walk over a sequence: each step emits the current word, then advances or
stays based on a hash of the step and the word. Two walks misaligned by an edit tend to realign,
so a small edit distance maps to a small Hamming distance. A few sampled steps of a walk then form
a locality-sensitive hashing (LSH) key. See Chakraborty, Goldenberg and Koucký, "Streaming
Algorithms for Embedding and Computing Edit Distance in the Low Distance Regime" (2016).

Sequences are arrays of 64-bit word hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from searchtrail.llm.arrays import mix64, random_bits, concat_ranges

PADDING = np.uint64(0)

_KEYS_PER_WALK = 4
_STEPS_PER_KEY = 3
_WINDOW_BATCH_SIZE = 128
_MAX_WALKS = 512


def allowed_edits(num_words: int, edit_rate: float) -> int:
    """Return the maximum number of edits allowed for a sequence of `num_words` words."""
    return int(num_words * edit_rate + 1e-9)


def sample_lsh_keys(windows: np.ndarray, num_walks: int) -> np.ndarray:
    """Embed each row `num_walks` times and return sampled LSH keys, indexed by (walk, key, row).

    A walk averages two steps per word, so only that many steps are computed and sampled.
    """
    num_rows, width = windows.shape
    seeds = np.arange(num_walks)
    multipliers = random_bits(3 * seeds, 2 * width) | 1
    draws = random_bits(3 * seeds + 1, _KEYS_PER_WALK * 2 * width)
    sampled_steps = draws.reshape(num_walks, _KEYS_PER_WALK, -1).argsort()[
        ..., :_STEPS_PER_KEY
    ]
    keys = np.repeat(
        random_bits(3 * seeds + 2, _KEYS_PER_WALK)[..., None], num_rows, axis=2
    )
    for batch_start in range(0, num_rows, _WINDOW_BATCH_SIZE):
        rows = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        embedded = _embed(windows[rows], multipliers)
        for steps in np.moveaxis(sampled_steps, 2, 0):
            keys[..., rows] = mix64(keys[..., rows] + embedded[steps, seeds[:, None]])
    return keys


def _embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the word emitted at each step of each walk, indexed by (step, walk, row)."""
    num_walks, num_steps = multipliers.shape
    padded = np.full((len(windows), num_steps), PADDING)
    padded[:, : windows.shape[1]] = windows
    positions = np.tile(np.arange(len(windows)) * num_steps, (num_walks, 1))
    embedded = np.empty((num_steps, num_walks, len(windows)), np.uint64)
    for step, multiplier in enumerate(multipliers.T[..., None]):
        embedded[step] = padded.take(positions)
        positions += (embedded[step] * multiplier >> 63).view(np.int64)
    return embedded


def estimate_required_walks(width: int, num_edits: int, recall: float) -> int:
    """Estimate the walks needed to reach `recall` by simulating `num_edits` edits per window."""
    if not num_edits:
        return 1
    rng = np.random.default_rng(width)
    num_trials = max(200, round(4 / (1 - recall)))
    originals = rng.integers(1, 2**64, (num_trials, width + num_edits), np.uint64)
    edited = originals
    positions = np.arange(width + num_edits)
    # Apply each row's edits from right to left so that they affect different words.
    edit_positions = np.sort(rng.random((num_trials, width)).argsort()[:, :num_edits])[
        :, ::-1
    ]
    for edit_position in edit_positions.T[..., None]:
        # A shift of -1 inserts a word, 0 substitutes one and 1 deletes one.
        shift = rng.integers(-1, 2, (num_trials, 1))
        source_positions = (positions + shift * (positions >= edit_position)).clip(
            0, positions[-1]
        )
        new_words = rng.integers(1, 2**64, (num_trials, 1), np.uint64)
        shifted = np.take_along_axis(edited, source_positions, axis=1)
        edited = np.where(
            (positions == edit_position) & (shift < 1), new_words, shifted
        )
    num_walks = 32
    while num_walks <= _MAX_WALKS:
        matches = sample_lsh_keys(originals[:, :width], num_walks) == sample_lsh_keys(
            edited[:, :width], num_walks
        )
        cumulative_recall = np.logical_or.accumulate(matches.any(axis=1)).mean(axis=1)
        if cumulative_recall[-1] >= recall:
            return int(np.searchsorted(cumulative_recall, recall)) + 1
        num_walks *= 2
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach this recall; lower it or the edit rate"
    )


@dataclass(frozen=True)
class WindowTable:
    """LSH index of equal-width sequences, stored as sorted keys and their source row indices."""

    walks: int
    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sequences: np.ndarray, max_edits: int, recall: float) -> "WindowTable":
        """Index the rows of `sequences` with enough walks to reach the target recall."""
        num_walks = estimate_required_walks(sequences.shape[1], max_edits, recall)
        keys = sample_lsh_keys(sequences, num_walks).ravel()
        order = np.argsort(keys)
        return cls(num_walks, keys[order], (order % len(sequences)).astype(np.int32))

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window row, indexed row) pairs that share an LSH key."""
        keys = sample_lsh_keys(windows, self.walks).ravel()
        bucket_starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        bucket_sizes = (
            np.searchsorted(self.keys, keys[hits], "right") - bucket_starts[hits]
        )
        rows = self.rows[concat_ranges(bucket_starts[hits], bucket_sizes)]
        pairs = np.unique(
            np.repeat(hits % len(windows), bucket_sizes) * len(self.keys) + rows
        )
        return np.divmod(pairs, len(self.keys))


def find_closest_passage(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of `words` closest to `pattern`.

    Uses the bit-parallel dynamic programming algorithm of Myers (1999), which encodes each column
    of the distance matrix as bit vectors of positive and negative vertical deltas.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for stop, word in enumerate(words, 1):
        match_or_neg = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, stop
    return best
