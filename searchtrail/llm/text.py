"""Executor-side text utilities: size-bounded column slices, word splitting and word hashing.

Texts are processed as UTF-8 bytes, and nulls are treated as empty strings.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from searchtrail.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges

SLICE_BYTES = 1 << 20

Texts = list[bytes]


def _iter_slices(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, Texts]]:
    column = column.cast(pa.large_binary())
    offsets = counts_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield start, [text or b"" for text in column[start:stop].to_pylist()]
        start = stop


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield batch slices and their `text` values, with at most `max_bytes` of text per slice.

    A text that exceeds the limit gets its own slice.
    """
    for batch in batches:
        for start, texts in _iter_slices(batch["text"], max_bytes):
            yield batch.slice(start, len(texts)), texts


def apply_text_udf(
    func: Callable[[Iterator[Texts]], Iterator[pa.Array]],
    column: str,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to each task's text slices. It must yield one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts for batch in batches for _, texts in _iter_slices(batch, max_bytes)
        )

    # Marked nondeterministic only so the optimizer won't copy the UDF into each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.col(column).cast("binary")
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace and indexed as one flat sequence.

    Attributes:
        data: Concatenated bytes of all texts, padded with spaces.
        starts: Start offset of each word in `data`.
        stops: Exclusive end offset of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
        origins: Start offset of each text in `data`.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split texts into words without normalization."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        origins = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, origins), origins)

    @classmethod
    def normalized(cls, texts: Texts) -> "Words":
        """Split texts into case-folded runs of letters, marks and digits."""
        code_points, offsets = folded_code_points(texts, "LMN")
        casefolded = code_points.tobytes().decode("utf-32-le")
        return cls.of(
            [
                casefolded[start:stop].encode()
                for start, stop in pairwise(offsets.tolist())
            ]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, built by summing the hashes of its 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            remaining_bytes = (stops - starts).view(np.uint64)
            return mix64(
                (chunks[starts] << 64 - 8 * np.minimum(remaining_bytes, 8))
                + remaining_bytes * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.stops)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        starts = self.starts[long_words]
        stops = self.stops[long_words]
        tail_counts = (stops - starts - 1) // 8
        tail_hashes = hash_chunks(
            np.repeat(starts, tail_counts) + 8 * concat_ranges(1, tail_counts),
            np.repeat(stops, tail_counts),
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, counts_to_offsets(tail_counts)[:-1])
        )
        return hashes


def folded_code_points(texts: Texts, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, case-folded code points of all texts and each text's offset.

    Each text is padded with a space at both ends. Characters outside the given major Unicode
    `categories` are replaced with spaces.
    """
    casefolded = [f" {text.decode(errors='replace').casefold()} " for text in texts]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), ord(" "), "<u4")
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = code_point
    return lookup_table[code_points], counts_to_offsets(
        [len(text) for text in casefolded]
    )
