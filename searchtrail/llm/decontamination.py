"""Detect benchmark contamination in documents, including lightly edited copies of items.

An item-length window slides over each document one word at a time. LSH keys are sampled from each
window's CGK embedding. Windows that share a key with an item become candidates, which are verified
by exact edit distance.

Embedding is the expensive step, so an n-gram count filter first prunes windows that cannot match
any item of their length: those with fewer indexed word n-grams than the allowed edits must leave
intact. Items longer than `WINDOW_WORDS` are indexed as multiple parts, at least one of which must
be within the edit rate, and are verified in full.

The benchmark is broadcast in blocks of bounded size. The corpus is read once per block and is
never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.llm.arrays import merge_spans, concat_ranges, sequence_hashes
from searchtrail.llm.cgk import (
    PADDING,
    WindowTable,
    allowed_edits,
    find_closest_passage,
)
from searchtrail.llm.shipping import load_shared_value, shipped
from searchtrail.llm.text import Texts, Words, text_slices
from searchtrail.workspace import snapshot

WINDOW_WORDS = 64

_MATCH_COLUMNS = ("doc_id", "item_id", "item_words", "edit_distance", "end_word")
# Minimum size counted per item: its keys use about as much memory as this many bytes of long items.
_MIN_ITEM_BYTES = 200
_SLICE_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 2048


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """Return each matching (document, benchmark item) pair with its closest passage.

    Texts are tokenized into case-folded alphanumeric words, ignoring punctuation and whitespace.
    Texts that are null or have no words never match. Rows with duplicate or null ids are all
    searched and reported under that id; other columns are ignored. Ties in edit distance are
    broken by the earliest end offset.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        benchmark: DataFrame with `item_id` and `text` columns.
        edit_rate: Maximum word insertions, deletions and substitutions per word of the item.
        recall: Target recall for passages with the maximum number of edits at random positions.
            Recall is higher for closer passages, and exact matches are always found.
        block_bytes: Approximate size of the benchmark text indexed and broadcast per block.

    Returns:
        A DataFrame with `doc_id`, `item_id`, `item_words`, the exact `edit_distance`, and
        `end_word`, the passage's exclusive end offset in the document, in words.
    """
    if not (0 <= edit_rate < 0.5 and 0 < recall < 1):
        raise ValueError("need 0 <= edit_rate < 0.5 and 0 < recall < 1")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("binary")
    ).distinct()
    item_bytes = F.greatest(F.length("text"), F.lit(_MIN_ITEM_BYTES))
    num_blocks = ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        ids, item_texts = (
            block.filter(F.col("text").isNotNull()).toArrow().to_pydict().values()
        )
        index = _ItemIndex(ids, item_texts, edit_rate, recall)
        with shipped(documents.sparkSession, index) as shared:
            return snapshot(texts.mapInArrow(partial(_search_batches, shared), schema))

    matches = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    closest = F.min(F.struct("edit_distance", "end_word", "item_words")).alias(
        "closest"
    )
    best_matches = matches.groupBy("doc_id", "item_id").agg(closest)
    return best_matches.select("doc_id", "item_id", "closest.*").select(*_MATCH_COLUMNS)


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = load_shared_value(shared)
    for rows, texts in text_slices(batches, _SLICE_BYTES):
        ids = rows["doc_id"].to_pylist()
        matches = [(ids[row], *match) for row, *match in index.matches(texts)]
        if matches:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*matches, strict=True)
            ]
            yield pa.record_batch(columns, list(_MATCH_COLUMNS))


class _NgramFilter:
    """Lookup from fixed-length word n-grams to the widths of the indexed parts containing them."""

    def __init__(
        self, length: int, hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ):
        counts = widths - length + 1
        ngrams = sequence_hashes(hashes, concat_ranges(starts, counts), length)
        self.length = length
        self.grams, indices = np.unique(ngrams, return_inverse=True)
        self.widths = np.zeros(len(self.grams), np.uint64)
        np.bitwise_or.at(
            self.widths, indices, 1 << np.repeat(widths - 1, counts).astype(np.uint64)
        )
        # A hash-prefix lookup table (load factor at most 1/16) avoids most binary searches.
        self.shift = 60 - len(self.grams).bit_length()
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[self.grams >> self.shift] = True

    def known(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and part-width bitmask of each n-gram found in the index."""
        starts = words.window_starts(self.length)
        ngrams = sequence_hashes(hashes, starts, self.length)
        candidates = np.flatnonzero(
            self.occupied[(ngrams >> self.shift).view(np.int64)]
        )
        indices = np.searchsorted(self.grams, ngrams[candidates]).clip(
            max=len(self.grams) - 1
        )
        is_match = self.grams[indices] == ngrams[candidates]
        return starts[candidates[is_match]], self.widths[indices[is_match]]


class _ItemIndex:
    """Index of items split into parts of at most `WINDOW_WORDS`, with one LSH table per width."""

    def __init__(
        self, ids: list[int | None], texts: Texts, edit_rate: float, recall: float
    ):
        words = Words.normalized(texts)
        self.ids, self.edit_rate = ids, edit_rate
        self.symbols = words.hashes()
        self.offsets = words.offsets
        starts_by_width = defaultdict(list)
        for start, stop in pairwise(self.offsets.tolist()):
            num_parts = ceil((stop - start) / WINDOW_WORDS)
            boundaries = [
                start + (stop - start) * part // num_parts for part in range(num_parts)
            ]
            for part_start, part_stop in pairwise([*boundaries, stop]):
                starts_by_width[part_stop - part_start].append(part_start)
        self.part_starts = {
            width: np.array(starts) for width, starts in starts_by_width.items()
        }
        self.tables = {
            width: WindowTable.of(
                self.symbols[starts[:, None] + np.arange(width)],
                self._edits(width),
                recall,
            )
            for width, starts in self.part_starts.items()
        }
        parts_by_ngram_length = defaultdict(list)
        for width, starts in starts_by_width.items():
            parts_by_ngram_length[self._gram_length(width)] += [
                (start, width) for start in starts
            ]
        self.filters = [
            _NgramFilter(length, self.symbols, *np.array(parts).T)
            for length, parts in parts_by_ngram_length.items()
        ]

    def _edits(self, num_words: int) -> int:
        return allowed_edits(num_words, self.edit_rate)

    def _gram_length(self, width: int) -> int:
        """Return the largest n, up to 3, for which the allowed edits must leave an n-gram intact."""
        return min(3, width // (self._edits(width) + 1))

    def matches(self, texts: Texts) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield the row index, item id, item length, edit distance and end offset of each match."""
        words = Words.normalized(texts)
        hashes = words.hashes()
        regions = list(self._candidate_regions(words, hashes))
        if not regions:
            return
        merged = merge_spans(*map(np.concatenate, zip(*regions, strict=True)))
        for pair_key, start, stop in zip(
            *(column.tolist() for column in merged), strict=True
        ):
            row, item_index = divmod(pair_key, len(self.ids))
            item = self.symbols[
                self.offsets[item_index] : self.offsets[item_index + 1]
            ].tolist()
            distance, end = find_closest_passage(item, hashes[start:stop].tolist())
            if distance <= self._edits(len(item)):
                yield row, self.ids[item_index], len(
                    item
                ), distance, start + end - words.offsets[row]

    def _candidate_regions(self, words: Words, hashes: np.ndarray) -> Iterator[tuple]:
        """Yield spans that could contain the full item for each window-to-part LSH collision."""
        ngram_hits = {
            lookup.length: lookup.known(words, hashes) for lookup in self.filters
        }
        for width, table in self.tables.items():
            positions, masks = ngram_hits[self._gram_length(width)]
            candidates = self._possible_windows(
                words, positions[masks >> width - 1 & 1 == 1], width
            )
            for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
                starts = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                rows = words.text_of(starts)
                word_indices = starts[:, None] + np.arange(width)
                in_bounds = word_indices < words.offsets[rows + 1, None]
                windows = np.where(
                    in_bounds, hashes.take(word_indices, mode="clip"), PADDING
                )
                hits, parts = table.collisions(windows)
                rows = rows[hits]
                part_starts = self.part_starts[width][parts]
                item_indices = np.searchsorted(self.offsets, part_starts, "right") - 1
                lengths = self.offsets[item_indices + 1] - self.offsets[item_indices]
                aligned_starts = starts[hits] - (
                    part_starts - self.offsets[item_indices]
                )
                margin = width + np.ceil(lengths * self.edit_rate).astype(np.int64)
                yield (
                    rows * len(self.ids) + item_indices,
                    np.maximum(aligned_starts - margin, words.offsets[rows]),
                    np.minimum(
                        aligned_starts + lengths + margin, words.offsets[rows + 1]
                    ),
                )

    def _possible_windows(
        self, words: Words, positions: np.ndarray, width: int
    ) -> np.ndarray:
        """Return window starts that pass the n-gram count filter, given hits at `positions`."""
        max_edits = self._edits(width)
        n = self._gram_length(width)
        min_hits = width - n + 1 - n * max_edits
        max_offset = width + max_edits - n
        last_hits = positions[min_hits - 1 :]
        in_range = np.flatnonzero(last_hits - positions[: len(last_hits)] <= max_offset)
        first_hits = positions[in_range]
        last_hits = last_hits[in_range]
        rows = words.text_of(last_hits)
        min_starts = np.maximum(last_hits - max_offset, words.offsets[rows])
        valid = min_starts <= first_hits
        _, starts, stops = merge_spans(
            rows[valid], min_starts[valid], first_hits[valid] + 1
        )
        return concat_ranges(starts, stops - starts)
