"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue.
For any two copies of a window, some shift smaller than the period puts both on cover positions.
They therefore share an anchor: `window - period + 1` words starting at a cover position in each.

1. Hash and match anchors at cover positions only, about a fifth of all words.
2. Extend each shared anchor to the full windows around it, grouped into strides of several windows.
   Stride boundaries are content-defined, so duplicate passages produce matching strides.
3. Match individual windows only for strides not found in an earlier document. The windows of a
   long passage are thus shuffled once, regardless of how many duplicates it has.
4. Remove each window from every document except the first one that contains it.

Matching needs no self-join. Each task deduplicates every slice of its texts locally and emits one
occurrence per hash, so even a passage found in a third of the corpus does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchtrail.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    mix64,
    nest,
    flag_run_starts,
    concat_ranges,
    sequence_hashes,
    unnest,
)
from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.text import Texts, Words, text_slices

Batches = Iterator[pa.RecordBatch]
# Parallel arrays with each span's row index and its start and stop positions within that row.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

# `run` bit-packs a range of positions: its length minus one, its 32-bit start, and a matched flag
# in the lowest bit. For runs already flagged as matched, `hash` is only a partitioning salt.
_OCCURRENCES_SCHEMA = "hash long, check int, doc_id long, run long"
_POSITION_BITS = 32
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
)
_LOCAL_DEDUP_BYTES = 4 << 20
_SEARCHED_PERIODS = 32
_MEAN_STRIDE_WINDOWS = 16


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small set of residues whose differences give every residue modulo `period`."""
    if period > _SEARCHED_PERIODS:
        step = isqrt(period - 1) + 1
        multiples = (multiple % period for multiple in range(step, period + step, step))
        return tuple(sorted({*range(step), *multiples}))
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization, using 96-bit hashes of
    whole windows. Duplicates are detected on the input text, and passages repeated only within a
    single document are kept.

    Null, empty and short texts are returned unchanged. Rows with a null id are dropped, and rows
    with the same id are deduplicated, keeping the greatest text. Other columns are preserved
    unless their name collides with an added column.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        window: Minimum length, in words, of a passage to remove.
        period: Period of the difference cover, at most `window`. A longer period hashes fewer but
            shorter anchors; it does not affect the result.

    Returns:
        The documents with the remaining `text` (whitespace preserved), plus `n_words` before
        removal, `n_removed`, and the `removed` spans as zero-based, half-open word ranges.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window length")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    # All four steps reuse this shuffle. The deterministic sort order ensures that a retried task
    # produces the same slices, and so resolves the same occurrences, as its first attempt.
    texts_df = (
        deduplicate_by_id(documents.drop(*added_schema.names))
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    hash_window = Window.partitionBy("hash", "check")
    is_shared = F.count("*").over(hash_window) > 1
    is_duplicate = F.min("doc_id").over(hash_window) < F.col("doc_id")
    is_matched = F.col("run") % 2 == 1

    cover = np.isin(np.arange(period), difference_cover(period))
    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, window - period + 1, cover), _OCCURRENCES_SCHEMA
    )
    anchored_df = _with_runs(
        texts_df, _flag_matched_runs(anchors_df, is_shared).filter(is_matched), "inner"
    )

    strides_df = anchored_df.mapInArrow(
        partial(_emit_strides, window, period), _OCCURRENCES_SCHEMA
    )
    extended_df = _with_runs(
        texts_df, _flag_matched_runs(strides_df, is_duplicate), "inner"
    )

    windows_df = extended_df.mapInArrow(
        partial(_emit_windows, window), _OCCURRENCES_SCHEMA
    )
    flagged_df = _with_runs(
        texts_df,
        _flag_matched_runs(windows_df, is_duplicate).filter(is_matched),
        "left",
    )
    return flagged_df.mapInArrow(
        partial(_remove_matched_passages, window),
        StructType([*texts_df.schema, *added_schema]),
    )


def _flag_matched_runs(occurrences_df: DataFrame, condition: Column) -> DataFrame:
    return occurrences_df.select(
        "doc_id", F.col("run").bitwiseOR(condition.cast("long")).alias("run")
    )


def _with_runs(texts_df: DataFrame, runs_df: DataFrame, how: str) -> DataFrame:
    """Join each document to its runs, reusing the reserved name `removed` to avoid collisions."""
    runs_by_doc_df = runs_df.groupBy("doc_id").agg(
        F.collect_list("run").alias("removed")
    )
    return texts_df.join(runs_by_doc_df.hint("merge"), "doc_id", how).select(
        texts_df["*"], "removed"
    )


def _pack_runs(starts: np.ndarray, counts: np.ndarray, matched: bool) -> np.ndarray:
    return 2 * ((counts - 1 << _POSITION_BITS) + starts) + matched


def _unpack_runs(batch: pa.RecordBatch, matched: bool = True) -> Spans:
    """Unpack either the matched or the unmatched runs added by `_with_runs`."""
    row_indices, packed = unnest(batch["removed"])
    mask = packed % 2 == matched
    lengths_minus_one, starts = np.divmod(packed[mask] // 2, 1 << _POSITION_BITS)
    return row_indices[mask], starts, starts + lengths_minus_one + 1


def _emit_anchors(length: int, cover: np.ndarray, batches: Batches) -> Batches:
    for batch, texts in text_slices(batches, _LOCAL_DEDUP_BYTES):
        words = Words.of(texts)
        positions = concat_ranges(0, np.maximum(words.counts - length + 1, 0))
        starts = words.window_starts(length)[cover[positions % len(cover)]]
        hashes = sequence_hashes(words.hashes(), starts, length)
        order = np.argsort(hashes, kind="stable")
        is_first = flag_run_starts(hashes[order])
        distinct = np.sort(order[is_first])
        shared = order[~(is_first & np.roll(is_first, -1))]
        # An anchor hash collision only costs an extra extension, so no check hash is needed.
        yield _unresolved_occurrences(
            batch,
            _to_spans(words, starts[distinct]),
            hashes[distinct],
            np.zeros(len(distinct), np.int32),
        )
        yield _resolved_occurrences(
            batch, _to_spans(words, starts[shared]), gap=len(cover) - 1
        )


def _emit_strides(window: int, period: int, batches: Batches) -> Batches:
    for batch, texts in text_slices(batches, _LOCAL_DEDUP_BYTES):
        words = Words.of(texts)
        row_indices, run_starts, run_stops = _unpack_runs(batch)
        row_indices, run_starts, run_stops = merge_spans(
            row_indices, np.maximum(run_starts - period + 1, 0), run_stops
        )
        run_stops = np.minimum(run_stops, words.counts[row_indices] - window + 1)
        starts = concat_ranges(
            words.offsets[row_indices] + run_starts,
            np.maximum(run_stops - run_starts, 0),
        )
        word_hashes = words.hashes()
        is_after_gap = flag_run_starts(
            words.text_of(starts), starts - np.arange(len(starts))
        )
        is_content_boundary = (
            sequence_hashes(word_hashes, starts, window) % _MEAN_STRIDE_WINDOWS == 0
        )
        boundaries = np.flatnonzero(is_after_gap | is_content_boundary)
        counts = np.diff(boundaries, append=len(starts))
        yield from _deduplicate_runs(
            batch, words, word_hashes, starts[boundaries], counts, window
        )


def _emit_windows(window: int, batches: Batches) -> Batches:
    for batch, texts in text_slices(batches, _LOCAL_DEDUP_BYTES):
        words = Words.of(texts)
        row_indices, run_starts, run_stops = merge_spans(
            *_unpack_runs(batch, matched=False)
        )
        starts = concat_ranges(
            words.offsets[row_indices] + run_starts, run_stops - run_starts
        )
        yield from _deduplicate_runs(
            batch, words, words.hashes(), starts, np.ones_like(starts), window
        )
        yield _resolved_occurrences(batch, _unpack_runs(batch))


def _deduplicate_runs(
    batch: pa.RecordBatch,
    words: Words,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    window: int,
) -> Batches:
    """Emit each distinct run of `counts` windows, and flag copies in later documents as matched."""
    lengths = counts + window - 1
    hashes = sequence_hashes(word_hashes, starts, lengths)
    checks = sequence_hashes(word_hashes, starts, lengths, seed=1).astype(np.int32)
    # Rows are sorted by id, so a stable sort puts each run's earliest document first.
    order = np.argsort(hashes, kind="stable")
    is_first = flag_run_starts(hashes[order], checks[order])
    row_indices = words.text_of(starts)[order]
    duplicates = order[row_indices != row_indices[is_first][np.cumsum(is_first) - 1]]
    # Restore text order so that ids and positions compress better in the shuffle.
    distinct = np.sort(order[is_first])
    yield _unresolved_occurrences(
        batch,
        _to_spans(words, starts[distinct], counts[distinct]),
        hashes[distinct],
        checks[distinct],
    )
    yield _resolved_occurrences(
        batch, _to_spans(words, starts[duplicates], counts[duplicates])
    )


def _to_spans(words: Words, starts: np.ndarray, counts: np.ndarray | int = 1) -> Spans:
    row_indices = words.text_of(starts)
    positions = starts - words.offsets[row_indices]
    return row_indices, positions, positions + counts


def _unresolved_occurrences(
    batch: pa.RecordBatch, spans: Spans, hashes: np.ndarray, checks: np.ndarray
) -> pa.RecordBatch:
    row_indices, starts, stops = spans
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    return _build_occurrence_batch(
        hashes, checks, doc_ids, _pack_runs(starts, stops - starts, matched=False)
    )


def _resolved_occurrences(
    batch: pa.RecordBatch, spans: Spans, gap: int = 0
) -> pa.RecordBatch:
    row_indices, starts, stops = merge_spans(*spans, gap)
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    salts = mix64(doc_ids.view(np.uint64) * GOLDEN_GAMMA + starts.view(np.uint64))
    runs = _pack_runs(starts, stops - starts, matched=True)
    return _build_occurrence_batch(
        salts, np.zeros(len(doc_ids), np.int32), doc_ids, runs
    )


def _build_occurrence_batch(
    hashes: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray, runs: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "hash": hashes.view(np.int64),
        "check": checks,
        "doc_id": doc_ids,
        "run": runs,
    }
    return pa.record_batch(columns)


def _remove_matched_passages(window: int, batches: Batches) -> Batches:
    for batch, texts in text_slices(batches):
        words = Words.of(texts)
        row_indices, starts, stops = _find_spans_to_remove(batch, words, window)
        cleaned_texts = _remove_spans(texts, words, row_indices, starts, stops)
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        cleaned_texts = pa.array(cleaned_texts, pa.large_binary(), mask=null_mask).view(
            pa.large_string()
        )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        columns = {
            name: batch[name] for name in batch.schema.names if name != "removed"
        }
        yield pa.record_batch(
            columns
            | {
                "text": cleaned_texts.cast(batch["text"].type),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    row_indices, stops - starts, len(texts)
                ).astype(np.int64),
                "removed": nest(spans, np.bincount(row_indices, minlength=len(texts))),
            }
        )


def _find_spans_to_remove(batch: pa.RecordBatch, words: Words, window: int) -> Spans:
    """Return spans covering the matched windows and their repeats within the same text.

    Local deduplication emits only one of those repeats, so the others are recovered here.
    """
    row_indices, run_starts, run_stops = _unpack_runs(batch)
    matched_starts = concat_ranges(
        words.offsets[row_indices] + run_starts, run_stops - run_starts
    )
    affected_rows = np.unique(row_indices)
    starts = concat_ranges(
        words.offsets[affected_rows], words.counts[affected_rows] - window + 1
    )
    row_indices = words.text_of(starts)
    hashes = (
        sequence_hashes(words.hashes(), starts, window)
        + row_indices.view(np.uint64) * GOLDEN_GAMMA
    )
    is_duplicate = np.isin(hashes, hashes[np.searchsorted(starts, matched_starts)])
    row_indices = row_indices[is_duplicate]
    positions = starts[is_duplicate] - words.offsets[row_indices]
    return merge_spans(row_indices, positions, positions + window)


def _remove_spans(
    texts: Texts,
    words: Words,
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Texts:
    """Remove each span and its trailing whitespace, or its leading whitespace if it ends a text."""
    segments: dict[int, list[bytes]] = {}
    cursors: dict[int, int] = {}
    word_counts = words.counts
    for row_index, start, stop in zip(
        row_indices.tolist(), starts.tolist(), stops.tolist(), strict=True
    ):
        word_offset = words.offsets[row_index]
        byte_offset = words.origins[row_index]
        segment = texts[row_index][
            cursors.get(row_index, 0) : words.starts[word_offset + start] - byte_offset
        ]
        at_end = stop == word_counts[row_index]
        segments.setdefault(row_index, []).append(
            segment.rstrip() if at_end else segment
        )
        cursors[row_index] = (
            len(texts[row_index])
            if at_end
            else words.starts[word_offset + stop] - byte_offset
        )
    return [
        b"".join([*segments[row], text[cursors[row] :]]) if row in segments else text
        for row, text in enumerate(texts)
    ]
