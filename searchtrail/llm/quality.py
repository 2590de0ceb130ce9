"""Compression-based text quality scoring.

One zstandard dictionary is trained on good text and one on bad text. A text's compression advantage
is the number of bytes the good dictionary saves over the bad one, per input byte. The whole text is
compressed in short, independent pieces, because a long input would otherwise soon match against its
own earlier content instead of the dictionary.

Isotonic regression calibrates the advantage to a probability. Single-piece texts use a separate
curve: zero advantage is uninformative for a few words, but indicates low quality in a long text.
Dictionaries overfit their training data, so calibration uses two-fold cross-fitting: each fold is
scored with the other fold's dictionaries. New texts use the mean advantage across both folds.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.text import Texts, apply_text_udf
from searchtrail.operators.ranking import top_per_group
from searchtrail.workspace import broadcast_if_small, snapshot

PIECE_BYTES = 256

_FOLDS = (0, 1)
_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 112_640
# The dictionary trainer rejects smaller inputs, so small samples are repeated to reach this size.
_MIN_TRAINING_BYTES = 16 * PIECE_BYTES
_CALIBRATION_BINS = 500

# Advantages in ascending order, and the corresponding probabilities.
CalibrationCurve = tuple[tuple[float, ...], tuple[float, ...]]


@dataclass(frozen=True)
class QualityModel:
    """A (bad, good) dictionary pair per fold, and calibration curves for short and long texts."""

    dictionaries: tuple[tuple[bytes, bytes], ...] = field(repr=False)
    short_curve: CalibrationCurve
    long_curve: CalibrationCurve


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    dictionary_pieces: int = 8_000,
) -> QualityModel:
    """Train the dictionaries and calibration curves on a bounded sample of labelled documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with
    multiple labels gets the lowest. Documents are deduplicated by id, keeping the greatest text. A
    class with no text gets no dictionary; if there are no labels, every text scores 0.5.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        labels: DataFrame with `doc_id` and `quality` (1 for good, 0 for bad).
        sample_rows: Maximum number of labelled rows to train on, sampled by id hash.
        dictionary_pieces: Maximum number of text pieces used to train each dictionary.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    # Assign folds by text hash so that duplicates land in the same fold.
    sample = snapshot(
        texts.join(broadcast_if_small(sampled_labels), "doc_id").select(
            F.col("text").cast("binary"),
            "quality",
            F.pmod(F.xxhash64("text"), F.lit(len(_FOLDS))).alias("fold"),
        )
    )
    dictionaries = _train_dictionaries(sample, dictionary_pieces)
    out_of_fold_scores = [
        sample.filter(F.col("fold") != fold).withColumn(
            "advantage", _compression_advantage(pair)
        )
        for fold, pair in zip(_FOLDS, dictionaries, strict=True)
    ]
    is_long = F.zeroifnull(F.length("text")) > PIECE_BYTES
    bins = sorted(
        reduce(DataFrame.union, out_of_fold_scores)
        .groupBy(
            is_long, F.round(F.col("advantage") * _CALIBRATION_BINS) / _CALIBRATION_BINS
        )
        .agg(F.sum("quality"), F.count("*"))
        .collect()
    )
    short_bins, long_bins = (
        [row[1:] for row in bins if row[0] == flag] for flag in (False, True)
    )
    return QualityModel(
        dictionaries,
        *map(_fit_isotonic_curve, (short_bins or long_bins, long_bins or short_bins)),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is good, and its compression `advantage`.

    A null or empty text is treated as short, with advantage 0. All rows are preserved and no
    shuffle is needed. Existing `score` and `advantage` columns are overwritten.
    """
    score_struct = apply_text_udf(
        partial(_score_slices, model), "text", "score double, advantage double"
    )
    return documents.withColumn("score", score_struct).withColumns(
        {name: F.col("score")[name] for name in ("score", "advantage")}
    )


def _train_dictionaries(
    sample: DataFrame, max_pieces: int
) -> tuple[tuple[bytes, bytes], ...]:
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_BYTES))
    pieces = (
        sample.filter(F.length("text") > 0)
        .select("fold", "quality", F.transform(starts, _text_piece).alias("piece"))
        .withColumn("piece", F.explode("piece"))
        .distinct()
    )
    sampled_pieces = top_per_group(
        pieces, ["fold", "quality"], [F.xxhash64("piece")], max_pieces, "rank"
    )
    rows = sorted(sampled_pieces.collect(), key=lambda row: row.rank)

    def train(fold: int, quality: int) -> bytes:
        texts = [
            bytes(row.piece)
            for row in rows
            if (row.fold, row.quality) == (fold, quality)
        ]
        if not texts:
            return b""
        texts *= ceil(_MIN_TRAINING_BYTES / sum(map(len, texts)))
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, texts, k=200, d=6, level=_COMPRESSION_LEVEL
        )
        return dictionary.as_bytes()

    return tuple((train(fold, 0), train(fold, 1)) for fold in _FOLDS)


def _text_piece(start: Column) -> Column:
    return F.substring("text", start, PIECE_BYTES)


def _fit_isotonic_curve(bins: Sequence[tuple[float, int, int]]) -> CalibrationCurve:
    """Fit a curve to (advantage, good count, row count) bins using pool adjacent violators."""
    pools: list[np.ndarray] = []
    for advantage, n_good, n_rows in bins:
        pool = np.array([advantage * n_rows, n_good, n_rows])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return (0.0,), (0.5,)
    advantage_sums, n_good, n_rows = np.array(pools).T
    # Apply Laplace smoothing so that a finite sample never yields a probability of exactly 0 or 1.
    probabilities = (n_good / n_rows * n_rows.sum() + 1) / (n_rows.sum() + 2)
    return tuple((advantage_sums / n_rows).tolist()), tuple(probabilities.tolist())


def _compression_advantage(dictionary_pair: tuple[bytes, bytes]) -> Column:
    def compute_advantages(slices: Iterator[Texts]) -> Iterator[pa.Array]:
        return map(pa.array, map(_make_advantage_fn([dictionary_pair]), slices))

    return apply_text_udf(compute_advantages, "text", "double")


def _make_advantage_fn(
    dictionaries: Sequence[tuple[bytes, bytes]],
) -> Callable[[Texts], np.ndarray]:
    """Return a function that computes each text's mean advantage across the dictionary pairs."""
    compressors = [
        [_make_compressor(content).compress for content in pair]
        for pair in dictionaries
    ]

    def compute_advantage(text: bytes) -> float:
        pieces = [
            text[start : start + PIECE_BYTES]
            for start in range(0, len(text), PIECE_BYTES)
        ]
        bytes_saved = sum(
            sum(map(len, map(compress_bad, pieces)))
            - sum(map(len, map(compress_good, pieces)))
            for compress_bad, compress_good in compressors
        )
        return bytes_saved / len(compressors) / max(len(text), 1)

    return lambda texts: np.fromiter(map(compute_advantage, texts), np.float64)


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)


def _score_slices(model: QualityModel, slices: Iterator[Texts]) -> Iterator[pa.Array]:
    advantage_fn = _make_advantage_fn(model.dictionaries)
    curves = (model.long_curve, model.short_curve)
    for texts in slices:
        advantages, is_long = advantage_fn(texts), [
            len(text) > PIECE_BYTES for text in texts
        ]
        scores = np.where(is_long, *(np.interp(advantages, *curve) for curve in curves))
        yield pa.StructArray.from_arrays([scores, advantages], ["score", "advantage"])
