"""Language identification with hyperdimensional profiles.

Each letter is assigned a random sign vector. A trigram's vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text's profile is the sum
(bundling) of its trigram vectors, and a language's prototype is the sum of its text profiles. Texts
are classified by the prototype with the highest cosine similarity. See Joshi, Halseth and Kanerva,
"Language Geometry Using Random Indexing" (2016).

Each trigram is weighted by the bit length of its count, so repeated words cannot dominate a
profile. All sums are integers, which makes results independent of partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.llm.arrays import flag_run_starts, random_bits
from searchtrail.llm.text import Texts, folded_code_points, apply_text_udf, text_slices

UNDETERMINED = "und"

_NGRAM_SIZE = 3
# Texts and distinct trigrams per matrix product; together they bound a task's memory.
_TEXT_BATCH_SIZE = 64
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model: `languages` in alphabetical order, with one row of `prototypes` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that a text of unseen trigrams rarely exceeds (three sigma)."""
        return 3 / self.prototypes.shape[1] ** 0.5


def fit_language_profiles(
    documents: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per `lang` by summing the profiles of its `text` values.

    Rows with a null language are ignored, texts without letters contribute nothing, and duplicate
    rows are counted each time. Each task emits one vector per language, and the fitted model also
    holds one per language.

    Args:
        documents: DataFrame with `text` and `lang` columns.
        dimensions: Vector length, a multiple of 64. Higher values improve accuracy on short texts.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError(
            f"dimensions must be a multiple of 64, at least {64 * _NGRAM_SIZE}"
        )
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    )
    sums = (
        labelled.filter(F.col("lang").isNotNull())
        .mapInArrow(
            partial(_sum_profiles_by_language, dimensions),
            "lang string, profile array<long>",
        )
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    languages = tuple(sums["lang"].unique().to_pylist())
    return LanguageProfiles(languages, sums["value"].to_numpy().reshape(-1, dimensions))


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity to its prototype, clipped at 0.

    Reads only the `text` column, in full, and needs no shuffle. Null texts and texts without
    letters get `und` with score 0, as do all texts if the model has no languages. Ties go to the
    first language. All rows are preserved, and existing `lang_pred` and `score` columns are
    overwritten.
    """
    prediction = apply_text_udf(
        partial(_classify_slices, profiles), "text", "lang_pred string, score double"
    )
    return documents.withColumn("score", prediction).withColumns(
        {name: F.col("score")[name] for name in ("lang_pred", "score")}
    )


def _sum_profiles_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch, texts in text_slices(batches):
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            chunk = slice(start, start + _TEXT_BATCH_SIZE)
            languages = batch["lang"][chunk].dictionary_encode()
            vectors = _sum_profiles(
                texts[chunk], languages.indices.to_numpy(), dimensions
            )
            for language, vector in zip(
                languages.dictionary.to_pylist(), vectors, strict=True
            ):
                totals[language] += vector.astype(np.int64)
    if totals:
        yield pa.record_batch({"lang": list(totals), "profile": list(totals.values())})


def _classify_slices(
    profiles: LanguageProfiles, slices: Iterator[Texts]
) -> Iterator[pa.Array]:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    prototypes = profiles.prototypes.astype(np.float64)
    prototype_norms = np.maximum(np.linalg.norm(prototypes, axis=1), 1)
    for texts in slices:
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            chunk = texts[start : start + _TEXT_BATCH_SIZE]
            vectors = _sum_profiles(chunk, np.arange(len(chunk)), prototypes.shape[1])
            norms = np.linalg.norm(vectors, axis=1)
            similarities = (
                vectors @ prototypes.T / np.outer(np.maximum(norms, 1), prototype_norms)
            )
            # The last column is a sentinel for `und`, which outranks the rest only for zero vectors.
            best = np.column_stack([similarities, np.where(norms > 0, -2, 2)]).argmax(
                axis=1
            )
            scores = similarities.max(axis=1, initial=0).clip(0, 1)
            yield pa.StructArray.from_arrays(
                [labels.take(best), scores], ["lang_pred", "score"]
            )


def _sum_profiles(texts: Texts, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the sum of the text profiles for each group ID."""
    alphabet, trigrams, text_indices, counts = _count_trigrams(texts)
    # Signs are stored as bits, so binding is XOR; the permutation is a rotation by 64 bits.
    letter_vectors = random_bits(alphabet, dimensions // 64)
    rotated = [
        np.roll(letter_vectors, position, axis=1) for position in range(_NGRAM_SIZE)
    ]
    weights = np.frexp(counts)[1].astype(np.float32)
    is_run_start = flag_run_starts(trigrams)
    unique_trigrams = trigrams[is_run_start]
    columns = np.cumsum(is_run_start) - 1
    profile_sums = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(unique_trigrams), _NGRAM_BATCH_SIZE):
        chunk = unique_trigrams[start : start + _NGRAM_BATCH_SIZE]
        letter_indices = np.unravel_index(chunk, (len(alphabet),) * _NGRAM_SIZE)
        trigram_vectors = np.bitwise_xor.reduce(
            [rotated[i][letter_indices[i]] for i in range(_NGRAM_SIZE)]
        )
        bits = np.unpackbits(trigram_vectors.view(np.uint8), axis=1).astype(np.float32)
        entries = slice(*np.searchsorted(columns, [start, start + len(chunk)]))
        weight_matrix = np.zeros((len(profile_sums), len(chunk)), np.float32)
        flat_indices = (
            group_ids[text_indices[entries]] * len(chunk) + columns[entries] - start
        )
        np.add.at(weight_matrix.reshape(-1), flat_indices, weights[entries])
        profile_sums += weight_matrix.sum(axis=1, keepdims=True) - 2 * (
            weight_matrix @ bits
        )
    return profile_sums


def _count_trigrams(texts: Texts) -> tuple[np.ndarray, ...]:
    """Count the trigrams centred on each letter, treating non-letters as spaces.

    Returns the alphabet of code points in use, then three arrays sorted by trigram: the trigram
    encoded as a three-digit number over that alphabet, the index of its text, and its count.
    """
    code_points, offsets = folded_code_points(texts, "L")
    is_used = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_used)
    digits = (np.cumsum(is_used) - 1)[code_points]
    trigrams = (digits[:-2] * len(alphabet) + digits[1:-1]) * len(alphabet) + digits[2:]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[1:-1]
    keys = (trigrams * len(texts) + text_indices)[code_points[1:-1] != ord(" ")]
    keys, counts = np.unique(keys, return_counts=True)
    return alphabet, *np.divmod(keys, len(texts)), counts
