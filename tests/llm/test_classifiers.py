"""Tests for language identification and quality scoring: held-out accuracy and label leakage."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchtrail.llm import queries
from searchtrail.llm.arrays import random_bits
from searchtrail.llm.language import fit_language_profiles, identify_language
from searchtrail.llm.quality import fit_quality_model, score_quality
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, make_documents, prose

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ("th", "er", "on", "ing"),
    "bb": ("ción", "ña", "que", "os"),
    "cc": ("ст", "ов", "ни", "ая"),
}
LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (prose(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    rows += [(None, "aa"), ("", "bb"), ("12", "cc"), ("xyz", None)]
    return fit_language_profiles(
        make_df(spark, rows, "text string, lang string").repartition(3)
    )


def test_profile_is_weighted_sum_of_trigram_vectors(spark):
    def encode_char(char, position):
        bits = np.unpackbits(random_bits(ord(char), 4).view(np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 64 * position)

    padded = " banana é  ban "
    trigram_counts = Counter(
        padded[i : i + 3] for i in range(len(padded) - 2) if padded[i + 1] != " "
    )
    expected = sum(
        count.bit_length()
        * encode_char(trigram[0], 0)
        * encode_char(trigram[1], 1)
        * encode_char(trigram[2], 2)
        for trigram, count in trigram_counts.items()
    )
    train_df = make_df(spark, [("Banana É, ban", "aa")], "text string, lang string")
    assert fit_language_profiles(train_df, 256).prototypes.tolist() == [
        expected.tolist()
    ]


def test_identify_language_handles_edge_cases(spark, profiles):
    mixed_text = f"{prose(1, 3, SYLLABLES['aa'])} {prose(2, 100_000, SYLLABLES['bb'])}"
    texts = [prose(99, 6, syllables).upper() for syllables in SYLLABLES.values()] + [
        mixed_text
    ]
    texts += [None, None, "", " 12 ?!"]
    df = make_df(
        spark,
        [(text, "zz", 5) for text in texts],
        "text string, lang string, score int",
    )
    predictions = identify_language(df, profiles).collect()
    assert [row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "bb",
        *["und"] * 4,
    ]
    assert all(profiles.chance_score < row.score <= 1 for row in predictions[:4])
    assert [row.score for row in predictions[4:]] == [0] * 4
    assert identify_language(df.limit(0), profiles).collect() == []

    empty_profiles = fit_language_profiles(df.limit(0))
    assert_rows(
        identify_language(df, empty_profiles).select("lang_pred", "score"),
        [("und", 0)] * 8,
    )


def test_unknown_script_scores_below_chance_threshold(spark, profiles):
    greek_df = make_documents(
        spark, [prose(n, 50, ("αι", "ος", "κα", "τη")) for n in range(5)]
    )
    scores = [row.score for row in identify_language(greek_df, profiles).collect()]
    assert max(scores) < profiles.chance_score


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = make_df(spark, [("same", "b"), ("same", "a")], "text string, lang string")
    predictions_df = identify_language(tied_df, fit_language_profiles(tied_df))
    assert_rows(predictions_df.select("lang_pred", "score"), [("a", 1.0)] * 2)


@pytest.fixture(scope="module")
def misleading(spark, data_dir, tmp_path_factory):
    """Copy the sample tables, corrupting held-out language and quality labels to detect leakage."""
    output_dir = tmp_path_factory.mktemp("tables")
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    overrides = {
        "documents": {
            "lang": F.when(id_hash % 4 == 2, "leaked").otherwise(F.col("lang"))
        },
        "labels": {"quality": F.abs(F.col("quality") - (id_hash % 5 == 0).cast("int"))},
    }
    for name, columns in overrides.items():
        df = queries.table(spark, f"{data_dir}/sf0.01", name).withColumns(columns)
        df.repartition(3).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_held_out_languages_are_identified_without_leakage(spark, data_dir, misleading):
    truth_df = queries.table(spark, f"{data_dir}/sf0.01", "documents")
    predictions = (
        queries.document_languages(spark, misleading).join(truth_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_held_out_quality_is_calibrated_without_leakage(spark, data_dir, misleading):
    scored_df = queries.quality_scores(spark, f"{data_dir}/sf0.01")
    assert_rows(scored_df, queries.quality_scores(spark, misleading))
    labels_df = queries.table(spark, f"{data_dir}/sf0.01", "labels")
    held_out = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) > 0.93
    brier_score = np.mean([(row.score - row.quality) ** 2 for row in held_out])
    assert brier_score < np.var([row.quality for row in held_out]) / 2


def junk(seed, count):
    """Generate synthetic spam: uppercase words separated by exclamation marks."""
    return prose(seed, count).upper().replace(" ", "!! ")


def test_score_quality_handles_edge_cases(spark):
    train_df = make_documents(
        spark, [(prose if n % 2 else junk)(n, 80) for n in range(300)] + [None]
    )
    labels = [(n, n % 2) for n in range(301)] + [
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit_quality_model(
        train_df, make_df(spark, labels, LABEL_SCHEMA), sample_rows=200
    )
    mostly_spam = f"{prose(-1, 2_000)} {junk(-2, 50_000)}"
    texts = [
        prose("a", 50),
        prose("a", 50),
        prose("b", 50_000),
        junk("c", 50),
        mostly_spam,
    ]
    texts += [None, ""]
    df = make_df(spark, [(text, "x") for text in texts], "text string, score string")
    scored = score_quality(df, model).collect()
    assert [round(row.score) for row in scored[:5]] == [1, 1, 1, 0, 0]
    assert (
        scored[0] == scored[1]
        and scored[5][1:] == scored[6][1:]
        and scored[6].advantage == 0
    )
    assert all(0 < row.score < 1 for row in scored)
    assert score_quality(df.limit(0), model).collect() == []


def test_zero_advantage_penalizes_long_text_but_not_single_word(spark):
    def make_texts(seed):
        word = prose(seed, 1)
        return prose(seed, 80), word, junk(seed, 80), f"{word} " * 200

    train_df = make_documents(
        spark, [text for seed in range(100) for text in make_texts(seed)]
    )
    labels_df = make_df(spark, [(n, int(n % 4 < 2)) for n in range(400)], LABEL_SCHEMA)
    scored_df = score_quality(
        make_documents(spark, make_texts("new")), fit_quality_model(train_df, labels_df)
    )
    assert [round(row.score) for row in sorted(scored_df.collect())] == [1, 1, 0, 0]


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_too_few_labels_fall_back_to_smoothed_prior(spark, labels, score):
    docs_df = make_df(spark, [(1, "a"), (2, "b")], TEXT_SCHEMA)
    model = fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert_rows(score_quality(docs_df, model).select("score"), [(score,)] * 2)
