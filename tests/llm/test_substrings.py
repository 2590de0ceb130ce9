"""Test substring deduplication against brute-force hashing of every window."""

import random

import pytest

from searchtrail.llm.substrings import difference_cover, remove_repeated_passages
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents,
    apply_random_edits,
    random_words,
)


def brute_force_deduplicate(texts, window):
    seen, deduped_texts = set(), []
    for text in texts:
        ngrams = [tuple(text[i : i + window]) for i in range(len(text) - window + 1)]
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        deduped_texts.append(
            [word for i, word in enumerate(text) if i not in removed_positions]
        )
    return deduped_texts


def assert_matches_brute_force(spark, texts, window, period, partitions):
    deduped_df = remove_repeated_passages(
        make_documents(spark, texts, partitions), window, period
    )
    rows = sorted(deduped_df.collect())
    assert [row.text.split() for row in rows] == brute_force_deduplicate(texts, window)
    for row, text in zip(rows, texts, strict=True):
        removed_positions = {
            i for start, stop in row.removed for i in range(start, stop)
        }
        assert (row.n_words, row.n_removed) == (len(text), len(removed_positions))
        assert row.text.split() == [
            word for i, word in enumerate(text) if i not in removed_positions
        ]


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so small tables span several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("period", [1, 2, 7, 13, 31, 33, 50, 97])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


def test_detects_full_windows_at_any_offset_and_ignores_shorter_matches(uncoalesced):
    texts = []
    for offset in range(64):
        passage = random_words(offset, 50 - offset // 32)
        prefix = random_words(-1 - offset, 7 * offset % 31)
        texts += [
            prefix + passage,
            random_words(f"a{offset}", offset)
            + passage
            + random_words(f"b{offset}", 3),
        ]
    assert_matches_brute_force(uncoalesced, texts, 50, 31, partitions=4)


@pytest.mark.parametrize(("window", "period"), [(9, 7), (7, 7), (1, 1)])
def test_small_vocabulary_texts_match_brute_force(uncoalesced, window, period):
    rng = random.Random(window)
    texts = [
        random_words(n, rng.randrange(80), rng.choice([1, 2, 3, 4])) for n in range(150)
    ]
    assert_matches_brute_force(uncoalesced, texts, window, period, partitions=3)


def test_edited_copies_and_excerpts_match_brute_force(uncoalesced):
    rng = random.Random(0)
    texts = [random_words(n, 900) for n in range(3)]
    for _ in range(150):
        source = rng.choice(texts)
        excerpt = source[rng.randrange(len(source) // 4 + 1) :][
            : rng.choice([70, 300, 900])
        ]
        texts.append(
            apply_random_edits(excerpt, rng.randrange(4), rng) * rng.choice([1, 1, 2])
        )
    rng.shuffle(texts)
    assert_matches_brute_force(uncoalesced, texts, 50, 31, partitions=4)


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = random_words(0, 60)
    long_text = random_words(1, 200_000)
    texts = [random_words(n, n % 40) + passage * (1 + n % 2) for n in range(2, 900)] + [
        long_text,
        long_text[9:],
    ]
    assert_matches_brute_force(spark, texts, 50, 31, partitions=2)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "x y z"),
        (2, " x\ta\nb  c d\ny z\n"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "A b c"),
        (7, "q  a b c\n"),
        (8, "\tb c d "),
    ]
    rows += [(-9, "p p p p p")]
    docs_df = make_df(
        spark,
        [(*row, "kept", 0) for row in rows],
        f"{TEXT_SCHEMA}, hash string, removed int",
    )
    deduped_df = remove_repeated_passages(docs_df, window=3, period=2)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "hash",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_rows(
        deduped_df.drop("hash"),
        [
            (-9, "p p p p p", 5, 0, []),
            (1, "a b c d", 4, 0, []),
            (2, " x\ty z\n", 7, 4, [(1, 5)]),
            *[
                (3, None, 0, 0, []),
                (4, "", 0, 0, []),
                (5, " \n", 0, 0, []),
                (6, "A b c", 3, 0, []),
            ],
            (7, "q", 4, 3, [(1, 4)]),
            (8, "", 3, 3, [(0, 3)]),
        ],
    )
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_texts_are_shuffled_once(spark, data_dir, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
