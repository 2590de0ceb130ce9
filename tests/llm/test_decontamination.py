"""Tests for benchmark decontamination, using dynamic-programming edit distance as the reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from searchtrail.llm.cgk import find_closest_passage
from searchtrail.llm.decontamination import find_benchmark_passages
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents,
    apply_random_edits,
    random_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_alignment(item, text):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            substitution_cost = prev_column[i] + (word != item_word)
            column.append(
                min(substitution_cost, prev_column[i + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text) == reference_alignment(item, text)


def test_meets_recall_target_at_max_edit_rate(spark):
    rng = random.Random(2)
    items = [
        random_words(n, length)
        for n, length in enumerate([5, 9, 14, 15, 30, 47, 64, 65, 200])
    ]
    texts = [
        random_words(f"a{n}", rng.randrange(30))
        + apply_random_edits(items[n % 9], len(items[n % 9]) // 5, rng)
        + random_words(f"b{n}", rng.randrange(3) * 10)
        for n in range(900)
    ]
    matches = find_benchmark_passages(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert len(matches) >= 0.99 * len(texts)
    assert all(row.item_id == row.doc_id % 9 for row in matches)
    for row in matches[::10]:
        assert (row.edit_distance, row.end_word) == reference_alignment(
            items[row.item_id], texts[row.doc_id]
        )


def test_item_blocks_with_small_vocabulary_match_brute_force(spark):
    rng = random.Random(3)
    items = [random_words(n, rng.randint(10, 25), vocabulary=8) for n in range(12)]
    texts = [
        random_words(-n, 30, vocabulary=8)
        + apply_random_edits(rng.choice(items), rng.randrange(8), rng)
        for n in range(100, 220)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_alignment(item, text)[0]) <= len(item) // 5
    ]
    input_dfs = make_documents(spark, texts), make_benchmark(spark, items)
    matches_df = find_benchmark_passages(*input_dfs, block_bytes=999)
    assert 30 < len(expected) < 100
    assert_rows(matches_df.select("doc_id", "item_id", "edit_distance"), expected)


def test_find_benchmark_passages_handles_edge_cases(spark):
    item = "Wie heißt die größte Stadt?"
    rows = [
        (1, "WIE HEISST\ndie  GRÖSSTE (Stadt)"),
        (1, f"x {item}"),
        (None, item),
        (2, None),
    ]
    rows += [
        (3, ""),
        (4, "wie heißt"),
        (5, "die größte Stadt"),
        (6, "y " * 200_000 + item * 2),
    ]
    docs_df = make_df(
        spark, [(*row, 7) for row in rows], f"{TEXT_SCHEMA}, item_id int"
    ).coalesce(1)
    items_df = make_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, "x")],
        ITEM_SCHEMA,
    )
    assert_rows(
        find_benchmark_passages(docs_df, items_df),
        [
            (1, 1, 5, 0, 5),
            (1, None, 1, 0, 1),
            (None, 1, 5, 0, 5),
            (6, 1, 5, 0, 200_005),
        ],
    )
    assert find_benchmark_passages(docs_df.limit(0), items_df).collect() == []
    assert find_benchmark_passages(docs_df, items_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="edit_rate"):
        find_benchmark_passages(docs_df, items_df, edit_rate=0.5)
