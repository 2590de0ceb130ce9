"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from searchtrail.llm import near_duplicates
from searchtrail.llm.near_duplicates import required_half_keys, near_duplicate_groups
from searchtrail.llm.shingles import signatures
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents,
    apply_random_edits,
    random_words,
)


def brute_force_duplicates(texts, threshold):
    shingle_sets = [
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))} for text in texts
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = shingle_sets[i], shingle_sets[j]
        if groups[i] != groups[j] and len(a & b) >= Fraction(threshold) * len(a | b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def test_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(1)
    base = random_words(0, 120)
    boilerplate = random_words(1, 90)
    cluster = [apply_random_edits(base, rng.randint(1, 3), rng) for _ in range(150)]
    chain = [random_words(2, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = (
        cluster
        + chain
        + [boilerplate + random_words(n, 30) for n in range(3, 60)]
        + cluster[:20]
    )
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), 0.85, block_shingles=5_000
    )
    expected = brute_force_duplicates(texts, "0.85")
    assert 60 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert_rows(groups_df, expected)


def test_duplicates_and_boilerplate_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tiles")
    base = random_words(0, 300)
    boilerplate = random_words(1, 70)
    texts = [base] * 300 + [[*base, f"end{n}"] for n in range(300)]
    texts += [boilerplate + random_words(n, 25) for n in range(2, 602)]
    groups_df = near_duplicate_groups(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows(groups_df, [(n, 0 if n < 600 else n) for n in range(1_200)])


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    a = random_words(1, 24)
    b = random_words(2, 104)
    long_text = random_words(3, 100_000)
    rows = [
        (1, "One Two"),
        (1, "One Two"),
        (2, " one\tTWO "),
        (3, "one two three"),
        (None, "x"),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, " "),
        (8, "É"),
        (9, "é"),
        (-10, "a " * 9),
    ]
    texts = [a, a[:21], b, b[:88], long_text, long_text[5:]]
    rows += [(n, " ".join(text)) for n, text in enumerate(texts, 20)]
    docs_df = make_df(
        spark, [(*row, 0) for row in rows], f"{TEXT_SCHEMA}, component_id int"
    )
    assert_rows(
        near_duplicate_groups(docs_df, threshold=0.85).drop("kept"),
        [
            *[
                (1, 1, 1),
                (2, 1, 1),
                (3, 1, 3),
                (4, 0, 4),
                (5, 0, 5),
                (6, 0, 6),
                (7, 0, 7),
            ],
            *[(8, 1, 8), (9, 1, 9), (-10, 1, -10), (20, 20, 20), (21, 17, 20)],
            *[(22, 100, 22), (23, 84, 23), (24, 99_996, 24), (25, 99_991, 24)],
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_df(spark, [], TEXT_SCHEMA)).collect() == []


@pytest.mark.parametrize("miss_rate", [0.2, 0.01])
def test_false_negative_rate_at_threshold_is_within_target(miss_rate):
    pairs = [(random_words(n, 104), random_words(n, 84)) for n in range(2_000)]
    texts = [" ".join(text) for pair in pairs for text in pair]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signature_batches = signatures(5, required_half_keys(0.8, miss_rate), 3, [batch])
    keys = [
        set(row)
        for sig_batch in signature_batches
        for row in sig_batch["half_keys"].to_pylist()
    ]
    false_negatives = sum(
        len(left & right) < 2 for left, right in zip(keys[::2], keys[1::2])
    )
    assert false_negatives <= 1.3 * miss_rate * len(pairs)
