"""Test token counting, token rollups and sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from searchtrail.llm.packing import (
    SEQUENCE_COSTS,
    pack_documents,
    pack_lengths,
    token_sequences,
)
from searchtrail.llm.rollups import (
    TokenRollup,
    delete_deltas,
    insert_deltas,
    update_deltas,
    token_counts,
)
from searchtrail.llm.tokens import Tokenizer
from searchtrail.sources.folders import Folder
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, make_documents, prose

LENGTH_SCHEMA = "doc_id bigint, n_tokens bigint"
COUNT_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def test_per_word_token_counts_match_full_text_encoding(spark, tokenizer):
    rng = random.Random(0)
    fragments = [
        *"ab é7'.\n\t\xa0 　\x85\x1c€日😀",
        "  ",
        "'s",
        " 'll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)]
    texts += [prose(1, 100_000), None]
    counts_df = make_documents(spark, texts).select("doc_id", tokenizer.count())
    encode = tokenizer.encoding().encode_ordinary
    assert_rows(
        counts_df, [(n, len(encode(text or ""))) for n, text in enumerate(texts)]
    )


def test_long_character_runs_are_counted_in_chunks(spark, tokenizer):
    docs_df = make_documents(spark, ["x" + "é" * 200_000, " " * 200_000])
    assert_rows(
        docs_df.select("doc_id", tokenizer.count()), [(0, 200_001), (1, 200_000)]
    )


def test_token_counts_handle_edge_case_rows(spark, tokenizer):
    rows = [(1, "a b", "s", None, 9)] * 2 + [
        (None, None, None, "en", 9),
        (2, "", "s", "en", 9),
    ]
    docs_df = make_df(
        spark, rows, f"{TEXT_SCHEMA}, source string, lang string, n_tokens int"
    )
    counts_df = token_counts(docs_df, tokenizer)
    assert_rows(
        counts_df.select("doc_id", "n_tokens"), [(1, 2), (1, 2), (None, 0), (2, 0)]
    )
    assert counts_df.first().tokenizer.startswith("byte_bpe_50k@")


def test_rollup_applies_delta_batches_idempotently(spark, tmp_path):
    def make_counts(*rows):
        return make_df(spark, rows, COUNT_SCHEMA)

    web = ("web", "en", "v1", 10)
    book = ("book", None, "v1", None)
    batches = {
        "early-delete": delete_deltas(make_counts(web)),
        1: insert_deltas(make_counts(web, web, web, book, ("wiki", "de", "v1", 5))),
        "empty": insert_deltas(make_counts()),
        "recount": update_deltas(make_counts(web), make_counts(("web", "fr", "v2", 7))),
        "purge": delete_deltas(make_counts(("wiki", "de", "v1", 5))).withColumn(
            "n_documents", F.lit(9)
        ),
    }
    rollup_dir = str(tmp_path / "totals")
    assert TokenRollup(spark, rollup_dir).totals().collect() == []
    applied = [
        TokenRollup(spark, rollup_dir).commit(batch_id, batches[batch_id])
        for batch_id in [*batches, *batches]
    ]
    assert applied == [True] * 5 + [False] * 5
    rollup = TokenRollup(spark, rollup_dir)
    assert_rows(
        rollup.totals(),
        [
            ("web", "en", "v1", 1, 10),
            ("web", "fr", "v2", 1, 7),
            ("book", None, "v1", 1, 0),
        ],
    )
    assert_rows(rollup.totals(after="early-delete"), [("web", "en", "v1", -1, -10)])


def test_interrupted_commit_is_atomic_and_retryable(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    rollup = TokenRollup(spark, str(tmp_path))
    deltas_df = insert_deltas(make_df(spark, [("web", "en", "v1", 3)], COUNT_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", raise_interrupted)
        rollup.commit("a", deltas_df)
    assert rollup.batches() == []
    assert rollup.commit("a", deltas_df)
    assert_rows(rollup.totals(), [("web", "en", "v1", 1, 3)])
    with pytest.raises(ValueError, match="batch id"):
        rollup.commit("../a", deltas_df)


def reference_best_fit(sizes, costs):
    bins = []
    for doc_id, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        candidates = [b for b in bins if b["room"] >= size]
        if not candidates:
            length = min((n for n in costs if n >= size), key=lambda n: costs[n] / n)
            bins.append({"room": length, "docs": []})
        best_bin = min(candidates or bins[-1:], key=lambda b: b["room"])
        best_bin["room"] -= size
        best_bin["docs"].append(doc_id)
    bin_loads = [sum(sizes[doc_id] for doc_id in b["docs"]) for b in bins]
    return [
        (min(n for n in costs if n >= load), b["docs"])
        for load, b in zip(bin_loads, bins)
    ]


def group_by_sequence(placements_df):
    grouped = defaultdict(list)
    for row in sorted(placements_df.collect(), key=lambda row: row.sequence_offset):
        grouped[row.sequence_id].append(row)
    return list(grouped.values())


def test_single_shard_packing_matches_reference_best_fit(spark):
    rng = random.Random(4)
    costs = {8: 12, 16: 20, 32: 33, 64: 80}
    sizes = [rng.choice([9, 11, 13, 20, 33, 40, 60]) for _ in range(200)] + [15] * 21
    sequences = group_by_sequence(
        pack_lengths(make_df(spark, list(enumerate(sizes)), LENGTH_SCHEMA), costs)
    )
    assert_rows(
        [(rows[0].sequence_length, [row.doc_id for row in rows]) for rows in sequences],
        reference_best_fit(sizes, costs),
    )


def test_packing_picks_lowest_cost_length_then_downsizes(spark):
    placements_df = pack_lengths(
        make_df(spark, [(1, 3_000), (2, 1_500), (3, 1_000), (4, 600)], LENGTH_SCHEMA)
    )
    assert_rows(
        placements_df.select("doc_id", "sequence_offset", "sequence_length"),
        [(1, 0, 4_096), (3, 3_000, 4_096), (2, 0, 2_048), (4, 0, 1_024)],
    )


def test_sharded_packing_places_each_token_once_with_low_padding(spark):
    rng = random.Random(5)
    sizes = [int(rng.lognormvariate(6, 1.3)) + 1 for _ in range(4_000)] + [
        4_096,
        8_192,
        10**6,
    ]
    rows = [*enumerate(sizes), (-1, 0), (-2, None)]
    placements_df = pack_lengths(
        make_df(spark, rows, LENGTH_SCHEMA).repartition(3), shard_pieces=1_000
    )
    sequences = group_by_sequence(placements_df)
    spans_by_doc = defaultdict(list)
    for sequence in sequences:
        end_offsets = list(accumulate(row.n_tokens for row in sequence))
        assert [row.sequence_offset for row in sequence] == [0, *end_offsets[:-1]]
        min_length = min(
            length for length in SEQUENCE_COSTS if length >= end_offsets[-1]
        )
        assert {row[-2:] for row in sequence} == {(min_length, end_offsets[-1])}
        for row in sequence:
            spans_by_doc[row.doc_id].append((row.token_start, row.n_tokens))
    assert {doc_id: sorted(spans) for doc_id, spans in spans_by_doc.items()} == {
        doc_id: [(start, min(4_096, size - start)) for start in range(0, size, 4_096)]
        for doc_id, size in enumerate(sizes)
    }
    assert sum(sizes) > 0.995 * sum(
        sequence[0].sequence_length for sequence in sequences
    )


def test_packing_handles_edge_case_rows(spark, tokenizer):
    rows = [(1, "a b", 0), (1, "a b", 0), (2, None, 0), (3, "", 0), (None, "c", 0)]
    docs_df = make_df(spark, rows, f"{TEXT_SCHEMA}, n_tokens int")
    placements_df = pack_documents(docs_df, tokenizer).select(
        "doc_id", "n_tokens", "sequence_offset"
    )
    assert_rows(placements_df, [(1, 3, 0), (2, 1, 3), (3, 1, 4)])
    assert pack_documents(docs_df.limit(0), tokenizer).collect() == []


def test_packed_sequences_match_document_tokens(spark, tokenizer):
    texts = [prose(n, n) for n in range(60)] + [None, "é 😀\n\n"]
    docs_df = make_documents(spark, texts)
    eot_token = tokenizer.end_of_text
    placements_df = pack_documents(docs_df, tokenizer, {8: 10, 32: 32})
    actual = []
    for row in token_sequences(docs_df, placements_df, tokenizer).collect():
        bounds = [0, *accumulate(row.piece_lengths)]
        actual += [
            (n, row.tokens[a:b]) for n, a, b in zip(row.doc_ids, bounds, bounds[1:])
        ]
        assert len(row.tokens) in (8, 32) and set(row.tokens[bounds[-1] :]) <= {
            eot_token
        }
    encode = tokenizer.encoding().encode_ordinary
    doc_tokens = [[*encode(text or ""), eot_token] for text in texts]
    expected = [
        (n, t[i : i + 32])
        for n, t in enumerate(doc_tokens)
        for i in range(0, len(t), 32)
    ]
    assert_rows(actual, expected)
