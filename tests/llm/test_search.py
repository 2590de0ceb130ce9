"""Test BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searchtrail.llm.search import _build_shards, _read_shards, build_index, search
from searchtrail.llm.shipping import shipped
from searchtrail.llm.wand import SCORE_UNIT, BM25Searcher, term_counts
from searchtrail.workspace import snapshot
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, make_documents

QUERY_SCHEMA = "query_id bigint, text string"


def zipf_texts(count, length_limit, seed=0):
    rng = random.Random(seed)
    terms = [f"t{n}" for n in range(1, 500)]
    weights = [1 / rank for rank in range(1, 500)]
    return [
        rng.choices(terms, weights, k=rng.randrange(length_limit)) for _ in range(count)
    ]


def bilingual_texts(count, length_limit):
    """Generate synthetic texts that alternate between two disjoint vocabularies."""
    return [
        [f"{'ab'[i % 2]}{term}" for term in text + ["t1"] * 20]
        for i, text in enumerate(zipf_texts(count, length_limit))
    ]


def brute_force_bm25(texts, queries, k, k1=1.2, b=0.75):
    term_freqs = list(map(Counter, texts))
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(map(len, texts)) / len(texts)

    def compute_quantized_score(term, tf):
        idf = math.log1p((len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        saturated_tf = (
            tf[term]
            * (k1 + 1)
            / (tf[term] + k1 * (1 - b + b * tf.total() / avg_doc_length))
        )
        return max(round(idf * saturated_tf / SCORE_UNIT), 1)

    for query_id, query in enumerate(queries):
        scores = [
            sum(compute_quantized_score(term, tf) for term in tf.keys() & query)
            for tf in term_freqs
        ]
        top_k = sorted(
            (-score, doc_id) for doc_id, score in enumerate(scores) if score
        )[:k]
        for rank, (score, doc_id) in enumerate(top_k, 1):
            yield query_id, rank, doc_id, -score * SCORE_UNIT


@pytest.mark.parametrize(
    ("k", "shard_postings", "block_terms"), [(5, 3_000, 400), (70, 10**6, 10**6)]
)
def test_ranking_is_exact_regardless_of_sharding(spark, k, shard_postings, block_terms):
    texts = zipf_texts(900, 60)
    texts += [texts[0]] * 200
    queries = [
        *zipf_texts(30, 5, seed=1),
        *texts[:15],
        ["t1"],
        ["unknown"],
        ["unknown", "t499"],
    ]
    index_df = snapshot(build_index(make_documents(spark, texts), shard_postings))
    queries_df = make_documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    assert_rows(
        search(index_df, queries_df, k, block_terms=block_terms),
        brute_force_bm25(texts, queries, k),
    )


def test_deduplicates_queries_with_same_terms(spark, monkeypatch):
    def record_query_ids(session, block):
        searched_ids.extend(block.ids.tolist())
        return shipped(session, block)

    searched_ids, texts = [], zipf_texts(50, 30)
    monkeypatch.setattr("searchtrail.llm.search.shipped", record_query_ids)
    queries = [["t1", "t7"], ["t7", "t1", "t7"], ["t7"]] * 100
    queries_df = make_documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    result_df = search(
        snapshot(build_index(make_documents(spark, texts))), queries_df, k=3
    )
    assert_rows(result_df, brute_force_bm25(texts, queries, 3))
    assert sorted(searched_ids) == [0, 2]


def test_pruning_skips_full_scoring_for_most_matches():
    texts = [" ".join(text) for text in zipf_texts(5_000, 60)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (shard,) = _read_shards(_build_shards(10**7, [batch]))
    idfs = np.log1p((len(texts) - shard.list_sizes + 0.5) / (shard.list_sizes + 0.5))
    searcher = BM25Searcher(shard, shard.terms, idfs, shard.lengths.mean(), 1.2, 0.75)
    query = np.argsort(-shard.list_sizes)[[0, 1, 2, 100, 200]]
    searcher.improve([query], *np.zeros((2, 1, 10), np.int64))
    assert searcher.scored_in_full < shard.list_sizes.max() / 20


def test_shards_cluster_documents_by_vocabulary_and_length(spark):
    index_df = build_index(
        make_documents(spark, bilingual_texts(2_000, 200)), shard_postings=4_000
    )
    shards = list(_read_shards(index_df.toArrow().to_batches()))
    assert sorted(np.concatenate([shard.doc_ids for shard in shards])) == list(
        range(2_000)
    )
    assert sum(len(set(shard.doc_ids % 2)) > 1 for shard in shards) <= 1
    assert np.median([np.ptp(shard.lengths) for shard in shards]) < 40


def test_duplicate_documents_do_not_skew_index_partitions(spark):
    index_df = build_index(
        make_documents(spark, [["red", "shoe"] * 30] * 2_000), shard_postings=2_000
    )
    partition_sizes = (
        index_df.groupBy(F.spark_partition_id()).sum("n_documents").collect()
    )
    assert max(size for _, size in partition_sizes) < 500


def test_first_shards_set_score_thresholds_for_later_shards(spark, monkeypatch):
    def record_thresholds(session, block):
        thresholds.append(block.floors)
        return shipped(session, block)

    thresholds, texts = [], bilingual_texts(600, 100)
    monkeypatch.setattr("searchtrail.llm.search.shipped", record_thresholds)
    # These duplicates have tied scores and span both the first shards and later ones.
    texts += [max(texts, key=len)] * 600
    queries = [*texts[:20], texts[-1]]
    queries_df = make_documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    result_df = search(
        snapshot(build_index(make_documents(spark, texts), 1_000)), queries_df, k=4
    )
    assert_rows(result_df, brute_force_bm25(texts, queries, 4))
    assert [bool(block.any()) for block in thresholds] == [False, True]


@pytest.mark.parametrize(
    ("k", "k1", "b"), [(1, 1.2, 0.75), (10, 1.2, 0.75), (3, 50, 1), (3, 0, 0)]
)
def test_merged_shards_and_block_max_pruning_preserve_exact_ranking(
    monkeypatch, k, k1, b
):
    monkeypatch.setattr("searchtrail.llm.wand._PIVOTS_AT_ONCE", 100)
    texts = sorted(
        zipf_texts(300, 300) + zipf_texts(900, 12) * 2, key=len, reverse=True
    )
    texts += [["other"]] * 50
    queries = [*texts[:600:12], *zipf_texts(20, 5, seed=1)]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": list(map(" ".join, texts))}
    )
    (full_index,) = _read_shards(_build_shards(10**7, [batch]))
    idfs = np.log1p(
        (len(texts) - full_index.list_sizes + 0.5) / (full_index.list_sizes + 0.5)
    )
    hashes = [term_counts([" ".join(query).encode()])[1] for query in queries]
    term_mask = np.isin(full_index.terms, np.concatenate(hashes))
    term_indices = [
        np.flatnonzero(np.isin(full_index.terms[term_mask], terms)) for terms in hashes
    ]
    scoring_args = (
        full_index.terms[term_mask],
        idfs[term_mask],
        full_index.lengths.mean(),
        k1,
        b,
    )
    scores, ids = np.zeros((2, len(queries), k), np.int64)
    for start, stop in pairwise([0, 100, 200, 290, 1_000, 2_100, len(texts)]):
        shards = _read_shards(_build_shards(2_000, [batch[start:stop]]))
        BM25Searcher(shards, *scoring_args).improve(term_indices, scores, ids)
    actual = [
        (q, r + 1, ids[q, r], scores[q, r] * SCORE_UNIT) for q, r in np.argwhere(scores)
    ]
    assert actual == list(brute_force_bm25(texts, queries, k, k1, b))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "Red, SHOE!"),
        (1, "Red, SHOE!"),
        (-2, "red shoe"),
        (3, None),
        (4, ""),
        (5, "?"),
    ]
    rows += [(None, "red"), (6, "hat " * 100_000 + "cap")]
    docs_df = make_df(spark, [(*row, 0) for row in rows], f"{TEXT_SCHEMA}, score int")
    query_rows = [
        (1, "shoe SHOE"),
        (1, "shoe SHOE"),
        (2, None),
        (3, ""),
        (4, "cap"),
        (None, "red"),
    ]
    index_df = snapshot(build_index(docs_df))
    queries_df = make_df(spark, query_rows, QUERY_SCHEMA)
    assert_rows(
        search(index_df, queries_df).drop("score"), [(1, 1, -2), (1, 2, 1), (4, 1, 6)]
    )
    assert search(index_df, queries_df.limit(0)).collect() == []
    assert search(snapshot(build_index(docs_df.limit(0))), queries_df).collect() == []
