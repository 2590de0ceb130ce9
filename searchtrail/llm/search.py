"""Exact top-k BM25 search over a sharded inverted index.

The index is partitioned by document, so a frequent term is spread over many shards. Texts are
shuffled once to cluster them by vocabulary and length: a query reads few postings in shards of
other languages, and gets tight score bounds in the rest. Per-shard document frequencies are summed
into corpus-wide values that all shards score with. Merging the per-shard top-k results therefore
gives exactly the same ranking as a single index.

Terms are case-folded runs of letters and digits, identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.llm.arrays import nest, counts_to_offsets, flag_run_starts, unnest
from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.shipping import load_shared_value, shipped, small_batches
from searchtrail.llm.text import Texts, apply_text_udf, text_slices
from searchtrail.llm.wand import (
    MAX_DOCUMENTS,
    SCORE_UNIT,
    BM25Searcher,
    Shard,
    term_counts,
)
from searchtrail.operators.ranking import top_per_group
from searchtrail.workspace import snapshot

Batches = Iterator[pa.RecordBatch]

INDEX_SCHEMA = (
    "n_documents long, n_terms long, terms array<long>, list_sizes array<int>, "
    "doc_ids binary, lengths binary, postings binary, frequencies binary"
)
_QUERIES_SCHEMA = "query_id long, fingerprint binary, terms array<long>"
_RESULTS_SCHEMA = "query_id long, doc_id long, score double"
_SIZE_COLUMNS = ("n_documents", "n_terms")
# A task reuses each query's k-th best score as a pruning threshold across shards. Larger tasks
# would prune slightly more, but lose more work when an executor fails.
_SHARDS_PER_TASK = 16
# Shards from the same file are similar, so up to this many are searched together.
_SHARD_BATCH_SIZE = 2
# Fraction of a large index searched first to set score thresholds for the remaining shards.
_FIRST_PASS_FRACTION = 1 / 8
# Texts are range-partitioned with a few shards per partition. These set the partition size in
# bytes (as a multiple of `shard_postings`) and the samples per partition used to pick boundaries.
_RANGE_BYTES = 27
_RANGE_SAMPLES = 64
# A text's leading term is the most frequent term in a prefix of this many characters.
_PREFIX_LENGTH = 4_000
# NumPy dtypes of the packed binary columns.
_PACKED_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i4",
    "postings": "<u2",
    "frequencies": "<i4",
}


def build_index(documents: DataFrame, shard_postings: int = 2_000_000) -> DataFrame:
    """Build an inverted index from `doc_id` and `text`, with one row per shard.

    Materialize the result before searching it. A null or empty text counts towards the corpus
    statistics but never matches. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. `shard_postings` bounds task memory and does not affect
    search results.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    clustered = _cluster_similar_texts(texts, shard_postings * _RANGE_BYTES)
    return clustered.mapInArrow(partial(_build_shards, shard_postings), INDEX_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 5_000_000,
) -> DataFrame:
    """Return the top `k` documents by BM25 score for each query, breaking ties by smallest id.

    A query is the set of distinct terms in its text, and a term's IDF is
    ln(1 + (N - df + 0.5) / (df + 0.5)). Only documents containing a query term are returned, so a
    null or empty query returns no rows. Queries with the same terms are searched once and share
    the results. Null and duplicate query ids are handled like document ids in `build_index`.

    Args:
        index: Materialized output of `build_index`. Indexes of disjoint documents can be unioned.
        queries: DataFrame with `query_id` and `text`.
        k: Number of results per query.
        k1: Term frequency saturation, from 0 to 50. Higher values saturate more slowly.
        b: Document length normalization, from 0 to 1.
        block_terms: Approximate number of query terms plus result slots per broadcast. The index
            is read once per block of queries.

    Returns:
        `query_id`, 1-based `rank`, `doc_id` and `score`, with per-term scores rounded to 2^-20.
    """
    if not (k > 0 and 0 <= k1 <= 50 and 0 <= b <= 1):
        raise ValueError("need k > 0, 0 <= k1 <= 50 and 0 <= b <= 1")
    spark = index.sparkSession
    n_shards, n_documents, n_terms = index.agg(
        F.count("*"), *map(F.sum, _SIZE_COLUMNS)
    ).first()
    term_idfs = snapshot(_compute_idf(index, n_documents or 0))
    texts = deduplicate_by_id(queries.select("query_id", "text"), "query_id")
    parsed = snapshot(texts.mapInArrow(_parse_queries, _QUERIES_SCHEMA))
    dedup_aggs = F.min("query_id").alias("query_id"), F.first("terms").alias("terms")
    unique_queries = snapshot(parsed.groupBy("fingerprint").agg(*dedup_aggs))
    n_blocks = ceil(
        (unique_queries.agg(F.sum(F.size("terms") + k)).first()[0] or 1) / block_terms
    )
    ranking = _RankingParams(k, k1, b, n_terms / n_documents if n_terms else 1.0)
    (first_pass, *later_passes), order = _split_search_passes(index, n_shards), [
        F.desc("score"),
        "doc_id",
    ]

    def find_top_k(
        shards: DataFrame, block: _QueryBlock, *previous_hits: DataFrame
    ) -> DataFrame:
        with shipped(spark, block) as broadcast, small_batches(spark):
            hits = shards.mapInArrow(
                partial(_search_shards, broadcast, ranking), _RESULTS_SCHEMA
            )
            hits = reduce(DataFrame.union, previous_hits, hits)
            return snapshot(top_per_group(hits, ["query_id"], order, k, "rank"))

    def search_block(block_id: int) -> DataFrame:
        block_queries = unique_queries.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block_id
        )
        block = _QueryBlock.collect(block_queries, term_idfs)
        top_k = find_top_k(first_pass, block)
        for shards in later_passes:
            top_k = find_top_k(
                shards,
                block.above(top_k.filter(F.col("rank") == k)),
                top_k.drop("rank"),
            )
        return top_k

    results = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    keyed_results = results.join(unique_queries.drop("terms"), "query_id").drop(
        "query_id"
    )
    return parsed.join(keyed_results, "fingerprint").select(
        "query_id", "rank", "doc_id", "score"
    )


def _cluster_similar_texts(texts: DataFrame, partition_bytes: int) -> DataFrame:
    """Range-partition and sort texts by leading term (a language proxy), then descending length.

    Spark's range partitioner balances row counts, which would overload tasks with long texts. These
    partitions hold about `partition_bytes` each, and salting with the id hash spreads duplicates
    over as many partitions as needed.
    """
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    id_hash = F.xxhash64("doc_id")
    sample = texts.filter(
        F.pmod(id_hash, F.lit(ceil(partition_bytes / _RANGE_SAMPLES))) < text_bytes
    )
    sample = snapshot(_with_sort_key(sample, text_bytes).select("place"))
    n_partitions = max(1, ceil(sample.count() / _RANGE_SAMPLES))
    bounds = sample.approxQuantile(
        "place", [i / n_partitions for i in range(n_partitions)], 0.05 / n_partitions
    )
    lower_bounds = F.filter(
        F.lit(np.array(bounds, np.int64)), lambda bound: bound <= F.col("place")
    )
    keyed = _with_sort_key(texts, text_bytes).select("doc_id", "text", "place")
    partitioned = keyed.repartitionById(
        n_partitions, F.greatest(F.size(lower_bounds) - 1, F.lit(0))
    )
    return partitioned.sortWithinPartitions("place").drop("place")


def _with_sort_key(texts: DataFrame, text_bytes: Column) -> DataFrame:
    """Add the sort key `place`, limited to 52 bits so `approxQuantile`'s doubles are lossless."""
    with_prefix = texts.withColumn("opening", F.substring("text", 1, _PREFIX_LENGTH))
    term_key = F.shiftrightunsigned(
        apply_text_udf(_leading_terms, "opening", "long"), 44
    )
    length_key = 4095 - (F.log1p(text_bytes) * 128).cast("long")
    salt = F.shiftrightunsigned(F.xxhash64("doc_id"), 44)
    return with_prefix.withColumn(
        "place", F.shiftleft(term_key, 32) + F.shiftleft(length_key, 20) + salt
    )


def _leading_terms(slices: Iterator[Texts]) -> Iterator[pa.Array]:
    for texts in slices:
        row_indices, terms, counts, _ = term_counts(texts)
        max_counts, top_terms = np.zeros((2, len(texts)), np.int64)
        np.maximum.at(max_counts, row_indices, counts)
        top_indices = np.flatnonzero(counts == max_counts[row_indices])
        top_indices = top_indices[flag_run_starts(row_indices[top_indices])]
        top_terms[row_indices[top_indices]] = terms[top_indices]
        yield pa.array(top_terms)


def _split_search_passes(index: DataFrame, n_shards: int) -> list[DataFrame]:
    """Split the index into sequential search passes, each coalesced to a suitable task count.

    Shards with the fewest documents are searched first, because they hold the longest documents,
    which best match long queries. The remaining shards use those scores as initial thresholds, so
    they can run in smaller, more balanced tasks.
    """
    parallelism = index.sparkSession.sparkContext.defaultParallelism

    def coalesce_shards(
        shards: DataFrame, shard_count: int, min_tasks: int
    ) -> DataFrame:
        n_tasks = max(min_tasks, ceil(shard_count / _SHARDS_PER_TASK))
        return shards.withColumn("file", F.input_file_name()).coalesce(n_tasks)

    if n_shards > _SHARDS_PER_TASK:
        (size_cutoff,) = index.approxQuantile(
            "n_documents", [_FIRST_PASS_FRACTION], 0.01
        )
        in_first_pass = F.col("n_documents") <= int(size_cutoff)
        if (n_first_pass := index.filter(in_first_pass).count()) < n_shards:
            return [
                coalesce_shards(index.filter(in_first_pass), n_first_pass, parallelism),
                coalesce_shards(
                    index.filter(~in_first_pass),
                    n_shards - n_first_pass,
                    4 * parallelism,
                ),
            ]
    return [coalesce_shards(index, n_shards, parallelism)]


def _compute_idf(index: DataFrame, n_documents: int) -> DataFrame:
    posting_counts = index.select(F.inline(F.arrays_zip("terms", "list_sizes")))
    doc_frequency = F.sum("list_sizes")
    idf = F.log1p((n_documents - doc_frequency + 0.5) / (doc_frequency + 0.5))
    return posting_counts.groupBy(F.col("terms").alias("term")).agg(idf.alias("idf"))


@dataclass(frozen=True)
class _RankingParams:
    k: int
    k1: float
    b: float
    mean_length: float


@dataclass(frozen=True)
class _QueryBlock:
    """Queries in CSR layout: `offsets` delimits each query's indices (`places`) in sorted `terms`.

    `floors` holds the score threshold each query's results must exceed, in units of `SCORE_UNIT`.
    """

    ids: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    idfs: np.ndarray
    floors: np.ndarray

    @classmethod
    def collect(cls, queries: DataFrame, term_idfs: DataFrame) -> "_QueryBlock":
        query_terms = queries.select(F.explode("terms").alias("term")).distinct()
        vocabulary = term_idfs.join(query_terms, "term").toArrow().sort_by("term")
        rows = queries.toArrow()
        terms = vocabulary["term"].to_numpy()
        row_indices, hashes = unnest(rows["terms"])
        term_indices = np.searchsorted(terms, hashes).astype(np.int32)
        in_vocab = (term_indices < len(terms)) & (
            np.append(terms, 0)[term_indices] == hashes
        )
        offsets = counts_to_offsets(
            np.bincount(row_indices[in_vocab], minlength=len(rows))
        )
        ids = rows["query_id"].to_numpy()
        idfs = vocabulary["idf"].to_numpy()
        return cls(
            ids,
            offsets,
            term_indices[in_vocab],
            terms,
            idfs,
            np.zeros(len(ids), np.int64),
        )

    def above(self, kth_results: DataFrame) -> "_QueryBlock":
        """Return a copy with thresholds just below each k-th best score, so ties still qualify."""
        rows = kth_results.select("query_id", "score").toArrow()
        order = np.argsort(self.ids)
        query_indices = order[
            np.searchsorted(self.ids, rows["query_id"].to_numpy(), sorter=order)
        ]
        thresholds = self.floors.copy()
        thresholds[query_indices] = rows["score"].to_numpy() / SCORE_UNIT - 1
        return replace(self, floors=thresholds)


def _parse_queries(batches: Batches) -> Batches:
    for rows, texts in text_slices(batches):
        row_indices, terms, _, _ = term_counts(texts)
        counts = np.bincount(row_indices, minlength=len(texts))
        digests = [
            xxhash.xxh3_128_digest(terms[start:stop])
            for start, stop in pairwise(counts_to_offsets(counts))
        ]
        yield pa.record_batch(
            {
                "query_id": rows["query_id"],
                "fingerprint": digests,
                "terms": nest(terms, counts),
            }
        )


def _build_shards(shard_postings: int, batches: Batches) -> Batches:
    """Build shards, balancing the last two because each shard costs a lookup per query term."""
    max_documents = MAX_DOCUMENTS // 2
    bounded_batches = (
        batch.slice(start, max_documents)
        for batch in batches
        for start in range(0, len(batch), max_documents)
    )
    pending_shard = []
    current_shard = []
    n_documents = 0
    n_postings = 0
    for rows, texts in text_slices(bounded_batches, shard_postings // 2):
        if n_postings >= shard_postings or n_documents + len(texts) > max_documents:
            if pending_shard:
                yield _build_shard_row(pending_shard)
            pending_shard = current_shard
            current_shard = []
            n_documents = 0
            n_postings = 0
        row_indices, terms, counts, lengths = term_counts(texts)
        distinct_counts = np.bincount(row_indices, minlength=len(texts))
        current_shard.append(
            (
                np.array(rows["doc_id"]),
                lengths,
                distinct_counts,
                terms,
                counts.astype("<i4"),
            )
        )
        n_documents = n_documents + len(texts)
        n_postings = n_postings + len(terms)
    remaining = pending_shard + current_shard
    midpoint = len(remaining) // 2 if pending_shard else 0
    yield from map(
        _build_shard_row, filter(None, (remaining[:midpoint], remaining[midpoint:]))
    )


def _build_shard_row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Build one shard from slices of (ids, lengths, distinct term counts, terms, frequencies)."""
    doc_ids, lengths, distinct_counts, terms, frequencies = map(
        np.concatenate, zip(*parts, strict=True)
    )
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    frequencies = frequencies[order]
    postings = np.repeat(np.arange(len(doc_ids), dtype=np.uint16), distinct_counts)[
        order
    ]
    term_starts = np.flatnonzero(flag_run_starts(terms))
    packed = doc_ids, lengths, postings, frequencies
    return pa.record_batch(
        {
            "n_documents": [len(doc_ids)],
            "n_terms": [lengths.sum()],
            "terms": [terms[term_starts]],
            "list_sizes": [np.diff(term_starts, append=len(terms)).astype(np.int32)],
        }
        | {
            name: [np.asarray(values, dtype).tobytes()]
            for (name, dtype), values in zip(
                _PACKED_DTYPES.items(), packed, strict=True
            )
        }
    )


def _read_shards(batches: Batches) -> Iterator[Shard]:
    for batch in batches:
        for row in range(len(batch)):
            arrays = {
                name: batch[name][row].values.to_numpy()
                for name in ("terms", "list_sizes")
            }
            packed = {
                name: np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in _PACKED_DTYPES.items()
            }
            yield Shard(**arrays, **packed)


def _iter_shard_groups(batches: Batches) -> Iterator[Iterator[Shard]]:
    """Lazily yield groups of consecutive shards to be searched together."""

    def assign_group_ids() -> Iterator[tuple[int, Shard]]:
        group_id, last_file, sizes = 0, None, []
        for batch in batches:
            for file, shard in zip(
                batch["file"].to_pylist(), _read_shards([batch]), strict=True
            ):
                sizes.append(len(shard.doc_ids))
                if (
                    file != last_file
                    or len(sizes) > _SHARD_BATCH_SIZE
                    or sum(sizes) > MAX_DOCUMENTS // 2
                ):
                    group_id = group_id + 1
                    last_file = file
                    sizes = sizes[-1:]
                yield group_id, shard

    return (
        map(itemgetter(1), group)
        for _, group in groupby(assign_group_ids(), itemgetter(0))
    )


def _search_shards(
    shared: Broadcast, ranking: _RankingParams, batches: Batches
) -> Batches:
    # Release Arrow memory that a reused worker holds from earlier jobs, since NumPy cannot use it.
    pa.default_memory_pool().release_unused()
    block = load_shared_value(shared)
    if not len(block.terms):
        return
    scores, doc_ids = np.zeros((2, len(block.ids), ranking.k), np.int64)
    scores += block.floors[:, None]
    queries = np.split(block.places, block.offsets[1:-1])
    for shards in _iter_shard_groups(batches):
        bm25_args = block.terms, block.idfs, ranking.mean_length, ranking.k1, ranking.b
        BM25Searcher(shards, *bm25_args).improve(queries, scores, doc_ids)
    is_hit = scores > block.floors[:, None]
    yield pa.record_batch(
        {
            "query_id": np.repeat(block.ids, is_hit.sum(axis=1)),
            "doc_id": doc_ids[is_hit],
            "score": scores[is_hit] * SCORE_UNIT,
        }
    )
