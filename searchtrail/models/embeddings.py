"""Build search term embeddings and find nearest neighbours as candidate synonyms.

Embeddings are a sparse random projection of the term-context positive pointwise mutual information
(PPMI) matrix, which word2vec implicitly factorises (Levy and Goldberg, 2014). This needs only joins
and aggregations, so the vocabulary never has to fit on one machine.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import let
from searchtrail.functions.segments import segment_outcomes
from searchtrail.operators.joins import join_aggregate, with_group_totals
from searchtrail.operators.ranking import top_per_group
from searchtrail.workspace import materialize, repartition_for_fanout

# Number of coordinates each context is projected onto, each with a random sign.
NONZEROS_PER_CONTEXT = 8

# Approximate number of terms per tile side. Bounds memory usage without affecting results.
_TILE_SIZE = 2_048
_TILE_KEY = ("context", "low", "high")


def count_term_contexts(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Count co-occurrences (`times`) of each term and `context` (clicked product or adjacent term).

    Consecutive searches with no click in between are adjacent, as in a query rewrite. Each term is
    also its own context, which makes its embedding similar to those of its rewrites.
    """

    def attach_contexts(searches: Column) -> Column:
        def build_contexts(search: Column, index: Column) -> Column:
            prev_search = F.get(searches, index - 1)
            next_search = F.get(searches, index + 1)
            prev_term = F.when(F.size(prev_search.clicks) == 0, prev_search.search)
            next_term = F.when(F.size(search.clicks) == 0, next_search.search)
            terms = F.array_compact(F.array(prev_term, search.search, next_term))
            products = F.transform(
                search.clicks.sku, lambda sku: F.concat(F.lit("sku:"), sku)
            )
            contexts = F.array_remove(F.array_union(terms, products), "sku:")
            return F.struct(search.search.alias("search"), contexts.alias("contexts"))

        return F.transform(searches, build_contexts)

    non_empty_searches = F.filter(
        segment_outcomes(tracking), lambda search: search.search != ""
    )
    return (
        sessions.select(F.inline(let(non_empty_searches, attach_contexts)))
        .select("search", F.explode("contexts").alias("context"))
        .groupBy("search", "context")
        .agg(F.count("*").alias("times"))
    )


def compute_context_weights(counts: DataFrame) -> DataFrame:
    """Return term-context pairs with positive PMI, with `weight` as PMI * log1p(`times`)."""
    counts = materialize(counts)
    total_count = float(counts.agg(F.sum("times")).first()[0] or 0)
    by_term = with_group_totals(counts, ["search"], of_term=F.sum("times"))
    by_context = counts.groupBy("context").agg(F.sum("times").alias("of_context"))
    pmi = F.log(F.col("times") * total_count / F.col("of_term") / F.col("of_context"))
    return (
        join_aggregate(by_term, by_context, ["context"])
        .select("search", "context", (pmi * F.log1p("times")).alias("weight"))
        .filter(F.col("weight") > 0)
    )


def build_term_vectors(weights: DataFrame, dimensions: int = 128) -> DataFrame:
    """Project each term's weights to a unit `vector`, approximately preserving cosine similarity."""
    context_hash = F.xxhash64("context", "copy")
    coordinates = (
        weights.withColumn("copy", F.explode(F.lit(list(range(NONZEROS_PER_CONTEXT)))))
        .groupBy("search", F.pmod(context_hash, dimensions).cast("int").alias("axis"))
        .agg(F.sum(F.signum(context_hash) * F.col("weight")).alias("value"))
    )
    sparse_vectors = coordinates.groupBy("search").agg(
        F.map_from_entries(F.collect_list(F.struct("axis", "value"))).alias("values"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
    )
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(dimensions - 1)),
        lambda axis: F.coalesce(
            F.try_element_at("values", axis) / F.col("norm"), F.lit(0.0)
        ),
    ).cast("array<float>")
    return sparse_vectors.filter(F.col("norm") > 0).select(
        "search", vector.alias("vector")
    )


def find_nearest_terms(
    weights: DataFrame, vectors: DataFrame, count: int = 5
) -> DataFrame:
    """Return each term's `count` nearest neighbours by exact cosine similarity, as `synonym`.

    Neighbours must share a context and have positive similarity. Similarities are rounded to six
    decimals, with ties broken by name. All pairs within a context are compared, so the cost is
    quadratic in its size. To distribute the work, terms are hashed into blocks and each pair of
    blocks forms a tile. A term's global top-k is contained in the union of its per-tile top-k.
    """
    contexts = (
        weights.groupBy("context")
        .count()
        .filter(F.col("count") > 1)
        .select("context", F.ceil(F.col("count") / _TILE_SIZE).alias("blocks"))
    )
    tiled_terms = (
        join_aggregate(weights, contexts, ["context"])
        .join(vectors, "search")
        .withColumn("block", F.pmod(F.xxhash64("search"), F.col("blocks")))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .select(*_TILE_KEY, "block", "search", "vector")
    )
    sorted_tiles = repartition_for_fanout(tiled_terms, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block", "search"
    )
    pairs = _find_nearest_per_tile(sorted_tiles, count).groupBy("search", "synonym")
    pairs = pairs.agg(F.max("similarity").alias("similarity"))
    return top_per_group(
        pairs, ["search"], [F.desc("similarity"), "synonym"], count, "place"
    )


def _find_nearest_per_tile(sorted_tiles: DataFrame, count: int) -> DataFrame:
    """Stream over sorted tiles and find each term's `count` nearest neighbours per tile."""

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _batch_by_tile(batches):
            blocks = tile["block"].to_numpy()
            if tile["low"][0] == tile["high"][0]:
                similarities = _cosine_similarities(tile, tile)
                np.fill_diagonal(similarities, 0)
                yield _select_nearest(
                    tile["search"], tile["search"], similarities, count
                )
            elif split_index := np.searchsorted(blocks, blocks[-1]):
                low, high = tile[:split_index], tile[split_index:]
                similarities = _cosine_similarities(low, high)
                yield _select_nearest(
                    low["search"], high["search"], similarities, count
                )
                yield _select_nearest(
                    high["search"], low["search"], similarities.T, count
                )

    return sorted_tiles.mapInArrow(
        find_nearest, "search string, synonym string, similarity double"
    )


def _batch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]) for name in _TILE_KEY
        ]
        starts = [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1]
        yield from (rows[start:end] for start, end in pairwise(starts))
        pending = [rows[starts[-1] :]]
    yield from pending


def _cosine_similarities(
    left_batch: pa.RecordBatch, right_batch: pa.RecordBatch
) -> np.ndarray:
    """Return pairwise cosine similarities, scaled by 1e6 and rounded to integers."""
    left, right = (
        batch["vector"].flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)
        for batch in (left_batch, right_batch)
    )
    return np.rint(left @ right.T * 1e6).astype(np.int32)


def _select_nearest(
    terms: pa.Array, candidates: pa.Array, similarities: np.ndarray, count: int
) -> pa.RecordBatch:
    """Select each term's `count` most similar `candidates`, breaking ties by input order."""
    sort_keys = similarities.astype(np.int64, order="C") * -len(candidates) + np.arange(
        len(candidates)
    )
    top_indices = np.argpartition(sort_keys, min(count, len(candidates)) - 1, axis=1)[
        :, :count
    ]
    term_indices, offsets = np.nonzero(
        np.take_along_axis(similarities, top_indices, axis=1) > 0
    )
    candidate_indices = top_indices[term_indices, offsets]
    return pa.record_batch(
        {
            "search": terms.take(term_indices),
            "synonym": candidates.take(candidate_indices),
            "similarity": similarities[term_indices, candidate_indices] / 1e6,
        }
    )


def term_embeddings(
    sessions: DataFrame,
    dimensions: int = 128,
    count: int = 5,
    tracking: Tracking = DEFAULT_TRACKING,
) -> DataFrame:
    """Return one row per term with its `vector`, ranked `synonyms` and their `similarities`."""
    weights = materialize(
        compute_context_weights(count_term_contexts(sessions, tracking=tracking))
    )
    vectors = materialize(build_term_vectors(weights, dimensions))
    neighbours = (
        find_nearest_terms(weights, vectors, count)
        .groupBy("search")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "synonym", "similarity"))
            ).alias("near")
        )
    )
    return vectors.join(neighbours, "search", "left").select(
        "search",
        "vector",
        F.coalesce("near.synonym", F.array()).alias("synonyms"),
        F.coalesce("near.similarity", F.array()).alias("similarities"),
    )
