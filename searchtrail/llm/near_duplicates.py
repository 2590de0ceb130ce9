"""Near-duplicate document grouping using MinHash LSH with tensored banding.

Each document gets several half-keys of a few minhashes each, and every pair of half-keys is the key
of one hash table. Thus m half-keys serve m(m-1)/2 tables, and the number of minhashes grows with
the square root of the table count. See Andoni and Indyk, "Efficient Algorithms for Substring Near
Neighbor Problem" (2006). Documents that share a bucket are candidates, and are verified on their
full shingle sets.

A skewed bucket may hold a third of the corpus, so its pairs are never materialised:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Verify each bucket member against the bucket's lowest-ID document. This resolves most buckets.
3. In buckets that still span multiple groups, prune members that share too few shingles with all
   other groups combined. These documents have only boilerplate in common.
4. Compare the remaining documents exactly in bounded-size tiles, which emit one edge per document.
"""

from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.llm.identity import deduplicate_by_id
from searchtrail.llm.shingles import (
    LINKS_SCHEMA,
    SHINGLE_SETS_SCHEMA,
    SIGNATURES_SCHEMA,
    sets,
    signatures,
    find_tile_links,
)
from searchtrail.operators.graphs import connected_components
from searchtrail.operators.joins import join_aggregate
from searchtrail.workspace import broadcast_if_small, snapshot, repartition_for_fanout

MINHASHES_PER_HALF_KEY = 3
# Minimum weight of a document when sizing blocks, which bounds the documents per block.
_MIN_SHINGLES = 256


def required_half_keys(threshold: float, miss_rate: float) -> int:
    """Return the minimum half-key count that meets `miss_rate` for a pair at `threshold`.

    A pair is missed if it shares fewer than two half-keys.
    """
    p_match = threshold**MINHASHES_PER_HALF_KEY
    return next(
        m
        for m in count(2)
        if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match) <= miss_rate
    )


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-5,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Each document is represented by its set of word shingles, after lowercasing A-Z and splitting on
    ASCII whitespace. A text shorter than `shingle_size` is a single shingle. A null or blank text
    has no shingles and forms its own group. Rows with a null ID are dropped, duplicate IDs keep the
    row with the greatest text, and other columns are ignored.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        threshold: Minimum Jaccard similarity to link a pair, compared as an exact fraction.
        shingle_size: Number of words per shingle.
        miss_rate: Probability that a pair exactly at the threshold shares no bucket. It falls
            steeply for more similar pairs.
        block_shingles: Approximate number of shingles on each side of a tile. It bounds memory
            use and does not affect the result.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the group's smallest ID), and `kept`, which is true
        for the document with that ID.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_size > 0):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < miss_rate < 1 and shingle_words > 0"
        )
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    n_half_keys = required_half_keys(threshold, miss_rate)
    compute_signatures = partial(
        signatures, shingle_size, n_half_keys, MINHASHES_PER_HALF_KEY
    )
    doc_signatures = snapshot(texts.mapInArrow(compute_signatures, SIGNATURES_SCHEMA))
    representatives = snapshot(
        doc_signatures.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), F.first("half_keys").alias("half_keys"))
    )

    members = snapshot(_bucket_members(representatives))
    candidate_ids = members.select(
        F.explode(F.array("doc_id", "partner")).alias("doc_id")
    ).distinct()
    candidates = texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
    shingle_sets = snapshot(
        candidates.mapInArrow(partial(sets, shingle_size), SHINGLE_SETS_SCHEMA)
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    components = _find_verified_components(
        members, shingle_sets, exact_threshold, block_shingles
    )

    nodes = doc_signatures.drop("half_keys").join(
        representatives.select("fingerprint", F.col("doc_id").alias("node")),
        "fingerprint",
        "left",
    )
    component_id = F.coalesce("root", "node")
    return (
        nodes.withColumn("node", F.coalesce("node", "doc_id"))
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `partner` (the bucket's smallest ID), excluding self-pairs.

    Table keys match only if both half-keys match, so keys are built from shared half-keys alone
    and most documents never enter a hash table.
    """
    half_keys = representatives.select("doc_id", F.explode("half_keys").alias("half"))
    shared_keys = (
        half_keys.groupBy("half").count().filter(F.col("count") > 1).select("half")
    )
    keys_by_doc = snapshot(
        _sort_merge_join(half_keys, shared_keys, "half")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .filter(F.size("halves") > 1)
    )
    preceding_keys = F.slice("halves", 1, F.col("place"))
    entries = (
        keys_by_doc.select(
            "doc_id", "halves", F.posexplode("halves").alias("place", "half")
        )
        .select("doc_id", "half", F.explode(preceding_keys).alias("other_half"))
        .select(F.xxhash64("half", "other_half").alias("bucket"), "doc_id")
    )
    min_ids = _find_multi_value_keys(entries, "bucket", "doc_id").withColumnRenamed(
        "least", "partner"
    )
    return _sort_merge_join(entries, min_ids, "bucket").filter(
        F.col("doc_id") != F.col("partner")
    )


def _sort_merge_join(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Join with a sort-merge hint.

    Spark estimates the size of exploded rows from their source, and would otherwise broadcast too
    much data.
    """
    return join_aggregate(df, agg_df.hint("merge"), [key])


def _find_multi_value_keys(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the keys with more than one distinct value, and their minimum value as `least`."""
    bounds = df.groupBy(key).agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    return bounds.filter(F.col("least") < F.col("greatest")).drop("greatest")


def _find_verified_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Map each `node` to its component's `root`, linking all similar pairs that share a bucket."""
    pairs = members.select("doc_id", "partner").distinct()
    components = connected_components(
        _filter_similar_pairs(pairs, shingle_sets, threshold)
    )
    member_groups = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("group"))
    unresolved = snapshot(
        _filter_multi_group_buckets(member_groups.select("bucket", "group").distinct())
    )
    if unresolved.isEmpty():
        return components
    documents = _filter_by_groups(
        member_groups.select("doc_id", "group").distinct(), unresolved
    )
    candidates = snapshot(_filter_link_candidates(documents, shingle_sets, threshold))
    unresolved = snapshot(
        _filter_multi_group_buckets(_filter_by_groups(unresolved, candidates))
    )
    if unresolved.isEmpty():
        return components
    tile_keys = "cluster", "low", "high"
    tiles = repartition_for_fanout(
        _tiles(unresolved, candidates, shingle_sets, block_shingles), *tile_keys
    ).groupBy(*tile_keys)
    edges = tiles.applyInArrow(
        lambda tile: find_tile_links(threshold, tile), LINKS_SCHEMA
    )
    return connected_components(components.union(snapshot(edges)))


def _with_shingle_sets(ids: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join each row of `ids` to its shingle set on `doc_id`."""
    return shingle_sets.join(broadcast_if_small(ids), "doc_id")


def _filter_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    pair_sets = _with_shingle_sets(pairs, shingle_sets).join(
        shingle_sets.toDF("partner", "others"), "partner"
    )
    n_shared = F.size(F.array_intersect("shingles", "others")).cast("long")
    n_total = F.size("shingles").cast("long") + F.size("others")
    numerator, denominator = threshold.as_integer_ratio()
    return pair_sets.filter(
        n_shared * (numerator + denominator) >= n_total * numerator
    ).select("doc_id", "partner")


def _filter_multi_group_buckets(groups: DataFrame) -> DataFrame:
    """Return `bucket`, `group` and the minimum group (`least`) for buckets with multiple groups."""
    groups = groups.select("bucket", "group")
    return join_aggregate(
        groups, _find_multi_value_keys(groups, "bucket", "group"), ["bucket"]
    )


def _filter_by_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return join_aggregate(df, groups.select("group").distinct(), ["group"])


def _filter_link_candidates(
    documents: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep documents whose shingle overlap with all other groups combined meets the threshold."""
    doc_sets = _with_shingle_sets(documents, shingle_sets).withColumn(
        "size", F.size("shingles").cast("long")
    )
    exploded = doc_sets.select(
        "doc_id", "group", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = _find_multi_value_keys(exploded, "shingle", "group").select(
        "shingle"
    )
    counts = (
        _sort_merge_join(exploded, shared_shingles, "shingle")
        .groupBy("doc_id", "group", "size")
        .count()
    )
    meets_threshold = (
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return counts.filter(meets_threshold).select("doc_id", "group")


def _tiles(
    unresolved: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    block_shingles: int,
) -> DataFrame:
    """Hash-partition each cluster of bucket-connected groups into blocks, and pair the blocks.

    The cluster's largest group gets dedicated blocks, which are not paired with each other. This
    keeps the cost linear in group size for a very large group with a few unresolved neighbours.
    """
    clusters = connected_components(unresolved.select("group", "least")).toDF(
        "group", "cluster"
    )
    weight = F.greatest(F.size("shingles"), F.lit(_MIN_SHINGLES))
    clustered = _filter_by_groups(candidates, unresolved).join(
        clusters, "group", "left"
    )
    clustered = clustered.withColumn("cluster", F.coalesce("cluster", "group"))
    documents = snapshot(
        _with_shingle_sets(clustered, shingle_sets).withColumn("weight", weight)
    )
    group_weights = documents.groupBy("cluster", "group").agg(
        F.sum("weight").alias("weight")
    )
    block_layout = group_weights.groupBy("cluster").agg(
        F.max_by("group", F.struct("weight", "group")).alias("largest"),
        F.ceil(F.max("weight") / block_shingles).alias("own_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "mixed_blocks"
        ),
    )
    n_dedicated = F.col("own_blocks")
    n_mixed = F.col("mixed_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_largest = F.col("group") == F.col("largest")
    block = F.when(in_largest, n_mixed + F.pmod(doc_hash, n_dedicated)).otherwise(
        F.pmod(doc_hash, n_mixed)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_mixed).otherwise(n_mixed + n_dedicated) - 1
    )
    return (
        join_aggregate(documents, block_layout, ["cluster"])
        .select(
            "cluster",
            "doc_id",
            "shingles",
            block.alias("block"),
            paired_blocks.alias("opposite"),
        )
        .withColumn("opposite", F.explode("opposite"))
        .withColumns(
            {
                "low": F.least("block", "opposite"),
                "high": F.greatest("block", "opposite"),
            }
        )
        .drop("opposite")
    )
