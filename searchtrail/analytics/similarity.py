"""Near-duplicate search terms, such as plurals, typos and reordered words.

Two terms are compared only if they match on a MinHash LSH band and also share one of their rarest
trigrams. The band separates unrelated terms. The trigram, which similar terms always share (the
prefix filter of Chaudhuri et al., 2006), splits the large buckets caused by popular words. Within
that join, two bitmaps per term prune nearly all remaining false positives with no false negatives
(Sandes et al., 2020), so little more than the result is ever shuffled. Buckets that are still
skewed are split into tiles, which are distributed across tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.functions.text import slug_trigrams
from searchtrail.operators.joins import join_aggregate
from searchtrail.workspace import materialize, repartition_for_fanout

HASHES_PER_BAND = 3
TILE_TERMS = 500

# Floating-point tolerance, so products such as 0.8 * 15 do not round up past an integer.
_EPSILON = 1e-9


def _band_hashes(bands: int) -> Column:
    """Aggregate `gram` into one hash per band of MinHash values."""
    minhashes = [
        f"min(xxhash64(gram, {seed}))" for seed in range(bands * HASHES_PER_BAND)
    ]
    return F.array(
        *[F.expr(f"xxhash64({', '.join(minhashes[i::bands])})") for i in range(bands)]
    )


def _bitmap(seed: int) -> Column:
    """Aggregate `gram` into a 64-bit bitmap in which each trigram flips one bit."""
    return F.expr(f"bit_xor(shiftleft(1L, hash(gram, {seed})))")


def _assign_buckets(trigram_sets: DataFrame, threshold: float, bands: int) -> DataFrame:
    """Assign each trigram set to one `bucket` per combination of band and prefix trigram.

    The prefix holds a set's rarest trigrams. The smaller set of a similar pair can have fewer
    unmatched trigrams, so it always matches within a shorter prefix, flagged by `leads` (Xiao et
    al., 2008). Each trigram also gets a bucket with `banded` set to false.
    """
    grams = trigram_sets.select("shape", F.explode("trigrams").alias("gram"))
    # Safe to broadcast: 37 word characters plus a padding character give under 55,000 trigrams.
    frequencies = F.broadcast(grams.groupBy("gram").count())
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "gram"))).gram
    signatures = (
        grams.join(frequencies, "gram")
        .groupBy("shape")
        .agg(
            rarest_first.alias("trigrams"),
            _band_hashes(bands).alias("bands"),
            _bitmap(1).alias("bits"),
            _bitmap(2).alias("more_bits"),
        )
    )
    size = F.size("trigrams")

    def max_unmatched(min_overlap: float) -> Column:
        return size - F.ceil(size * min_overlap - _EPSILON).cast("int")

    prefix = F.posexplode(F.slice("trigrams", 1, max_unmatched(threshold) + 1)).alias(
        "rarity", "gram"
    )
    in_short_prefix = F.col("rarity") <= max_unmatched(2 * threshold / (1 + threshold))
    return (
        signatures.withColumn("band", F.explode(F.array_append("bands", None)))
        .select("*", prefix)
        .withColumns(
            {
                "bucket": F.xxhash64("band", "gram"),
                "size": size,
                "leads": in_short_prefix,
            }
        )
        .withColumn("banded", F.col("band").isNotNull())
        .select(
            "gram", "banded", "bucket", "shape", "size", "bits", "more_bits", "leads"
        )
    )


def _tile_buckets(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the self-join, keyed by `tile`: the `leads` rows and all rows.

    Each left-right pair in a bucket shares exactly one tile. Terms with the same stem match on most
    bands and would be compared again in each, so a trigram's banded buckets are used only when they
    need fewer comparisons than its single unbanded bucket.
    """
    buckets = materialize(buckets)
    bucket_sizes = materialize(
        buckets.groupBy("gram", "banded", "bucket")
        .agg(F.count_if("leads").alias("leading"), F.count("*").alias("all"))
        .filter((F.col("leading") > 0) & (F.col("all") > 1))
    )
    pair_count = F.col("leading").cast("double") * F.col("all")
    pairs_saved = F.sum(F.when(F.col("banded"), -pair_count).otherwise(pair_count))
    strategies = F.broadcast(
        bucket_sizes.groupBy("gram").agg((pairs_saved > 0).alias("banded"))
    )
    selected_buckets = bucket_sizes.join(strategies, ["gram", "banded"]).drop(
        "gram", "banded"
    )
    bucket_rows = join_aggregate(buckets, selected_buckets.hint("merge"), ["bucket"])

    def assign_tiles(df: DataFrame, size_col: str, other_size_col: str) -> DataFrame:
        block = F.pmod(F.xxhash64("shape"), F.ceil(F.col(size_col) / TILE_TERMS))
        other_blocks = F.sequence(
            F.lit(0), F.ceil(F.col(other_size_col) / TILE_TERMS) - 1
        )
        replicated = df.withColumn(size_col, block).withColumn(
            other_size_col, F.explode(other_blocks)
        )
        tile = F.xxhash64("bucket", "leading", "all").alias("tile")
        return repartition_for_fanout(
            replicated.select(tile, "shape", "size", "bits", "more_bits"), "tile"
        )

    return assign_tiles(bucket_rows.filter("leads"), "leading", "all"), assign_tiles(
        bucket_rows, "all", "leading"
    )


def _find_similar_trigram_sets(
    trigram_sets: DataFrame, threshold: float, bands: int
) -> DataFrame:
    left, right = _tile_buckets(_assign_buckets(trigram_sets, threshold, bands))
    is_smaller = F.struct("a.size", "a.shape") < F.struct("b.size", "b.shape")
    max_distance = (F.col("a.size") + F.col("b.size")) * (
        (1 - threshold) / (1 + threshold)
    ) + _EPSILON

    def within_hamming_bound(bitmap: str) -> Column:
        return (
            F.bit_count(F.col(f"a.{bitmap}").bitwiseXOR(F.col(f"b.{bitmap}")))
            <= max_distance
        )

    candidates = (
        left.alias("a")
        .join(right.alias("b").hint("merge"), "tile")
        .filter(
            within_hamming_bound("bits")
            & within_hamming_bound("more_bits")
            & is_smaller
        )
        .select(F.col("a.shape").alias("shape_a"), F.col("b.shape").alias("shape_b"))
        .distinct()
    )
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = overlap / (F.size("grams_a") + F.size("grams_b") - overlap)
    return (
        candidates.join(trigram_sets.toDF("shape_a", "grams_a"), "shape_a")
        .join(trigram_sets.toDF("shape_b", "grams_b"), "shape_b")
        .select("shape_a", "shape_b", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def approx_similar_terms(
    records: DataFrame, threshold: float = 0.8, miss_rate: float = 0.001
) -> DataFrame:
    """Return term pairs whose word trigrams have a Jaccard `similarity` of at least `threshold`.

    Similarities are exact. The false negative probability is at most `miss_rate` at the threshold
    and lower for more similar pairs. Identical trigram sets are deduplicated before comparison.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    bands = math.ceil(math.log(miss_rate, 1 - threshold**HASHES_PER_BAND))
    terms = materialize(
        records.filter(F.col("search") != "")
        .select("search")
        .distinct()
        .withColumn("trigrams", slug_trigrams(F.col("search")))
        .withColumn("shape", F.unhex(F.md5(F.array_join("trigrams", ""))))
    )
    trigram_sets = repartition_for_fanout(
        terms.select("shape", "trigrams"), "shape"
    ).distinct()
    duplicate_sets = terms.groupBy("shape").count().filter(F.col("count") > 1)
    matches = _find_similar_trigram_sets(trigram_sets, threshold, bands).union(
        duplicate_sets.select("shape", "shape", F.lit(1.0))
    )
    term_lookup = terms.select("shape", "search")
    left_term = F.col("one")
    right_term = F.col("other")
    return (
        matches.join(term_lookup.toDF("shape_a", "one"), "shape_a")
        .join(term_lookup.toDF("shape_b", "other"), "shape_b")
        .filter((F.col("shape_a") != F.col("shape_b")) | (left_term < right_term))
        .select(
            F.least(left_term, right_term).alias("search_a"),
            F.greatest(left_term, right_term).alias("search_b"),
            "similarity",
        )
    )
