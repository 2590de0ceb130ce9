"""Market basket analysis of products purchased and terms searched in the same session.

Identical baskets are first merged into one weighted row, so duplicates add no further work.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.purchases import bought_lines
from searchtrail.functions.segments import journey
from searchtrail.workspace import materialize


def _weighted_baskets(sessions: DataFrame, items: Column) -> tuple[DataFrame, int]:
    """Return the distinct non-empty baskets and the number of sessions that have one.

    Each row has an itemset prefix (`chosen`, initially empty), the sorted remaining items (`rest`),
    a `weight` and a `row` ID.
    """
    basket = F.sort_array(F.array_distinct(F.filter(items, lambda item: item != "")))
    non_empty_baskets = F.filter(
        F.array(basket), lambda basket_items: F.size(basket_items) > 0
    )
    session_baskets = sessions.select(
        F.array().cast("array<string>").alias("chosen"),
        F.explode(non_empty_baskets).alias("rest"),
        F.lit(1).alias("weight"),
    )
    baskets = _merge_baskets(session_baskets)
    return baskets, baskets.agg(F.sum("weight")).first()[0] or 0


def _merge_baskets(baskets: DataFrame) -> DataFrame:
    merged = baskets.groupBy("chosen", "rest").agg(F.sum("weight").alias("weight"))
    return materialize(merged.withColumn("row", F.monotonically_increasing_id()))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend each prefix with each remaining item in turn, keeping the items after it as `rest`.

    The shuffle in the merge also redistributes a large basket's extensions across tasks.
    """
    extensions = baskets.select("*", F.posexplode("rest").alias("place", "item"))
    suffix_length = F.size("rest") - F.col("place") - 1
    return _merge_baskets(
        extensions.filter(suffix_length > 0).select(
            F.array_append("chosen", F.col("item")).alias("chosen"),
            F.slice("rest", F.col("place") + 2, suffix_length).alias("rest"),
            "weight",
        )
    )


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.select("row", "chosen", "weight", F.explode("rest").alias("item"))


def _count_support(baskets: DataFrame) -> DataFrame:
    """Compute the support count (`baskets`) for each `chosen` prefix and subsequent `item`."""
    return (
        _explode_items(baskets)
        .groupBy("chosen", "item")
        .agg(F.sum("weight").alias("baskets"))
    )


def _prune_infrequent_items(
    baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Drop items that do not form a frequent itemset with the basket's prefix."""
    return (
        _explode_items(baskets)
        .join(frequent_itemsets, ["chosen", "item"], "left_semi")
        .groupBy("row", "chosen", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
    )


def co_purchased_products(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return pairs of parent products purchased in the same session, with confidence and lift.

    `confidence` is the fraction of baskets containing `sku_a` that also contain `sku_b`. `lift` is
    the confidence divided by the fraction of all baskets that contain `sku_b`.
    """
    baskets, basket_count = _weighted_baskets(sessions, bought_lines(tracking).sku)
    item_counts = _count_support(baskets).select("item", "baskets")
    pairs = _count_support(_extend_itemsets(baskets)).select(
        F.col("chosen")[0], "item", "baskets"
    )
    confidence = F.col("baskets") / F.col("baskets_a")
    return (
        pairs.toDF("sku_a", "sku_b", "baskets")
        .join(item_counts.toDF("sku_a", "baskets_a"), "sku_a")
        .join(item_counts.toDF("sku_b", "baskets_b"), "sku_b")
        .select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * basket_count / F.col("baskets_b"),
            }
        )
    )


def frequent_term_sets(
    sessions: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
    tracking: Tracking = DEFAULT_TRACKING,
) -> DataFrame:
    """Mine frequent itemsets of two to `max_size` terms searched in the same session.

    Each pass extends only the frequent itemsets by one term, which avoids enumerating every
    combination in a long bot session. Counts are exact.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    baskets, basket_count = _weighted_baskets(sessions, journey(tracking))
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(basket_count * min_support)
    )
    levels = [_count_support(baskets).filter(is_frequent)]
    while len(levels) < max_size:
        baskets = _extend_itemsets(_prune_infrequent_items(baskets, levels[-1]))
        levels.append(materialize(_count_support(baskets).filter(is_frequent)))
    return reduce(DataFrame.union, levels[1:]).select(
        F.concat_ws(" ", "chosen", "item").alias("term_set"),
        (F.size("chosen") + 1).cast("long").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )
