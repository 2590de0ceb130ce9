"""Offline ranking evaluation using logged result listings and clicks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.functions.arrays import count_where, total
from searchtrail.operators.joins import join_aggregate


def click_scores(impressions: DataFrame) -> DataFrame:
    """Build a baseline ranking whose `score` is the click count per term and product."""
    return (
        impressions.filter("clicked")
        .groupBy("search", "sku")
        .agg(F.count("*").alias("score"))
    )


def evaluate_reranking(
    listings: DataFrame, scores: DataFrame, propensity: Callable[[Column], Column]
) -> DataFrame:
    """Estimate the clicks each term would have received with its results ranked by `scores`.

    Products are reranked within the positions they occupy, and ties keep their original order.
    Each click is weighted by the examination propensity of its new position divided by that of its
    logged position. Identical listings are evaluated once, so frequent searches do not cause skew.

    Args:
        listings: Output of `results.result_listings`.
        scores: `search`, `sku` and `score`. Missing pairs score 0; duplicates use the maximum.
        propensity: Maps a position to its examination probability; see
            `models.position_bias.fit_examination`.

    Returns:
        `search`, `listings`, `changed_listings`, `click_count`, `estimated_clicks`, and `lift`
        (the ratio of estimated to logged clicks).
    """
    sku, weight = F.col("sku"), F.col("count")
    impressions = (
        listings.groupBy("search", "shown", "chosen")
        .count()
        .withColumn(
            "listing", F.unhex(F.sha2(F.to_json(F.struct("shown", "chosen")), 256))
        )
        .withColumn("sku", F.explode(F.array_distinct("shown")))
        .filter(sku != "")
        .withColumn("position", F.array_position("shown", sku))
        .withColumn("clicked", F.array_position("chosen", sku) > 0)
    )
    max_scores = scores.groupBy("search", "sku").agg(F.max("score").alias("score"))
    entry = F.struct((-F.zeroifnull("score")).alias("rank"), "position", "clicked")
    reranked = (
        join_aggregate(impressions, max_scores, ["search", "sku"], "left")
        .groupBy("search", "listing", "count")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("places", F.sort_array("entries.position"))
    )

    def reweight_click(item: Column, new_position: Column) -> Column:
        ratio = F.try_divide(propensity(new_position), propensity(item.position))
        return F.when(
            item.clicked, F.when(new_position == item.position, 1.0).otherwise(ratio)
        )

    estimated_clicks = F.zeroifnull(
        total(F.zip_with("entries", "places", reweight_click))
    )
    is_changed = (F.col("entries.position") != F.col("places")).cast("long")
    return (
        reranked.groupBy("search")
        .agg(
            F.sum(weight).alias("listings"),
            F.sum(weight * is_changed).alias("changed_listings"),
            F.sum(weight * count_where("entries", lambda e: e.clicked)).alias(
                "click_count"
            ),
            F.sum(weight * estimated_clicks).alias("estimated_clicks"),
        )
        .withColumn("lift", F.try_divide("estimated_clicks", "click_count"))
    )
