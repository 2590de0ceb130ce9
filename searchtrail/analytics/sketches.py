"""Estimates from fixed-size, mergeable sketches, for when exact counts are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.dates import to_day
from searchtrail.functions.hits import search_label
from searchtrail.functions.text import slug
from searchtrail.operators.enrich import filter_valid_dates
from searchtrail.sources.tables import DayTable
from searchtrail.workspace import materialize

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def _visitor_sketch(condition: Column | bool = True) -> Column:
    """Aggregate non-null visitor IDs into a sketch. IDs are hashed because sketches skip ``''``."""
    visitor_id = F.col("fullvisitorid")
    should_count = visitor_id.isNotNull() & F.lit(condition)
    return F.hll_sketch_agg(F.when(should_count, F.xxhash64(visitor_id)), SKETCH_BITS)


def approx_term_reach(records: DataFrame) -> DataFrame:
    """Estimate how many distinct visitors searched for each term, and how many clicked."""
    return records.groupBy("search").agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_estimate(_visitor_sketch()).alias("visitors"),
        F.hll_sketch_estimate(_visitor_sketch(F.col("click") == 1)).alias(
            "clicking_visitors"
        ),
    )


class SearcherSketches:
    """A table of daily HyperLogLog sketches of searchers. No visitor IDs are stored."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.table = DayTable(spark, name, StructType().add("sketch", BinaryType()))

    def store(self, records: DataFrame) -> None:
        """Overwrite the sketch of each valid date in `records`, which must hold complete days."""
        valid_records = filter_valid_dates(
            records.filter(F.col("fullvisitorid").isNotNull())
        )
        by_day = valid_records.groupBy(F.col("date").alias("report_day"))
        sketches = materialize(by_day.agg(_visitor_sketch().alias("sketch")))
        report_days = [
            row.report_day for row in sketches.select("report_day").collect()
        ]
        self.table.replace_days(sketches, report_days)

    def rolling(self, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate distinct searchers per stored day over trailing windows of `spans` days."""

        def estimate_searchers(span: int) -> Column:
            union = F.hll_union_agg(F.when(F.col("age") < span, F.col("sketch")))
            return F.hll_sketch_estimate(union).alias(f"searchers_{span}d")

        return (
            self.table.read()
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))))
            .groupBy(F.date_add(to_day("report_day"), "age").alias("day"))
            .agg(F.min("age").alias("newest"), *map(estimate_searchers, spans))
            .filter(F.col("newest") == 0)
            .drop("newest")
        )


def approx_heavy_terms(
    sessions: DataFrame, share: float = 0.002, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return the heavy hitters: terms that account for at least `share` of all search events.

    Terms below half of `share` are never returned. Each task keeps a frequent-items sketch whose
    size depends only on `share`. Its count error is less than a tenth of that share.
    """
    labels = F.array_compact(
        F.transform("hits", lambda hit: search_label(hit, tracking))
    )
    searches = sessions.select(F.explode(F.transform(labels, slug)).alias("search"))
    cutoff = 0.75 * share
    k = math.ceil(2 / share)
    max_tracked = math.ceil(40 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("search"), F.lit(k), F.lit(max_tracked)
    )
    return (
        searches.filter(F.col("search") != "")
        .agg(top_k.alias("heaviest"), F.count("*").alias("total_searches"))
        .select(F.inline("heaviest").alias("search", "searches"), "total_searches")
        .filter(F.col("searches") >= cutoff * F.col("total_searches"))
    )


def approx_revenue_quantiles(
    visitor_days: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily p50, p90 and p99 revenue per buyer, for searchers and non-searchers.

    A quantile's relative rank error is at most `1 / accuracy`.
    """
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("user_revenue", list(levels.values()), accuracy)
    return (
        visitor_days.filter(F.col("user_revenue") > 0)
        .groupBy("date", F.col("search_flg").isNotNull().alias("searched"))
        .agg(
            F.count("*").alias("buyers"),
            *[quantiles[index].alias(name) for index, name in enumerate(levels)],
        )
    )
