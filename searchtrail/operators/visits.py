"""Deduplicate and merge exported rows that belong to the same visit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.functions.arrays import length
from searchtrail.functions.money import declared_revenue_micros, sum_in_units
from searchtrail.operators.enrich import filter_valid_dates


def version_sort_key() -> Column:
    """Return the sort key for session versions: `landed_at`, then hit count, then revenue."""
    return F.struct(
        "landed_at",
        length("hits").alias("hit_count"),
        declared_revenue_micros().alias("micros"),
    )


def stitch_midnight_visits(sessions: DataFrame) -> DataFrame:
    """Return one row per visit, merging the parts that the export split at midnight.

    Each day is deduplicated to its most complete version. A visit id that reappears after a gap of
    at least one day starts a new visit. The window holds one row per calendar day of a visit id.
    """
    visit_key = ["fullvisitorid", "visitid"]
    daily_parts = (
        filter_valid_dates(sessions.dropna(subset=visit_key))
        .groupBy(*visit_key, "day")
        .agg(F.max(version_sort_key()).alias("part"))
    )
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy(*visit_key).orderBy("day")
    )
    return (
        daily_parts.withColumn("streak", streak_id)
        .groupBy(*visit_key, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("part.hit_count").alias("hit_count"),
            sum_in_units("part.micros").alias("revenue"),
        )
        .drop("streak")
    )
