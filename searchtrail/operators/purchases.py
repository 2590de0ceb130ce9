"""Explode purchases into rows without a shuffle. Sessions with the same key are not merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.money import to_units
from searchtrail.functions.purchases import bought_lines, bought_products


def _explode_purchases(sessions: DataFrame, purchases: Column) -> DataFrame:
    exploded = sessions.select("*", F.inline(purchases)).drop("hits")
    return exploded.withColumn("revenue", to_units(F.col("micros")))


def purchase_lines(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return one row per product in each purchase hit, with its parent `sku` and its `revenue`."""
    return _explode_purchases(sessions, bought_lines(tracking))


def purchases_by_sku(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return one row per session and purchased parent `sku`, summing `revenue` over its lines."""
    return _explode_purchases(sessions, bought_products(tracking))
