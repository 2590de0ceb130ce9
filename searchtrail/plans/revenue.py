"""Queries for search revenue attribution and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.analytics import attribution, baskets
from searchtrail.plans import shop
from searchtrail.schemas import PURCHASE_FIELDS, REPORT_FIELDS


def term_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each term's revenue by product."""
    return attribution.term_product_revenue(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS)
    )


def attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue per date that the report attributes once, multiple times or not at all."""
    return attribution.attribution_audit(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS)
    )


def last_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per date and term, attributing each purchase line at most once."""
    return attribution.last_click_attribution(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS)
    )


def cross_session_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by term and search-to-purchase lag, using a seven-day lookback window."""
    return attribution.cross_session_attribution(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS)
    )


def co_purchased_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products purchased together, with confidence and lift."""
    return baskets.co_purchased_products(
        shop.load_eligible_sessions(spark, folder, PURCHASE_FIELDS)
    )
