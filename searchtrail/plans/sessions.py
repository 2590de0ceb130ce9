"""Queries that filter, flatten, normalize and audit the session exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.analytics import audits
from searchtrail.functions.arrays import length
from searchtrail.operators import enrich, hits, traffic, visits
from searchtrail.plans import shop
from searchtrail.schemas import (
    PRODUCT_SCHEMA,
    PURCHASE_FIELDS,
    REPORT_FIELDS,
    VISIT_KEY,
)
from searchtrail.sources import sessions as shards

_LABEL_FIELDS = {"eventCategory", "eventLabel"}


def _select_session_summary(sessions: DataFrame) -> DataFrame:
    return traffic.session_revenue(sessions).select(
        "table_suffix", *VISIT_KEY, length("hits").alias("hit_count"), "revenue"
    )


def scan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exported sessions with the declared nested schema."""
    return shop.sessions(spark, folder)


def scan_day(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each session in yesterday's shards."""
    sessions = shop.sessions(spark, folder, {"hitNumber"})
    return _select_session_summary(shards.scan_day(sessions, shop.yesterday(spark)))


def scan_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each session in the shards of the last seven days."""
    sessions = shop.sessions(spark, folder, {"hitNumber"})
    return _select_session_summary(
        shards.scan_trailing_days(sessions, shop.today(spark))
    )


def union_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Union daily and intraday sessions, allowing for schema differences."""
    intraday = shop.table(spark, folder, "intraday_sessions")
    all_sessions = shards.union_sessions(shop.sessions(spark, folder), intraday)
    first_page = F.get("hits", 0).page
    return traffic.session_revenue(all_sessions).select(
        "table_suffix",
        *VISIT_KEY,
        F.col("device.deviceCategory").alias("device_category"),
        "revenue",
        first_page.pagePath.alias("first_path"),
        first_page.hostname.alias("first_hostname"),
        length("hits").alias("hit_count"),
        length(F.array_compact("hits.eventInfo.eventLabel")).alias("labelled_hits"),
        length(F.array_compact("hits.eventInfo.eventAction")).alias("action_hits"),
    )


def keep_hostname(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to sessions with a hit on one of the shop's hostnames."""
    sessions = shop.sessions(spark, folder, {"hostname"})
    return _select_session_summary(
        traffic.keep_hostname(sessions, shop.traffic(spark).hostname)
    )


def exclude_network(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out sessions from unknown or excluded networks."""
    sessions = shop.sessions(spark, folder, {"hitNumber"})
    return _select_session_summary(
        traffic.exclude_network(sessions, shop.traffic(spark).network)
    )


def session_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's reported revenue in currency units."""
    return traffic.session_revenue(shop.sessions(spark, folder)).select(
        *VISIT_KEY, "revenue"
    )


def eligible_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions that pass both the hostname and network filters."""
    return _select_session_summary(
        shop.load_eligible_sessions(spark, folder, {"hostname"})
    )


def flatten_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hit, with its search label and projected product fields."""
    columns = ["page_path", "event_category", "action_type", "search_label", "products"]
    return (
        shop.sessions(spark, folder, REPORT_FIELDS - {"hostname"})
        .transform(hits.flatten_hits)
        .transform(hits.tag_searches)
        .transform(hits.project_products)
        .select(*VISIT_KEY, "hit_number", *columns)
    )


def project_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hit's products, or an empty array if it has none."""
    flat_hits = hits.flatten_hits(
        shop.sessions(spark, folder, {"hitNumber", *PRODUCT_SCHEMA.names})
    )
    return hits.project_products(flat_hits).select(*VISIT_KEY, "hit_number", "products")


def tag_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hits, tagging search events with their raw query text."""
    flat_hits = hits.flatten_hits(
        shop.sessions(spark, folder, {"hitNumber", *_LABEL_FIELDS})
    )
    return hits.tag_searches(flat_hits).select(*VISIT_KEY, "hit_number", "search_label")


def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search label with its accent-folded form."""
    labels = hits.count_labels(shop.sessions(spark, folder, _LABEL_FIELDS))
    return enrich.fold_accents(labels, "label").select("label", "folded", "searches")


def normalize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Map each search label to the normalized slug used as its grouping key."""
    labels = hits.count_labels(shop.sessions(spark, folder, _LABEL_FIELDS))
    return enrich.normalize_terms(labels, "label").select("label", "search", "searches")


def roll_up_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Map each SKU in the sessions to its parent SKU."""
    skus = hits.count_skus(shop.sessions(spark, folder, {"productSku"}))
    return enrich.roll_up_skus(skus, "product_sku").select(
        "product_sku", "sku", "line_count"
    )


def normalize_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and reformat each session's date key."""
    return enrich.normalize_date_keys(shop.sessions(spark, folder).select(*VISIT_KEY))


def stitch_midnight_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge sessions split at midnight into complete visits."""
    return visits.stitch_midnight_visits(shop.sessions(spark, folder, {"hitNumber"}))


def shard_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues per shard."""
    return audits.shard_quality_audit(shop.sessions(spark, folder, {"hitNumber"}))


def traffic_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the traffic filtered out by each rule, per date."""
    sessions = shop.sessions(spark, folder, {"hostname"})
    return audits.traffic_filter_audit(sessions, shop.traffic(spark))


def robot_visitor_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect scrapers and shared visitor IDs that pass the traffic rules."""
    return audits.robot_visitor_days(
        shop.load_eligible_sessions(spark, folder, {"eventCategory", "isClick"})
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each purchasing session's reported revenue with its purchase lines."""
    return audits.revenue_reconciliation(
        shop.load_eligible_sessions(spark, folder, PURCHASE_FIELDS)
    )


def untracked_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Find searches that appear in URLs but have no tracking event."""
    return audits.untracked_searches(
        shop.load_eligible_sessions(spark, folder, {"pagePath", *_LABEL_FIELDS})
    )


def feed_export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find visits with missing or extra hits in the export compared with the raw feed."""
    feed = shop.table(spark, folder, "hit_feed")
    return audits.feed_export_reconciliation(
        feed, shop.sessions(spark, folder, {"hitNumber"})
    )
