"""The search report and its intermediate steps, for tracing a metric back to its source hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.functions.arrays import length
from searchtrail.operators import purchases, report, searches
from searchtrail.operators.hits import flatten_hits
from searchtrail.plans import shop
from searchtrail.schemas import (
    CLICK_FIELDS,
    PURCHASE_FIELDS,
    REPORT_FIELDS,
    SEARCH_FIELDS,
    VISIT_KEY,
)
from searchtrail.sources.sessions import scan_trailing_days

_SEARCH_HIT_COLUMNS = (*VISIT_KEY, "segment", "search", "hit_number")


def _load_segments(spark: SparkSession, folder: str) -> DataFrame:
    segments = searches.segment_searches(
        shop.load_eligible_sessions(spark, folder, SEARCH_FIELDS)
    )
    return searches.carry_search_phrase(segments)


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return report.summarize_sessions(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS)
    )


def _select_measure(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return visitor_day_kpis(spark, folder).select(*report.VISITOR_DAY_KEY, name)


def segment_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hit with its search segment number."""
    segments = searches.segment_searches(
        shop.load_eligible_sessions(spark, folder, SEARCH_FIELDS)
    )
    return flatten_hits(segments).select(*VISIT_KEY, "hit_number", "segment")


def carry_search_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hit with the phrase of the preceding search, if any."""
    flat_hits = flatten_hits(_load_segments(spark, folder))
    return flat_hits.select(*VISIT_KEY, "hit_number", "segment", "phrase", "search")


def keep_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to hits that follow a search with a phrase."""
    return flatten_hits(
        searches.keep_search_hits(_load_segments(spark, folder))
    ).select(*_SEARCH_HIT_COLUMNS)


def search_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per search segment: a search event and the hits up to the next one."""
    first_hit = F.col("hits")[0].hitNumber.alias("first_hit")
    hit_count = length("hits").alias("hit_count")
    segments = _load_segments(spark, folder).filter(F.col("segment") > 0)
    return segments.select(
        *VISIT_KEY, "segment", "phrase", "search", first_hit, hit_count
    )


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return all search hits with results page, result click and bounce indicators."""
    flagged_hits = searches.search_hits(
        shop.load_eligible_sessions(spark, folder, CLICK_FIELDS)
    )
    return flagged_hits.select(
        *_SEARCH_HIT_COLUMNS, "on_results", "sku_clicked", "bounce"
    )


def flag_results_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flag search hits that occurred on a results page."""
    return search_hits(spark, folder).select(*_SEARCH_HIT_COLUMNS, "on_results")


def detect_result_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search hit with the SKU credited with a result click, if any."""
    return search_hits(spark, folder).select(*_SEARCH_HIT_COLUMNS, "sku_clicked")


def flag_search_bounces(spark: SparkSession, folder: str) -> DataFrame:
    """Flag search hits where the session ended on a results page."""
    return search_hits(spark, folder).select(*_SEARCH_HIT_COLUMNS, "bounce")


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per purchased line item."""
    lines = purchases.purchase_lines(
        shop.load_eligible_sessions(spark, folder, PURCHASE_FIELDS)
    )
    return lines.select(
        *VISIT_KEY, "hit_number", "product_sku", "sku", "quantity", "revenue"
    )


def purchases_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each session's purchases by parent SKU."""
    sku_purchases = purchases.purchases_by_sku(
        shop.load_eligible_sessions(spark, folder, PURCHASE_FIELDS)
    )
    return sku_purchases.select(*VISIT_KEY, "sku", "revenue")


def clicked_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clicked SKUs per session and term."""
    return shop.click_records(spark, folder).select(
        *VISIT_KEY, "search", "clicked_skus"
    )


def attribute_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue from clicked products per session and term."""
    return shop.revenue_records(spark, folder).select(
        *VISIT_KEY, "search", "net_revenue"
    )


def session_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return click, bounce and revenue measures per session and term."""
    measures = ["freq", "click", "clicked_skus", "net_revenue", "bounce"]
    return shop.revenue_records(spark, folder).select(*VISIT_KEY, "search", *measures)


def visitor_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate session-term records by visitor, date and term."""
    return report.visitor_term_stats(shop.revenue_records(spark, folder))


def visitor_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and the list of search terms per visitor and date."""
    visitor_days = report.visitor_day_rollup(_summaries(spark, folder))
    return visitor_days.select(*report.VISITOR_DAY_KEY, "user_revenue", "search_data")


def visitor_day_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened report measures per visitor and date, including the visitor ID."""
    visitor_days = report.visitor_day_kpis(_summaries(spark, folder))
    return visitor_days.select(
        *report.VISITOR_DAY_KEY, "user_revenue", *report.MEASURE_COLUMNS
    )


def search_flg(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flag per visitor and date: 1 if the visitor searched."""
    return _select_measure(spark, folder, "search_flg")


def net_search_flg(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flag per visitor and date: 1 if a search generated revenue."""
    return _select_measure(spark, folder, "net_search_flg")


def search_rvn(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue per visitor and date, if the visitor searched."""
    return _select_measure(spark, folder, "search_rvn")


def net_search_rvn(spark: SparkSession, folder: str) -> DataFrame:
    """Return search-attributed revenue per visitor and date."""
    return _select_measure(spark, folder, "net_search_rvn")


def u_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flag per visitor and date: 1 if the visitor made a purchase."""
    return _select_measure(spark, folder, "u_conversion")


def u_search_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flag per visitor and date: 1 if the visitor searched and made a purchase."""
    return _select_measure(spark, folder, "u_search_conversion")


def net_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count session-term records with a revenue-generating click per visitor and date."""
    return _select_measure(spark, folder, "net_clicks")


def search_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Build the nested search report over all shards, with one row per visitor and date."""
    return report.search_kpis(shop.load_eligible_sessions(spark, folder, REPORT_FIELDS))


def trailing_week_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flattened search report over the combined shards of the last seven days."""
    sessions = scan_trailing_days(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS), shop.today(spark)
    )
    visitor_days = report.visitor_day_rollup(report.summarize_sessions(sessions))
    return visitor_days.select("date", "terms", "user_revenue", *report.MEASURE_COLUMNS)
