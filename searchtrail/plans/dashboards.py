"""Search dashboard queries: visitor metrics, term metrics and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.analytics import sketches, terms, visitors
from searchtrail.operators.report import (
    summarize_sessions,
    visitor_activity,
    visitor_day_kpis,
)
from searchtrail.plans import shop
from searchtrail.schemas import REPORT_FIELDS, SEARCH_FIELDS


def _load_visitor_activity(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_activity(shop.load_eligible_sessions(spark, folder, SEARCH_FIELDS))


def daily_search_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return search usage, conversion, click-through, exits and revenue per date."""
    summaries = summarize_sessions(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS)
    )
    return visitors.daily_search_dashboard(visitor_day_kpis(summaries))


def search_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions per date at each funnel stage: search, click, cart and purchase."""
    fields = REPORT_FIELDS - {"productQuantity", "productPrice"}
    return visitors.search_funnel(shop.load_eligible_sessions(spark, folder, fields))


def searcher_conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly conversion and revenue between searchers and other visitors."""
    return visitors.searcher_conversion_lift(_load_visitor_activity(spark, folder))


def searcher_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly retention rates, split by whether visitors searched on their first day."""
    return visitors.searcher_retention_cohorts(_load_visitor_activity(spark, folder))


def term_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand, click-through, exits and revenue per date and term."""
    return terms.term_daily_kpis(shop.revenue_records(spark, folder))


def top_terms_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most searched terms per date."""
    return terms.top_terms_per_day(
        shop.load_eligible_sessions(spark, folder, SEARCH_FIELDS)
    )


def term_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up search measures by week, month and whole period, per term and overall."""
    return terms.term_period_rollup(shop.revenue_records(spark, folder))


def rolling_week_term_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling seven-day KPIs for every term."""
    return terms.rolling_week_term_kpis(shop.revenue_records(spark, folder))


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 terms whose demand grew most last week."""
    return terms.trending_terms(shop.demand_records(spark, folder), shop.today(spark))


def term_demand_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all terms by demand and classify them as head, torso or tail."""
    return terms.term_demand_tiers(shop.demand_records(spark, folder))


def search_word_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return clicks, exits and revenue for each word in the search terms."""
    return terms.search_word_kpis(shop.revenue_records(spark, folder))


def search_release_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each term's click-through before and after the current search algorithm's release."""
    records = shop.click_records(spark, folder)
    return terms.search_release_comparison(records, shop.release_day(spark))


def approx_term_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors per term."""
    return sketches.approx_term_reach(shop.click_records(spark, folder))


def approx_rolling_searchers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct searchers per day, week and four weeks, from stored daily sketches."""
    daily_sketches = sketches.SearcherSketches(
        spark, shop.scratch_table(spark, "searcher_sketches")
    )
    daily_sketches.store(shop.demand_records(spark, folder))
    return daily_sketches.rolling()


def approx_heavy_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter terms by share of all search events, using unfiltered traffic."""
    sessions = shop.sessions(spark, folder, {"eventCategory", "eventLabel"})
    return sketches.approx_heavy_terms(sessions)


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of buyers' daily spend, split by whether they searched."""
    return sketches.approx_revenue_quantiles(_load_visitor_activity(spark, folder))
