"""The shop's tables, traffic rules and reporting dates, shared by the named queries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtrail.config import ReportConfig, TrafficRules
from searchtrail.days import day_key, parse_day
from searchtrail.operators.records import (
    clicked_skus,
    searched_terms,
    session_term_stats,
)
from searchtrail.operators.searches import extract_search_segments
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.schemas import ALL_FIELDS, CLICK_FIELDS, REPORT_FIELDS, SEARCH_FIELDS
from searchtrail.sources.sessions import scan_sessions
from searchtrail.workspace import scratch_database

# Each default can be overridden by the Spark setting `spark.searchtrail.NAME`.
DEFAULTS = {
    "hostname": r"shop\.example",
    "network": "office|datacenter",
    "total_days": "7",
    "today": "20240304",
    "release_day": "20240219",
}


def _get_setting(spark: SparkSession, name: str) -> str:
    return spark.conf.get(f"spark.searchtrail.{name}", DEFAULTS[name])


def traffic(spark: SparkSession) -> TrafficRules:
    """Return the traffic rules: hostnames to include and networks to exclude."""
    return TrafficRules(_get_setting(spark, "hostname"), _get_setting(spark, "network"))


def total_days(spark: SparkSession) -> int:
    """Return the report retention period in days."""
    return int(_get_setting(spark, "total_days"))


def today(spark: SparkSession) -> date:
    """Return the as-of date for queries, read from config so that results are reproducible."""
    return parse_day(_get_setting(spark, "today"))


def yesterday(spark: SparkSession) -> str:
    """Return the date key of the latest report day, one day before the as-of date."""
    return day_key(today(spark), -1)


def release_day(spark: SparkSession) -> date:
    """Return the release date of the current search algorithm."""
    return parse_day(_get_setting(spark, "release_day"))


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, name))


def sessions(
    spark: SparkSession, folder: str, hit_fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Read all exported sessions with the given hit fields."""
    return scan_sessions(spark, table_path(folder, "web_sessions"), hit_fields)


def load_eligible_sessions(
    spark: SparkSession, folder: str, hit_fields: Collection[str]
) -> DataFrame:
    """Load the sessions that pass the traffic rules."""
    return eligible_sessions(
        sessions(spark, folder, {"hostname", *hit_fields}), traffic(spark)
    )


def searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per search, with its hits."""
    return extract_search_segments(load_eligible_sessions(spark, folder, CLICK_FIELDS))


def demand_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session and term."""
    return searched_terms(load_eligible_sessions(spark, folder, SEARCH_FIELDS))


def click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session and term, with its clicks and bounce flag."""
    return clicked_skus(load_eligible_sessions(spark, folder, CLICK_FIELDS))


def revenue_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session and term, with its clicks, bounce flag and revenue."""
    return session_term_stats(load_eligible_sessions(spark, folder, REPORT_FIELDS))


def scratch_table(spark: SparkSession, name: str) -> str:
    """Return a qualified table name in a new, empty database."""
    return f"{scratch_database(spark)}.{name}"


def report_config(spark: SparkSession, folder: str) -> ReportConfig:
    """Build the shop's daily report config with an empty destination."""
    source = table_path(folder, "web_sessions")
    destination = scratch_table(spark, "search_reports")
    return ReportConfig(source, destination, traffic(spark), total_days(spark))
