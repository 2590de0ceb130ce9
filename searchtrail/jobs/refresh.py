"""Daily report job, with backfill and catch-up for missed days."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.days import current_day, day_key, day_range, days_before, parse_day
from searchtrail.jobs.custom_sql import run_template
from searchtrail.jobs.retention import expire_days
from searchtrail.operators.report import search_kpis
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.schemas import ALL_FIELDS, REPORT_SCHEMA, REPORT_FIELDS
from searchtrail.sources.sessions import scan_days, scan_sessions
from searchtrail.sources.tables import DayTable
from searchtrail.workspace import run_concurrently

log = logging.getLogger(__name__)

# Hour (UTC) at which the daily job runs, on the day after the report day.
RUN_HOUR = 7
DAYS_PER_STEP = 7


def source_sessions(spark: SparkSession, config: ReportConfig) -> DataFrame:
    """Read a deployment's sessions, selecting the hit fields available to its report."""
    return scan_sessions(
        spark, config.source, ALL_FIELDS if config.query_path else REPORT_FIELDS
    )


def _run_report_template(
    sessions: DataFrame, config: ReportConfig, day: str
) -> DataFrame:
    parameters = {**asdict(config.traffic), "date": day}
    return run_template(sessions, config.query_path, parameters, config.tracking)


def report_table(spark: SparkSession, config: ReportConfig) -> DayTable:
    """Open a deployment's destination table, creating it if it does not exist.

    Raises:
        ValueError: If the report schema does not match the destination schema.
    """
    schema = REPORT_SCHEMA
    if config.query_path:
        sessions = source_sessions(spark, config)
        schema = _run_report_template(sessions, config, day_key(current_day())).schema
    return DayTable(spark, config.destination, schema)


def store_days(
    sessions: DataFrame,
    config: ReportConfig,
    days: Sequence[str],
    today: date | None = None,
) -> DayTable:
    """Build reports for `days` from their shards and overwrite those days in the destination.

    The built-in report uses one scan and one write for all days; a template runs once per day.
    """
    table = report_table(sessions.sparkSession, config)
    if config.query_path:
        for day in days:
            report = _run_report_template(sessions, config, day_key(parse_day(day)))
            table.replace_days(
                report.withColumn("report_day", F.lit(day)), [day], today
            )
    elif days:
        eligible = eligible_sessions(scan_days(sessions, days), config.traffic)
        table.replace_days(
            search_kpis(eligible, config.tracking, by=["report_day"]), days, today
        )
    log.info("stored %d day(s) in %s", len(days), table.name)
    return table


def refresh_day(
    spark: SparkSession,
    config: ReportConfig,
    today: date | None = None,
    day: str | None = None,
) -> DayTable:
    """Write the report for `day` (default: yesterday), then drop the day that expired today.

    Expiry is relative to `today` regardless of `day`, and is skipped if the write fails.

    Raises:
        ValueError: If `day` is not a valid date in `yyyyMMdd` format.
    """
    today = today or current_day()
    day = day_key(today, -1) if day is None else day_key(parse_day(day))
    table = store_days(source_sessions(spark, config), config, [day], today)
    expire_days(table, today, config.total_days, exact=True)
    return table


def backfill_days(
    spark: SparkSession,
    config: ReportConfig,
    first: str,
    last: str,
    *,
    days_per_step: int = DAYS_PER_STEP,
    rebuild: bool = False,
) -> list[str]:
    """Backfill reports from `first` to `last` without applying retention; return the days built.

    Completed days are skipped unless `rebuild` is set, so a rerun resumes an interrupted backfill.
    Batches run a few at a time; each reads only its own shards and commits independently.
    """
    if days_per_step < 1:
        raise ValueError("days_per_step must be at least 1")
    requested = day_range(first, last)
    completed = set(report_table(spark, config).days())
    pending = [day for day in requested if rebuild or day not in completed]
    sessions = source_sessions(spark, config)
    batches = [
        pending[i : i + days_per_step] for i in range(0, len(pending), days_per_step)
    ]
    run_concurrently(spark, lambda days: store_days(sessions, config, days), batches)
    return pending


def catch_up(
    spark: SparkSession,
    config: ReportConfig,
    today: date | None = None,
    run_hour: int = RUN_HOUR,
) -> list[str]:
    """Build missing or incomplete reports in the retention window, then drop all older days.

    Progress is read from the destination alone, so this can recover from missed or interrupted
    runs of other processes. Only sessions that landed by `run_hour` on `today` are included, so
    reruns produce the same reports. Returns the days built.
    """
    today = today or current_day()
    completed = report_table(spark, config).days()
    missing = [
        day for day in days_before(today, config.total_days) if day not in completed
    ]
    cutoff = F.lit(f"{today} {run_hour}:00").cast("timestamp_ntz")
    sessions = source_sessions(spark, config).filter(F.col("landed_at") <= cutoff)
    expire_days(store_days(sessions, config, missing, today), today, config.total_days)
    return missing
