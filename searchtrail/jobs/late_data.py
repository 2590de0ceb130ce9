"""Rebuild reports affected by late-arriving sessions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.functions.dates import interval_of, shard_day, to_day
from searchtrail.jobs.refresh import RUN_HOUR, report_table, source_sessions, store_days


def _last_missed_run_date(run_hour: int) -> Column:
    """Return the date of the latest daily run that started before a session landed."""
    return F.to_date(
        F.col("landed_at") - interval_of(timedelta(hours=run_hour, microseconds=1))
    )


def is_late(run_hour: int = RUN_HOUR) -> Column:
    """Check whether a session landed after the run for its shard day; null without a valid day."""
    return _last_missed_run_date(run_hour) > to_day(shard_day("table_suffix"))


def count_late_rows(sessions: DataFrame, run_hour: int = RUN_HOUR) -> dict[str, int]:
    """Count late sessions per shard day, omitting days with none. Reads only two flat columns."""
    counts = sessions.groupBy(
        "table_suffix", _last_missed_run_date(run_hour).alias("missed")
    ).count()
    day = shard_day("table_suffix")
    late_counts = (
        counts.groupBy(F.when(F.col("missed") > to_day(day), day))
        .sum("count")
        .collect()
    )
    return {day: count for day, count in late_counts if day}


def rerun_late_days(
    spark: SparkSession,
    config: ReportConfig,
    landed_after: datetime | None = None,
    run_hour: int = RUN_HOUR,
) -> dict[str, int]:
    """Rebuild each stored day that has late sessions and return their count per rebuilt day.

    Expired days are not recreated. Pass the time of the previous rerun as `landed_after` to skip
    late sessions it already processed. A naive datetime is interpreted as UTC.
    """
    sessions = new_sessions = source_sessions(spark, config)
    if landed_after:
        cutoff_utc = landed_after.replace(tzinfo=None) - (
            landed_after.utcoffset() or timedelta()
        )
        cutoff = F.lit(cutoff_utc.isoformat()).cast("timestamp_ntz")
        new_sessions = sessions.filter(F.col("landed_at") > cutoff)
    late_counts = count_late_rows(new_sessions, run_hour)
    stale_days = [
        day for day in report_table(spark, config).started_days() if day in late_counts
    ]
    store_days(sessions, config, stale_days)
    return {day: late_counts[day] for day in stale_days}
