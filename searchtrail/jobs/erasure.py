"""Erase visitors from stored sessions and recompute the reports, which contain no visitor IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.days import current_day, day_key
from searchtrail.functions.dates import report_day
from searchtrail.jobs.refresh import report_table, store_days
from searchtrail.jobs.retention import last_expired_day
from searchtrail.schemas import shard_schema
from searchtrail.sources.sessions import conform_to_schema
from searchtrail.sources.tables import VersionedTable
from searchtrail.workspace import snapshot


class SessionStore:
    """Stores complete nested sessions in a table partitioned by shard."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        columns = f"{shard_schema().toDDL()}, shard string"
        self.table = VersionedTable(spark, name, columns, part="shard")

    def load(self, sessions: DataFrame) -> None:
        """Write sessions, overwriting the shard partitions they belong to."""
        suffix = F.col("table_suffix")
        is_valid = suffix.rlike(r"\A[a-z0-9][a-z0-9_]{0,99}\z")
        shard = F.when(is_valid, suffix).otherwise(
            F.concat_ws("-", F.lit("odd"), F.sha1(suffix))
        )
        sharded = conform_to_schema(sessions, shard_schema()).withColumn("shard", shard)
        self.table.overwrite(sharded.hint("rebalance", "shard"))

    def erase(
        self, visitors: DataFrame, config: ReportConfig, today: date | None = None
    ) -> list[str]:
        """Delete all sessions of each `fullvisitorid` in `visitors` and return the recomputed days.

        Only shards containing those sessions are rewritten. Their report days are recomputed if
        already stored or still within retention. Reports are written first, so a retry can still
        identify the remaining work from the shards that have not been rewritten.
        """
        visitor_ids = snapshot(visitors.select("fullvisitorid").distinct())
        sessions = self.table.read()
        matches = sessions.join(visitor_ids, "fullvisitorid", "left_semi").groupBy(
            "shard", "table_suffix"
        )
        day_by_shard = dict(
            matches.count().select("shard", report_day("table_suffix")).collect()
        )
        remaining_sessions = sessions.join(visitor_ids, "fullvisitorid", "left_anti")

        today = today or current_day()
        retention_cutoff = last_expired_day(today, config.total_days)
        reported_days = report_table(self.table.spark, config).started_days()
        affected_days = sorted(
            day
            for day in set(day_by_shard.values()) - {None}
            if day in reported_days or retention_cutoff < day < day_key(today)
        )
        store_days(remaining_sessions, config, affected_days, today)
        if day_by_shard:
            sessions_to_rewrite = remaining_sessions.filter(
                F.col("shard").isin(list(day_by_shard))
            )
            self.table.overwrite(sessions_to_rewrite, parts=day_by_shard)
        self.table.drop_old_versions()
        return affected_days
