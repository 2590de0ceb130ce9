"""Jobs over a stream of exported sessions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, ReportConfig, Tracking, TrafficRules
from searchtrail.days import current_day
from searchtrail.functions.money import sum_in_units
from searchtrail.jobs.refresh import report_table
from searchtrail.jobs.retention import expire_days, last_expired_day
from searchtrail.operators.records import session_term_stats
from searchtrail.operators.report import (
    build_report,
    merge_summaries,
    summarize_sessions,
)
from searchtrail.operators.traffic import eligible_sessions, is_eligible
from searchtrail.sources.sessions import with_report_day
from searchtrail.streaming.job import StreamJob
from searchtrail.streaming.tables import BatchLog, KeyedTable

_SUMMARY_COLUMNS = """
    report_day string, eligible boolean, fullvisitorid string, date string, search string,
    freq bigint, click bigint, bounce bigint, net_micros double, user_micros double,
    net_clicks bigint
"""

_TOTAL_COLUMNS = """
    search string, sessions bigint, click_sessions bigint, exit_sessions bigint,
    net_revenue double, last_landed_at timestamp_ntz
"""


class IncrementalReports(StreamJob):
    """Incrementally updates the retained daily reports to match the batch job's output.

    Each session is read and aggregated once. A day with new data is rebuilt from its stored
    aggregates per visitor and term, which are much smaller than its raw sessions. A day without
    eligible sessions is stored empty. Expired days are dropped and never rebuilt. `today` defaults
    to the current date, evaluated for each batch.
    """

    def __init__(
        self, spark: SparkSession, config: ReportConfig, today: date | None = None
    ) -> None:
        if config.query_path:
            raise ValueError("a SQL template cannot be refreshed incrementally")
        self.config, self.today = config, today
        self.reports = report_table(spark, config)
        self.summaries = BatchLog(
            spark, f"{config.destination}_summaries", _SUMMARY_COLUMNS, "report_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Null out ineligible sessions so that they aggregate into a placeholder row for their day.
        flagged_df = with_report_day(stream).withColumn(
            "eligible", is_eligible(self.config.traffic)
        )
        columns = ("fullvisitorid", "date", "hits")
        eligible = F.col("eligible")
        return flagged_df.withColumns(
            {name: F.when(eligible, F.col(name)) for name in columns}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        today = self.today or current_day()
        cutoff_day = last_expired_day(today, self.config.total_days)
        retained_df = batch_df.filter(F.col("report_day") > cutoff_day)
        summaries = summarize_sessions(retained_df, self.config.tracking)
        self.summaries.write(
            merge_summaries(summaries, by=["report_day", "eligible"]), batch_id
        )
        if affected_days := self.summaries.days_of(batch_id):
            reports = build_report(
                self.summaries.rows(affected_days).filter("eligible"), ["report_day"]
            )
            self.reports.replace_days(reports, affected_days, today)
        expire_days(self.reports, today, self.config.total_days)
        self.summaries.drop_days_through(cutoff_day)

    def result(self) -> DataFrame:
        return self.reports.read()


class TermTotals(StreamJob):
    """Running totals per search term. Spark's state store holds one small row per term."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        traffic: TrafficRules,
        tracking: Tracking = DEFAULT_TRACKING,
    ) -> None:
        self.traffic, self.tracking = traffic, tracking
        self.totals = KeyedTable(spark, name, _TOTAL_COLUMNS, key=["search"], day=None)

    def prepare(self, stream: DataFrame) -> DataFrame:
        term_stats = session_term_stats(
            eligible_sessions(stream, self.traffic), self.tracking
        )
        return term_stats.groupBy("search").agg(
            F.count("*").alias("sessions"),
            F.sum("click").alias("click_sessions"),
            F.count("bounce").alias("exit_sessions"),
            sum_in_units("net_micros").alias("net_revenue"),
            F.max("landed_at").alias("last_landed_at"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.current()
