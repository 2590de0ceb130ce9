"""Streaming jobs that ingest the live hit feed and sessionize it.

`log_days` is the retention period of each job's `HitLog`.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking, TrafficRules
from searchtrail.functions.dates import interval_of, to_day_key
from searchtrail.functions.money import to_units
from searchtrail.operators.feed import activity_spans, assemble_sessions, merge_spans
from searchtrail.operators.records import session_term_stats
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.schemas import FEED_HIT_SCHEMA, VISIT_KEY, feed_columns, session_schema
from searchtrail.streaming.hit_log import IngestedBatch, HitLog, visit_key
from searchtrail.streaming.job import StreamJob
from searchtrail.streaming.tables import KeyedTable
from searchtrail.workspace import materialize


def _has_session_keys() -> Column:
    """Return a predicate for hits with a non-null visitor ID, visit ID and hit number."""
    visitor_id, visit_id, hit_number = map(
        F.col, ("fullvisitorid", "visitid", "hitnumber")
    )
    return visitor_id.isNotNull() & visit_id.isNotNull() & hit_number.isNotNull()


def _create_session_log(
    spark: SparkSession, name: str, total_days: int | None
) -> HitLog:
    key_cols = [*visit_key(), "hit_day"]
    return HitLog(
        spark, f"{name}_hits", FEED_HIT_SCHEMA.toDDL(), key_cols, total_days=total_days
    )


def _read_affected_session_hits(hit_log: HitLog, ingested: IngestedBatch) -> DataFrame:
    valid_df = hit_log.rows(ingested.days).filter(_has_session_keys())
    return ingested.touched(valid_df).withColumn("date", to_day_key("hit_day"))


class RawHitIngestion(StreamJob):
    """Stores each raw feed hit exactly once, partitioned by day."""

    def __init__(
        self, spark: SparkSession, name: str, log_days: int | None = None
    ) -> None:
        self.hits = HitLog(spark, name, FEED_HIT_SCHEMA.toDDL(), total_days=log_days)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hits.admit(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the stored hits, flagged `late` if received over an hour after event time."""
        deadline = F.col("hit_time") + interval_of(timedelta(hours=1))
        hits_df = self.hits.rows().select(*FEED_HIT_SCHEMA.names, "hit_day")
        return hits_df.withColumn("late", F.col("received_at") > deadline)


class AssembledSessions(StreamJob):
    """Incrementally assembles hits into the nested sessions that the report reads.

    Hits with a null visitor ID, visit ID or hit number are written to `quarantine`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tracking: Tracking = DEFAULT_TRACKING,
        log_days: int | None = None,
    ) -> None:
        self.tracking = tracking
        self.hits = _create_session_log(spark, name, log_days)
        self.quarantine = HitLog(spark, f"{name}_quarantine", FEED_HIT_SCHEMA.toDDL())
        self.sessions = KeyedTable(
            spark, name, session_schema().toDDL(), VISIT_KEY, day="date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if ingested := self.hits.admit(batch_df, batch_id):
            invalid_df = self.hits.rows(ingested.days).filter(
                ingested.is_fresh() & ~_has_session_keys()
            )
            self.quarantine.write(invalid_df.hint("rebalance"), batch_id)
            affected_hits_df = _read_affected_session_hits(self.hits, ingested)
            self.sessions.upsert(
                assemble_sessions(affected_hits_df, self.tracking), batch_id
            )

    def result(self) -> DataFrame:
        return self.sessions.current().select(*session_schema().names)


class LiveTermKpis(StreamJob):
    """Computes the report's search term KPIs from the live feed, ahead of the daily export.

    A later hit can retract an exit, reattribute a click or change a session's eligibility, so each
    affected session is evaluated with and without the batch's hits, and the delta is added to the
    stored metrics. Revenue is stored as a decimal so that retractions are exact. Values that do
    not fit the decimal type are tracked separately: finite ones as a double, and infinite ones as
    counts, with NaN counted as both positive and negative infinity.
    """

    _AMOUNTS = {
        **dict.fromkeys(
            ["sessions", "click_sessions", "exit_sessions", "earning"], "bigint"
        ),
        **dict.fromkeys(["outsized", "infinite_up", "infinite_down"], "bigint"),
        "net_micros": "decimal(38,6)",
        "outsized_micros": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        traffic: TrafficRules,
        tracking: Tracking = DEFAULT_TRACKING,
        log_days: int | None = None,
    ) -> None:
        self.traffic, self.tracking = traffic, tracking
        self.hits = _create_session_log(spark, name, log_days)
        metrics_ddl = ", ".join(
            f"{metric} {dtype}" for metric, dtype in self._AMOUNTS.items()
        )
        schema_ddl = f"date string, search string, {metrics_ddl}"
        self.figures = KeyedTable(spark, name, schema_ddl, key=["search"], day="date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(_has_session_keys())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (ingested := self.hits.admit(batch_df, batch_id)):
            return
        deltas_df = materialize(self._changes(ingested))
        dates = [day.replace("-", "") for day in ingested.days]
        stored_df = self.figures.current(before=batch_id, among=deltas_df).filter(
            F.col("date").isin(dates)
        )
        totals = [
            (deltas_df[metric] + F.zeroifnull(stored_df[metric])).alias(metric)
            for metric in self._AMOUNTS
        ]
        join_keys = ["date", "search"]
        self.figures.upsert(
            deltas_df.join(stored_df, join_keys, "left").select(*join_keys, *totals),
            batch_id,
        )

    def _changes(self, ingested: IngestedBatch) -> DataFrame:
        hits_df = _read_affected_session_hits(self.hits, ingested)
        signs = F.when(ingested.is_fresh(), F.lit([1])).otherwise(F.lit([-1, 1]))
        versions_df = assemble_sessions(
            hits_df.withColumn("sign", F.explode(signs)), self.tracking, by=["sign"]
        )
        stats_df = session_term_stats(
            eligible_sessions(versions_df, self.traffic), self.tracking
        )
        micros = F.col("net_micros")
        decimal_micros = micros.try_cast("decimal(28,6)")
        is_overflow = decimal_micros.isNull() & (F.abs(micros) < math.inf)
        metrics = {
            "sessions": F.col("freq"),
            "click_sessions": F.col("click"),
            "exit_sessions": F.col("bounce"),
            "earning": micros.isNotNull().cast("long"),
            "outsized": is_overflow.cast("long"),
            "infinite_up": (F.isnan(micros) | (micros == math.inf)).cast("long"),
            "infinite_down": (F.isnan(micros) | (micros == -math.inf)).cast("long"),
            "net_micros": decimal_micros,
            "outsized_micros": F.when(is_overflow, micros),
        }
        return stats_df.groupBy("date", "search").agg(
            *[
                F.sum(F.col("sign") * F.zeroifnull(col)).alias(name)
                for name, col in metrics.items()
            ]
        )

    def result(self) -> DataFrame:
        def amount_or_zero(count_col: str, amount: Column | float) -> Column:
            return F.when(F.col(count_col) > 0, amount).otherwise(0.0)

        revenue_micros = F.when(
            F.col("earning") > 0,
            F.col("net_micros").cast("double")
            + amount_or_zero("outsized", F.col("outsized_micros"))
            + amount_or_zero("infinite_up", math.inf)
            + amount_or_zero("infinite_down", -math.inf),
        )
        return (
            self.figures.current()
            .filter(F.col("sessions") > 0)
            .withColumn("net_revenue", to_units(revenue_micros))
            .select(
                "date",
                "search",
                "sessions",
                "click_sessions",
                "exit_sessions",
                "net_revenue",
            )
        )


class ActivitySessions(StreamJob):
    """Sessionizes each visitor's hits by inactivity gap, ignoring the tracker's visit IDs.

    New hits are merged with the visitor's stored sessions, so a late hit can merge two sessions.
    """

    _COLUMNS = """
        fullvisitorid string, started_at timestamp_ntz, ended_at timestamp_ntz,
        hit_count bigint, searches bigint, purchase_hits bigint, end_day date
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        gap: timedelta = timedelta(minutes=30),
        tracking: Tracking = DEFAULT_TRACKING,
        log_days: int | None = None,
    ) -> None:
        self.gap, self.tracking = gap, tracking
        log_schema = feed_columns("fullvisitorid", "eventcategory", "action_type")
        self.hits = HitLog(spark, f"{name}_hits", log_schema, total_days=log_days)
        self.sessions = KeyedTable(
            spark, name, self._COLUMNS, key=["fullvisitorid", "ended_at"], day="end_day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.hits.narrow(stream_df.filter(F.col("fullvisitorid").isNotNull()))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (ingested := self.hits.admit(batch_df, batch_id)):
            return
        new_hits_df = self.hits.rows(ingested.days).filter(ingested.is_fresh())
        gap = interval_of(self.gap)
        min_end_day = F.to_date(F.lit(ingested.days[0]).cast("timestamp_ntz") - gap)
        lookback_df = new_hits_df.groupBy(F.col("fullvisitorid").alias("visitor")).agg(
            (F.min("hit_time") - gap).alias("since")
        )
        is_same_visitor = F.col("fullvisitorid") == F.col("visitor")
        reopened_df = (
            self.sessions.current(before=batch_id)
            .filter(F.col("end_day") >= min_end_day)
            .join(
                lookback_df,
                is_same_visitor & (F.col("ended_at") >= F.col("since")),
                "left_semi",
            )
        )
        spans_df = activity_spans(new_hits_df, self.gap, self.tracking).unionByName(
            reopened_df.drop("end_day")
        )
        merged_df = merge_spans(spans_df, self.gap).withColumn(
            "end_day", F.to_date("ended_at")
        )
        self.sessions.upsert(merged_df, batch_id, replacing=reopened_df)

    def result(self) -> DataFrame:
        return self.sessions.current().drop("end_day")
