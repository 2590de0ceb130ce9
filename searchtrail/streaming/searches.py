"""Jobs that monitor searches in the live hit feed. `log_days` sets their `HitLog` retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.hits import has_click
from searchtrail.operators.enrich import normalize_terms
from searchtrail.operators.feed import assign_sliding_windows, match_search_clicks
from searchtrail.schemas import feed_columns
from searchtrail.streaming.hit_log import HitLog, visit_key
from searchtrail.streaming.job import StreamJob
from searchtrail.streaming.tables import KeyedTable


class SearchWindows(StreamJob):
    """Counts searches and distinct visitors per term in sliding event-time windows.

    Each batch recomputes the windows it affects for its terms, however long ago they closed.
    """

    _COLUMNS = """
        window_start timestamp_ntz, search string, searches bigint, visitors bigint, window_day date
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        tracking: Tracking = DEFAULT_TRACKING,
        log_days: int | None = None,
    ) -> None:
        self.length = length
        self.slide = slide
        self.tracking = tracking
        log_schema = f"{feed_columns('fullvisitorid')}, search string"
        self.hits = HitLog(
            spark,
            f"{name}_hits",
            log_schema,
            ["search"],
            by_hour=True,
            total_days=log_days,
        )
        self.windows = KeyedTable(
            spark, name, self._COLUMNS, key=["window_start", "search"], day="window_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_search = F.col("eventcategory") == self.tracking.search_category
        searches = stream.filter(is_search & F.col("eventlabel").isNotNull())
        return self.hits.narrow(normalize_terms(searches, "eventlabel"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (ingested := self.hits.admit(batch_df, batch_id)):
            return
        candidates = self.hits.rows().filter(ingested.is_near(self.length, self.length))
        counts = (
            assign_sliding_windows(
                ingested.touched(candidates), self.length, self.slide
            )
            .groupBy("window_start", "search")
            .agg(
                F.count("*").alias("searches"),
                F.count_distinct("fullvisitorid").alias("visitors"),
                F.max(ingested.is_fresh()).alias("changed"),
            )
            .filter("changed")
        )
        self.windows.upsert(
            counts.withColumn("window_day", F.to_date("window_start")), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.current().drop("window_day")


class SearchClicks(StreamJob):
    """Matches searches to subsequent product clicks, to monitor time to click and abandonment.

    A search is stored as soon as it arrives, unmatched, and updated when its clicks arrive.
    """

    _COLUMNS = """
        hit_id bigint, search string, click_count bigint, first_click_ms bigint, hit_day date
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        attribution_window: timedelta = timedelta(minutes=10),
        tracking: Tracking = DEFAULT_TRACKING,
        log_days: int | None = None,
    ) -> None:
        self.patience = attribution_window
        self.tracking = tracking
        derived_columns = "search string, is_search boolean, is_click boolean"
        log_schema = f"{feed_columns('fullvisitorid', 'visitid')}, {derived_columns}"
        self.hits = HitLog(
            spark,
            f"{name}_hits",
            log_schema,
            visit_key(),
            by_hour=True,
            total_days=log_days,
        )
        self.searches = KeyedTable(
            spark, name, self._COLUMNS, key=["hit_id"], day="hit_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        flags = {
            "is_search": F.col("eventcategory").eqNullSafe(
                self.tracking.search_category
            ),
            "is_click": has_click(F.col("product")),
        }
        relevant_hits = stream.withColumns(flags).filter(
            F.col("is_search") | F.col("is_click")
        )
        return self.hits.narrow(normalize_terms(relevant_hits, "eventlabel"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (ingested := self.hits.admit(batch_df, batch_id)):
            return
        candidates = self.hits.rows().filter(
            ingested.is_near(self.patience, self.patience)
        )
        matches = match_search_clicks(ingested.touched(candidates), self.patience)
        # Skip later searches: they cannot have new clicks, and not all their clicks were read.
        self.searches.upsert(
            matches.filter(ingested.is_near(self.patience, timedelta(0))), batch_id
        )

    def result(self) -> DataFrame:
        return self.searches.current().drop("hit_day")
