"""Sessionization, time windows and click matching for individual hits from the collector.

These are batch transformations. The jobs in `searchtrail.streaming` apply them to the data
affected by each micro-batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import total
from searchtrail.functions.dates import epoch_micros, interval_of
from searchtrail.operators.ranking import first_per_group
from searchtrail.schemas import VISIT_KEY

ACTIVITY_COUNTS = ("hit_count", "searches", "purchase_hits")


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _build_hit_struct() -> Column:
    def named_struct(**fields: str | Column) -> Column:
        columns = {
            name: F.col(c) if isinstance(c, str) else c for name, c in fields.items()
        }
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    return named_struct(
        hitNumber="hitnumber",
        page=named_struct(pagePath="pagepath", hostname="hostname"),
        ecommerceAction=named_struct(action_type="action_type"),
        eventInfo=named_struct(
            eventCategory="eventcategory",
            eventAction="eventaction",
            eventLabel="eventlabel",
        ),
        product="product",
    )


def assemble_sessions(
    hits: DataFrame, tracking: Tracking = DEFAULT_TRACKING, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate feed hits that have a `date` into nested rows of `schemas.session_schema`.

    Hits are deduplicated by hit number before aggregation, keeping the earliest received. The
    session's network comes from its first hit, and its revenue is the sum of its purchase lines.
    """
    session_key = [*by, *VISIT_KEY]
    line_amounts = F.transform(
        "product", lambda line: line.productQuantity * line.productPrice
    )
    hit_revenue = F.when(
        F.col("action_type") == tracking.purchase_action, total(line_amounts)
    )
    network = F.min_by("networklocation", "hitnumber")
    return (
        first_per_group(hits, [*session_key, "hitnumber"], ["received_at", "hit_id"])
        .groupBy(*session_key)
        .agg(
            F.struct(F.sum(hit_revenue).alias("totalTransactionRevenue")).alias(
                "totals"
            ),
            F.struct(network.alias("networkLocation")).alias("geonetwork"),
            F.sort_array(F.collect_list(_build_hit_struct())).alias("hits"),
        )
    )


def assign_sliding_windows(
    hits: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Return one row per hit and sliding window containing its `hit_time`, with `window_start`."""
    durations = [f"{_to_micros(duration)} microseconds" for duration in (length, slide)]
    return hits.withColumn("window_start", F.window("hit_time", *durations).start)


def _aggregate_following_clicks(timeline: DataFrame, window_micros: int) -> DataFrame:
    """Return the click count and first click time within `window_micros` after each search time.

    Timestamps are bucketed by that length, and each click is replicated to the preceding bucket.
    With a bucket sorted by descending time, an interval's click count is the difference between
    the running counts at its two boundaries.
    """
    visit_key = ["fullvisitorid", "visitid"]
    event_time = F.col("at")

    def build_marker(
        condition: Column, bucket_offset: int, delay: int, sign: int
    ) -> Column:
        bucket = F.floor(event_time / window_micros) + bucket_offset
        fields = (
            bucket.alias("bucket"),
            (event_time + delay).alias("moment"),
            F.lit(sign).alias("sign"),
        )
        return F.when(condition, F.struct(*fields))

    has_click = F.col("clicks") > 0
    has_search = F.col("searched")
    markers = F.array(
        build_marker(has_click, bucket_offset=0, delay=0, sign=0),
        build_marker(has_click, bucket_offset=-1, delay=0, sign=0),
        build_marker(has_search, bucket_offset=0, delay=0, sign=1),
        build_marker(has_search, bucket_offset=0, delay=window_micros, sign=-1),
    )
    is_click = F.col("sign") == 0
    descending_window = (
        Window.partitionBy(*visit_key, "bucket")
        .orderBy(F.desc("moment"), is_click)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = {
        "later_clicks": F.sum(F.when(is_click, F.col("clicks")).otherwise(0)).over(
            descending_window
        ),
        "next_click": F.min(F.when(is_click, event_time)).over(descending_window),
    }
    return (
        timeline.select("*", F.inline(F.array_compact(markers)))
        .withColumns(running_aggs)
        .filter(~is_click)
        .groupBy(*visit_key, "bucket", "at")
        .agg(
            F.sum(F.col("sign") * F.col("later_clicks")).alias("click_count"),
            F.min("next_click").alias("next_click"),
        )
        .filter(F.col("click_count") > 0)
        .drop("bucket")
    )


def match_search_clicks(hits: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return each search with the `click_count` and `first_click_ms` of its subsequent clicks.

    `hits` must have the flags `is_search` and `is_click`. A click matches the searches in its visit
    that occurred at most `max_delay` before it. Searches and clicks are never joined pairwise, so a
    high-volume visit only costs a sort, which is partitioned by time bucket.
    """
    join_keys = ["fullvisitorid", "visitid", "at"]
    timestamped_hits = hits.withColumn("at", epoch_micros(F.col("hit_time")))
    timeline = (
        timestamped_hits.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count_if("is_click").alias("clicks"), F.max("is_search").alias("searched")
        )
    )
    return (
        timestamped_hits.filter("is_search")
        .join(
            _aggregate_following_clicks(timeline, _to_micros(max_delay)),
            join_keys,
            "left",
        )
        .select(
            *hits.columns,
            F.zeroifnull("click_count").alias("click_count"),
            F.floor((F.col("next_click") - F.col("at")) / 1000).alias("first_click_ms"),
        )
    )


def activity_spans(
    hits: DataFrame, gap: timedelta, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Aggregate each visitor's hits into one span per tumbling window of length `gap`.

    Hits in the same window always share a session, so they can be aggregated map-side. This reduces
    even the most active visitor to a few dozen rows per day.
    """
    time_bucket = F.floor(epoch_micros(F.col("hit_time")) / _to_micros(gap)).alias(
        "interval"
    )
    spans = hits.groupBy("fullvisitorid", time_bucket).agg(
        F.min("hit_time").alias("started_at"),
        F.max("hit_time").alias("ended_at"),
        F.count("*").alias("hit_count"),
        F.count_if(F.col("eventcategory") == tracking.search_category).alias(
            "searches"
        ),
        F.count_if(F.col("action_type") == tracking.purchase_action).alias(
            "purchase_hits"
        ),
    )
    return spans.drop("interval")


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each visitor's spans, or existing sessions, that overlap or are at most `gap` apart."""
    visitor_window = Window.partitionBy("fullvisitorid").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "returns", F.col("started_at") > prev_max_end + interval_of(gap)
        )
        .withColumn(
            "session", F.count(F.when(F.col("returns"), 1)).over(visitor_window)
        )
        .groupBy("fullvisitorid", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(column).alias(column) for column in ACTIVITY_COUNTS],
        )
        .drop("session")
    )
