"""Hit history for feed jobs, laid out so that a micro-batch reads only the data it affects.

A job looks up hits by a key, such as the visit or search term. Files are sorted by a hash of that
key (`digest`), within each `hour` if the job's lookups are limited to a short time window. A batch
filters on digest and hour ranges, and Parquet skips the pages outside them.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.days import current_day
from searchtrail.operators.joins import join_aggregate
from searchtrail.streaming.tables import BatchLog
from searchtrail.workspace import BROADCAST_ROWS

# Bucket a batch's digests by their leading bits to bound the data collected to the driver.
_SLOT_SHIFT = 64 - 14
# Ranges with the smallest gaps are merged until this many remain. Merging only widens a scan.
_MAX_RANGES = 32

Ranges = list[tuple[int, int]]


def visit_key() -> list[Column]:
    """Return the visit key columns. A hit with a null visitor or visit ID gets a unique key."""
    visitor_id = F.col("fullvisitorid")
    visit_id = F.col("visitid")
    fallback = F.when(
        visitor_id.isNull() | visit_id.isNull(), F.concat(F.lit("hit "), "hit_id")
    )
    return [visitor_id, visit_id, fallback]


def _covering_ranges(values: Collection[int]) -> Ranges:
    """Return at most `_MAX_RANGES` inclusive ranges that cover all `values`."""
    ordered = sorted(values)
    gaps = sorted((ordered[i] - ordered[i - 1], i) for i in range(1, len(ordered)))
    splits = sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > 1)
    return [
        (ordered[a], ordered[b - 1])
        for a, b in zip([0, *splits], [*splits, 0], strict=True)
    ]


def _in_ranges(column: str, ranges: Ranges) -> Column:
    return F.expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
    )


@dataclass(frozen=True)
class IngestedBatch:
    """Summary of a batch written to a hit log: at most `size` hits, in these days and ranges."""

    batch: int
    size: int
    days: list[str]
    hours: Ranges
    digests: Ranges

    def is_fresh(self) -> Column:
        """Return a predicate for hits ingested in this batch."""
        return F.col("batch") == self.batch

    def is_near(self, before: timedelta, after: timedelta) -> Column:
        """Return a predicate for hits whose hour overlaps `hours`, padded by `before`/`after`."""
        lookback, lookahead = (
            ceil(margin / timedelta(hours=1)) for margin in (before, after)
        )
        hours = [(first - lookback, last + lookahead) for first, last in self.hours]
        days = [(first // 24, last // 24) for first, last in hours]
        return _in_ranges("unix_date(hit_day)", days) & _in_ranges("hour", hours)

    def touched(self, log_df: DataFrame) -> DataFrame:
        """Return the logged hits for every key that has a new hit in this batch.

        Keys are matched by digest, so a rare hash collision also returns all hits of another key.
        Digests of small batches are broadcast, which filters out unrelated hits before any shuffle.
        """
        digests = log_df.filter(self.is_fresh()).select("digest").distinct()
        if self.size <= BROADCAST_ROWS:
            digests = F.broadcast(digests)
        candidates = log_df.filter(_in_ranges("digest", self.digests))
        return join_aggregate(candidates, digests, ["digest"], "left_semi")


class HitLog(BatchLog):
    """Feed hits partitioned by `hit_day`, deduplicated on `hit_id` however late a duplicate is.

    Args:
        spark: The Spark session.
        name: The catalog table name.
        columns: The feed columns to store, as a DDL string.
        key: The lookup key columns.
        by_hour: Whether lookups are also bounded by time.
        total_days: The retention period. Hits more than this many days before today are dropped
            from the log and ignored on arrival. By default, hits never expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        key: Sequence[Column | str] = ("hit_id",),
        *,
        by_hour: bool = False,
        total_days: int | None = None,
    ) -> None:
        columns = f"{columns}, hour bigint, digest bigint, hit_day date"
        sort_columns = ["hour", "digest"] if by_hour else ["digest"]
        super().__init__(spark, name, columns, "hit_day", sort_columns)
        self.key, self.total_days = key, total_days

    def narrow(self, hits: DataFrame) -> DataFrame:
        """Select only the logged columns, so that the stream can prune the rest."""
        return hits.select(
            *[column for column in hits.columns if column in self.table.columns]
        )

    def admit(self, hits: DataFrame, batch_id: int) -> IngestedBatch | None:
        """Deduplicate and store hits not seen in earlier batches; return None if there are none.

        A redelivered hit is an identical row, so deduplication reads only the IDs of stored hits
        in the same hour, digest and `received_at` ranges.
        """
        hour = F.unix_date("hit_day").cast("long") * 24 + F.hour("hit_time")
        batch_df = self._retained(
            hits.withColumn("hit_day", F.to_date("hit_time"))
        ).withColumns({"hour": hour, "digest": F.xxhash64(*self.key)})
        size, days, hours, buckets, min_received, max_received = batch_df.agg(
            F.count("*"),
            F.collect_set(F.col("hit_day").cast("string")),
            F.collect_set("hour"),
            F.collect_set(F.shiftright("digest", _SLOT_SHIFT)),
            F.min("received_at").cast("string"),
            F.max("received_at").cast("string"),
        ).first()
        if not size:
            return None
        digests = [
            (a << _SLOT_SHIFT, (b + 1 << _SLOT_SHIFT) - 1)
            for a, b in _covering_ranges(buckets)
        ]
        bounds = [
            F.lit(ts).cast("timestamp_ntz") for ts in (min_received, max_received)
        ]
        is_earlier = (F.col("batch") < batch_id) & F.col("received_at").between(*bounds)
        is_in_range = _in_ranges("hour", _covering_ranges(hours)) & _in_ranges(
            "digest", digests
        )
        seen_ids = self.rows(days).filter(is_earlier & is_in_range).select("hit_id")
        self.write(
            batch_df.dropDuplicates(["hit_id"]).join(seen_ids, "hit_id", "left_anti"),
            batch_id,
        )
        affected_days = self.days_of(batch_id)
        return (
            IngestedBatch(
                batch_id, size, affected_days, _covering_ranges(hours), digests
            )
            if affected_days
            else None
        )

    def _retained(self, hits: DataFrame) -> DataFrame:
        if self.total_days is None:
            return hits
        cutoff_day = current_day() - timedelta(days=1 + self.total_days)
        self.drop_days_through(cutoff_day.isoformat())
        return hits.filter(F.col("hit_day") > cutoff_day)
