"""Log-structured tables that micro-batches append to without rewriting earlier batches."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.operators.ranking import first_per_group
from searchtrail.sources.tables import Partition, Table
from searchtrail.workspace import broadcast_if_small

# A day's partitions are compacted into one when their count reaches this threshold.
MAX_VERSIONS = 24
# Small Parquet pages let a lookup skip nearly all of a sorted file.
_PAGE_ROWS = 256


def _version(partition: Partition) -> int:
    return int(partition[-1])


class BatchLog:
    """An append-only log partitioned by day and micro-batch.

    Batch `n` writes the partitions of version `2n + 1`. The preceding even version is reserved
    for compacting earlier batches, so compaction never overwrites its own input.

    Args:
        spark: The Spark session.
        name: The catalog table name.
        columns: The row schema, as a DDL string.
        day: The date column to partition by, if any.
        order: The columns by which each file is sorted.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        day: str | None,
        order: Sequence[str] = (),
    ) -> None:
        self.day, self.order = day, order
        partition_cols = [day, "version"] if day else ["version"]
        self.table = Table(
            spark, name, f"{columns}, version bigint", partition_cols, _PAGE_ROWS
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting any output from an interrupted attempt."""
        partitions = self.table.partitions()
        if any(_version(partition) > 2 * batch_id + 1 for partition in partitions):
            raise RuntimeError(
                f"{self.table.name} is ahead of this stream's checkpoint"
            )
        self._compact(partitions, 2 * batch_id)
        self._store(df, 2 * batch_id + 1)

    def _store(self, df: DataFrame, version: int) -> None:
        df = df.withColumn("version", F.lit(version).cast("long"))
        if self.order:
            df = df.sortWithinPartitions(*self.table.partition_by, *self.order)
        self.table.overwrite(df)

    def rows(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the stored rows with a `batch` column, optionally filtered to `days`.

        Compacted rows are attributed to the last batch before their compaction.
        """
        df = self.table.read()
        if superseded := self._leftovers(self.table.partitions()):
            df = df.filter(~self.table.is_in(superseded))
        if days is not None:
            df = df.filter(F.col(self.day).isin(list(days)))
        return df.withColumn("batch", F.expr("(version - 1) div 2")).drop("version")

    def days_of(self, batch_id: int) -> list[str]:
        """Return the days to which the batch wrote rows, in ascending order."""
        return sorted(
            p[0] for p in self.table.partitions() if _version(p) == 2 * batch_id + 1
        )

    def drop_days_through(self, last: str) -> None:
        """Drop the partitions of all days up to and including `last`."""
        self.table.drop_partitions([p for p in self.table.partitions() if p[0] <= last])

    def _is_compactable(self, partition: Partition) -> bool:
        """Return whether a partition is uncompacted; append-only rows need compacting only once."""
        return _version(partition) % 2 == 1

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _compact(self, partitions: list[Partition], version: int) -> None:
        superseded = self._leftovers(partitions)
        candidates = {
            p for p in partitions if _version(p) < version and self._is_compactable(p)
        }
        count_by_day = Counter(p[:-1] for p in candidates - superseded)
        if to_compact := {
            p for p in candidates - superseded if count_by_day[p[:-1]] >= MAX_VERSIONS
        }:
            df = self.table.read().filter(self.table.is_in(to_compact))
            self._store(self._compacted(df), version)
            superseded = self._leftovers(self.table.partitions())
        self.table.drop_partitions(superseded)

    def _leftovers(self, partitions: list[Partition]) -> set[Partition]:
        """Return the partitions that a compaction has superseded but not yet dropped."""
        sorted_partitions = sorted(partitions, key=_version)
        compacted_versions = {
            p[:-1]: _version(p) for p in sorted_partitions if _version(p) % 2 == 0
        }
        older_partitions = (
            p for p in partitions if _version(p) < compacted_versions.get(p[:-1], 0)
        )
        return set(filter(self._is_compactable, older_partitions))


class KeyedTable(BatchLog):
    """A merge-on-read table: batches write only changes, and readers get the latest row per `key`.

    `day`, if given, becomes part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        key: Sequence[str],
        day: str | None,
    ) -> None:
        super().__init__(spark, name, f"{columns}, removed boolean", day)
        self.key = list(dict.fromkeys([day, *key] if day else key))

    def current(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally before batch `before` or for keys in `among`.

        Filters on the day and key columns are pushed down to the scan.
        """
        df = (
            self.rows()
            if before is None
            else self.rows().filter(F.col("batch") < before)
        )
        if among is not None:
            key_hashes_df = broadcast_if_small(
                among.select(F.xxhash64(*self.key).alias("wanted"))
            )
            df = df.join(
                key_hashes_df, F.xxhash64(*self.key) == F.col("wanted"), "left_semi"
            )
        return self._latest(df, "batch").drop("batch", "removed")

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Delete the keys in `replacing`, then insert or update the rows in `df`."""
        changes_df = df.withColumn("removed", F.lit(False))
        if replacing is not None:
            tombstones_df = replacing.select(*self.key, F.lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.write(changes_df, batch_id)

    def _latest(self, df: DataFrame, version_col: str) -> DataFrame:
        return first_per_group(df, self.key, [F.desc(version_col), "removed"]).filter(
            ~F.col("removed")
        )

    def _is_compactable(self, partition: Partition) -> bool:
        return True

    def _compacted(self, df: DataFrame) -> DataFrame:
        return self._latest(df, "version")
