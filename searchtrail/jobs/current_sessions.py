"""Maintain one current version per session as daily exports supersede intraday snapshots."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from searchtrail.functions.dates import to_day
from searchtrail.operators.ranking import first_per_group
from searchtrail.operators.visits import version_sort_key
from searchtrail.schemas import VISIT_KEY, shard_schema
from searchtrail.sources.sessions import conform_to_schema
from searchtrail.sources.tables import Table, VersionedTable

SESSION_VERSION_SCHEMA = (
    shard_schema()
    .add("device", StructType().add("deviceCategory", StringType()))
    .add("source", StringType())
)


class CurrentSessions:
    """Maintains `sessions` (one nested row per visit and date) and `quarantine` (null-key rows).

    Sessions are partitioned by `day`, which is their date if valid and `undated` otherwise.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        columns = SESSION_VERSION_SCHEMA.toDDL()
        self.sessions = VersionedTable(
            spark, name, f"{columns}, day string", part="day"
        )
        self.quarantine = Table(
            spark, f"{name}_quarantine", f"{columns}, fingerprint string"
        )

    def merge(self, sessions: DataFrame, source: Literal["intraday", "daily"]) -> None:
        """Upsert `sessions`, rewriting only the affected day partitions.

        Daily rows take precedence over intraday rows, with ties broken by completeness. Existing
        rows are ranked by the same rules, so merges are idempotent and order-independent. An
        interrupted merge loses no stored sessions.
        """
        versions = conform_to_schema(
            sessions.withColumn("source", F.lit(source)), SESSION_VERSION_SCHEMA
        )
        visitor_id, visit_id, date = map(F.col, VISIT_KEY)
        has_key = visitor_id.isNotNull() & visit_id.isNotNull() & date.isNotNull()

        fingerprint = F.sha2(F.to_json(F.struct("*")), 256)
        null_key_rows = versions.filter(~has_key).withColumn("fingerprint", fingerprint)
        self.quarantine.append_new(null_key_rows.hint("rebalance"), ["fingerprint"])

        day = F.when(to_day(date).isNotNull(), date).otherwise("undated")
        updates = versions.filter(has_key).withColumn("day", day)
        candidates = self.sessions.read_touched(updates).unionByName(updates)
        order_by = [(F.col("source") == "daily").desc(), version_sort_key().desc()]
        # Putting `day` first leaves the deduplicated rows in the sort order the writer needs.
        self.sessions.overwrite(
            first_per_group(candidates, ["day", *VISIT_KEY], order_by)
        )
