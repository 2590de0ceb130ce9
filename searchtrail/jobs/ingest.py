"""Load JSON session exports into a date-partitioned table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.schemas import session_schema
from searchtrail.sources.exports import parse_export_lines
from searchtrail.sources.tables import Table
from searchtrail.workspace import materialize

LINEAGE_COLUMNS = ["file_name", "line_no"]
_LINEAGE_SCHEMA = "file_name string, line_no bigint"


class ExportLoader:
    """Maintains `sessions` (nested, partitioned by date) and `quarantine` (rejected lines).

    Both tables record each row's source file and line number. This makes loads idempotent, even
    after an interruption between the two writes.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        columns = f"{_LINEAGE_SCHEMA}, {session_schema().toDDL()}"
        self.sessions = Table(spark, name, columns, partition_by=["date"])
        self.quarantine = Table(
            spark,
            f"{name}_quarantine",
            f"{_LINEAGE_SCHEMA}, status string, json_text string",
        )

    def load(self, lines: DataFrame) -> None:
        """Load rows of `file_name`, `line_no` and `json_text`, deduplicating redelivered lines."""
        is_loaded = F.col("status") == "loaded"
        parsed = materialize(
            parse_export_lines(lines.dropDuplicates(LINEAGE_COLUMNS)).withColumn(
                "json_text", F.when(~is_loaded, F.col("json_text"))
            )
        )
        self.sessions.append_new(
            parsed.filter(is_loaded).select(*LINEAGE_COLUMNS, "session.*"),
            LINEAGE_COLUMNS,
        )
        self.quarantine.append_new(
            parsed.filter(~is_loaded).hint("rebalance"), LINEAGE_COLUMNS
        )
