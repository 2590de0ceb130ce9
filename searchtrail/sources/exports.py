"""Reading and parsing newline-delimited JSON session exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from searchtrail.functions.dates import to_day
from searchtrail.schemas import session_schema
from searchtrail.workspace import materialize

# JSON names are case-sensitive; these differ from the session's column names.
JSON_NAMES = {
    "fullvisitorid": "fullVisitorId",
    "visitid": "visitId",
    "geonetwork": "geoNetwork",
}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `file_name`, `line_no` (1-based) and `json_text`.

    A large file is read in blocks by many tasks. Lines are numbered within their block and offset
    by the line counts of the preceding blocks, so the numbers do not depend on how a file is split.
    """
    block_keys = ["file_name", "block"]
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("json_text"),
        )
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = lines.groupBy(*block_keys).agg(
        (running_count - F.max("row")).alias("shift")
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return lines.join(offsets, block_keys).select("file_name", line_no, "json_text")


def _parse_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Wrap a line in a JSON envelope and return the parsed envelope and its expected sentinel.

    `from_json` stops at the end of the first value and ignores the rest of a line. Placing a
    sentinel field after the line makes trailing content detectable.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"values":['), text, F.lit('],"seal":"'), sentinel, F.lit('"}')
    )
    fields = [
        StructField(JSON_NAMES.get(f.name, f.name), f.dataType)
        for f in session_schema()
    ]
    schema = (
        StructType()
        .add("values", ArrayType(StructType(fields)))
        .add("seal", StringType())
        .add("fault", StringType())
    )
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), sentinel


def _is_single_json_value(text: Column) -> Column:
    """Check that a line is a single JSON value, rejecting lines that close the envelope early."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.size(F.json_object_keys(wrapped)) == 1


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse `json_text`, adding a `status` and, for `loaded` lines, the nested `session`.

    The first matching status applies: `malformed` if the line is not exactly one JSON object whose
    known fields match their types, `missing_key` if the visitor ID, visit ID or date is null,
    `bad_date` if the date is invalid, and `loaded` otherwise.
    """
    envelope, sentinel = _parse_with_sentinel(F.col("json_text"))
    parsed = F.col("parsed")
    session = F.get(parsed["values"], 0)
    is_well_formed = (
        parsed.fault.isNull()
        & (parsed.seal == sentinel)
        & (F.size(parsed["values"]) == 1)
        & session.isNotNull()
        & _is_single_json_value(F.col("json_text"))
    )
    has_null_key = (
        session.fullvisitorid.isNull()
        | session.visitid.isNull()
        | session.date.isNull()
    )
    status = (
        F.when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(has_null_key, "missing_key")
        .when(to_day(session.date).isNull(), "bad_date")
        .otherwise("loaded")
    )
    return (
        lines.withColumn("parsed", envelope)
        .withColumn("status", status)
        .withColumn(
            "session",
            F.when(F.col("status") == "loaded", session.cast(session_schema())),
        )
        .drop("parsed")
    )
