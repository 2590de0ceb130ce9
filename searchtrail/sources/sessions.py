"""Reading the sharded session exports, in full or filtered by day."""

import re
from collections.abc import Collection, Iterator
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from searchtrail.days import day_key, parse_day
from searchtrail.functions.dates import report_day, shard_day, to_day
from searchtrail.schemas import ALL_FIELDS, shard_schema


def load_shards(
    reader: DataFrameReader | DataStreamReader, source: str, hit_fields: Collection[str]
) -> DataFrame:
    """Load `source` as a batch or streaming DataFrame. See `scan_sessions` for accepted sources."""
    if "/" not in source:
        df = reader.table(source)
        hit_schema = shard_schema(hit_fields)["hits"].dataType.elementType
        read_all = ALL_FIELDS.issubset(hit_fields)
        return (
            df
            if read_all
            else df.withColumn("hits", _project_nested_fields("hits", hit_schema))
        )
    df = reader.schema(shard_schema(hit_fields)).parquet(source)
    if not source.endswith("*"):
        return df
    parent, stem = source.removesuffix("*").split("/")[-2:]
    pattern = f".*{re.escape(parent)}/{re.escape(stem)}([^/]*)"
    return df.withColumn(
        "table_suffix", F.regexp_extract("_metadata.file_path", pattern, 1)
    )


def _project_nested_fields(path: str, schema: StructType) -> Column:
    """Rebuild an array of structs from the field paths in `schema`, so any source can prune it.

    A field path cannot traverse a second array, so product lists are read in full or not at all.
    """
    fields = {
        field.name: (
            _project_nested_fields(f"{path}.{field.name}", field.dataType)
            if isinstance(field.dataType, StructType)
            else F.col(f"{path}.{field.name}")
        )
        for field in schema
    }
    return F.arrays_zip(*[values.alias(name) for name, values in fields.items()])


def scan_sessions(
    spark: SparkSession, source: str, hit_fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Read nested sessions with the declared schema.

    Args:
        spark: The Spark session.
        source: A Parquet path with `table_suffix` as a data or partition column; a wildcard
            such as `/exports/web_*`, where the rest of each directory name is the suffix; or,
            if it contains no slash, a catalog table name.
        hit_fields: The leaf fields of a hit to read.
    """
    return load_shards(spark.read, source, hit_fields)


def with_report_day(sessions: DataFrame) -> DataFrame:
    """Add `report_day` from the shard name and drop sessions where it is not a valid date.

    The shard determines which report a session belongs to; the session's `date` may differ.
    """
    dated_df = sessions.withColumn("report_day", shard_day("table_suffix"))
    return dated_df.filter(to_day("report_day").isNotNull())


def _covering_prefixes(first: str, last: str, prefix: str = "") -> Iterator[str]:
    """Yield the fewest prefixes that cover exactly the eight-digit numbers in [`first`, `last`]."""
    lowest = prefix.ljust(8, "0")
    highest = prefix.ljust(8, "9")
    if first <= lowest and highest <= last:
        yield prefix
    elif first <= highest and lowest <= last:
        for digit in "0123456789":
            yield from _covering_prefixes(first, last, prefix + digit)


def _prune_shards(
    sessions: DataFrame, prefixes: Collection[str], suffixes: Collection[str] = ()
) -> DataFrame:
    """Filter with substring predicates, which, unlike a regex, push down to Parquet row groups."""
    predicates = [f"contains(table_suffix, '_{prefix}')" for prefix in prefixes]
    predicates += [f"endswith(table_suffix, '_{suffix}')" for suffix in suffixes]
    return sessions.filter(" OR ".join(predicates) or "false")


def scan_days(sessions: DataFrame, days: Collection[str]) -> DataFrame:
    """Filter to the shards for `days` and add `report_day`. The scan prunes other shards."""
    prefixes = []
    indexed_days = enumerate(sorted(set(days)))
    for _, pairs in groupby(
        indexed_days, lambda pair: parse_day(pair[1]).toordinal() - pair[0]
    ):
        day_range = [day for _, day in pairs]
        used_prefixes = {day[:length] for day in day_range for length in range(9)}
        prefixes += filter(
            used_prefixes.__contains__, _covering_prefixes(day_range[0], day_range[-1])
        )
    pruned_df = _prune_shards(sessions, prefixes)
    dated_df = pruned_df.withColumn("report_day", shard_day("table_suffix"))
    return dated_df.filter(F.col("report_day").isin(list(days)))


def scan_day(sessions: DataFrame, day: str) -> DataFrame:
    """Filter to the shards for one day and add `report_day`."""
    return scan_days(sessions, [day])


def scan_trailing_days(
    sessions: DataFrame, today: date, num_days: int = 7
) -> DataFrame:
    """Filter to the shards whose names end in one of the `num_days` days before `today`.

    Digits are compared lexicographically, so shorter and longer numbers within the bounds match too.
    """
    first = day_key(today, -num_days)
    last = day_key(today, -1)
    short_suffixes = [last[:length] for length in range(1, 8) if last[:length] > first]
    pruned_df = _prune_shards(
        sessions, list(_covering_prefixes(first, last)), short_suffixes
    )
    return pruned_df.filter(shard_day("table_suffix", at_end=True).between(first, last))


def shard_days(sessions: DataFrame) -> list[str]:
    """Return the sorted calendar days that have a shard. Each shard name is parsed once."""
    shards = sessions.groupBy("table_suffix").count()
    days = shards.groupBy(report_day("table_suffix")).sum("count").collect()
    return sorted(day for day, _ in days if day)


def union_sessions(*dfs: DataFrame) -> DataFrame:
    """Union session DataFrames, keeping duplicates.

    Fields are matched by name at every nesting level, and missing fields are filled with null.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform_to_schema(sessions: DataFrame, schema: StructType) -> DataFrame:
    """Conform sessions to `schema`, matching fields by name and filling missing ones with null.

    `DataFrame.to` rebuilds every nested value, so it is used only if a column's type differs.
    """
    dtypes = {name.lower(): dtype for name, dtype in sessions.dtypes}
    if any(
        dtypes[f.name] != f.dataType.simpleString() for f in schema if f.name in dtypes
    ):
        return sessions.to(schema)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in dtypes
    }
    return sessions.withColumns(missing_columns).select(*schema.names)
