"""Deduplication by ID, for operators that need a unique key per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.workspace import broadcast_if_small


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `content_col` per non-null `key_col`; nulls sort lowest.

    The key is cast to bigint and the content to string. Ties are broken by the remaining columns.
    Duplicates are detected from the key column alone, to avoid shuffling the content of unique rows.
    """
    casts = {
        key_col: F.col(key_col).cast("long"),
        content_col: F.col(content_col).cast("string"),
    }
    df = df.withColumns(casts).filter(F.col(key_col).isNotNull())
    key_counts = df.select(key_col).groupBy(key_col).count()
    duplicate_keys = key_counts.filter(F.col("count") > 1).select(key_col)
    if duplicate_keys.count() == 0:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = df.join(duplicate_keys, key_col, "left_semi").select(
        key_col, F.struct("*").alias("row")
    )
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    deduplicated = (
        duplicates.groupBy(key_col)
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return df.join(duplicate_keys, key_col, "left_anti").unionByName(deduplicated)
