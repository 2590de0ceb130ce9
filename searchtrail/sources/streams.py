"""Streaming file sources for sessions and the hit feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from searchtrail.schemas import ALL_FIELDS, FEED_HIT_SCHEMA
from searchtrail.sources.sessions import load_shards


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def session_stream(
    spark: SparkSession,
    source: str,
    files_per_batch: int | None = None,
    hit_fields: Collection[str] = ALL_FIELDS,
) -> DataFrame:
    """Stream sessions from `source` with the declared schema."""
    return load_shards(
        _create_stream_reader(spark, files_per_batch), source, hit_fields
    )


def hit_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the collector's Parquet files in `folder` with the declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(FEED_HIT_SCHEMA)
        .parquet(folder)
    )
