"""Scratch storage in the cluster's shared directory, so that jobs survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum row count for a broadcast hint, assuming a few numeric columns per row.
BROADCAST_ROWS = 2_000_000
MAX_CONCURRENT_JOBS = 4


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, and make sure checkpoints go there.

    Where it is unset, a single-machine session gets a temporary folder and a cluster an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="searchtrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/searchtrail-{uuid4().hex}"


def scratch_database(spark: SparkSession, location: str | None = None) -> str:
    """Create a catalog database, by default at a new scratch path, and return its name."""
    name = f"searchtrail_{uuid4().hex}"
    location = location or scratch_folder(spark)
    spark.sql(f"CREATE DATABASE {name} LOCATION :folder", {"folder": location})
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to a reliable checkpoint, for results that are read several times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet files, so that Spark has accurate size statistics for it.

    A checkpoint from `materialize` inherits its plan's size estimate. Iterative self-joins square
    that estimate on every iteration, until query planning stalls on the arithmetic.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_for_fanout(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition `df` across all shuffle partitions before a step that multiplies its rows.

    Adaptive query execution sizes tasks by their input and would give such a step too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if there are at most `max_rows`."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job` on each item in a thread pool, to keep the cluster busy while a job commits.

    After a failure, running jobs finish and pending jobs are cancelled.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job needs its own copy of the thread-local Spark properties.
        jobs = [(inheritable_thread_target(spark)(job), item) for item in items]
        return list(pool.map(lambda pair: pair[0](pair[1]), jobs))
