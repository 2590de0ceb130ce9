"""Helpers for sending large values to a job's tasks via scoped broadcasts or small batches."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def shipped(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast `value` with its class definitions, and destroy the broadcast on exit.

    Any result that depends on the broadcast must be materialized inside the `with` block.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def load_shared_value(broadcast: Broadcast) -> Any:
    """Deserialize a value broadcast by `shipped`, from within a task."""
    return pickle.loads(broadcast.value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python workers to 4 MB. Does not affect results."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)
