"""Recommended Spark session settings for the jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because the state for per-term running totals can exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let Spark clean up this run's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "searchtrail") -> SparkSession.Builder:
    """Return a builder with the recommended settings, which do not affect query results."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)
