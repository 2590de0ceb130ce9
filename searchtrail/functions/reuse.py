"""Memoization of column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache the expression returned by `build`, keyed by its arguments and the Spark context.

    Each expression node takes several JVM calls to build, about a second in total for the
    session summary. Without caching, a streaming query would pay that cost on every micro-batch.
    """

    @lru_cache(maxsize=16)
    def build_cached(_context: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return build_cached(SparkSession.active().sparkContext, *args)

    return wrapper
