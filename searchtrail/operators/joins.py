"""Helpers for joining per-key aggregates to data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a DataFrame just grouped by `join_keys`, allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and Spark plans none for a side already partitioned by the join key. Passing the key through a
    generator hides that partitioning, at the cost of an extra shuffle of the smaller side.
    """
    rekeyed_df = agg_df.withColumn(join_keys[0], F.explode(F.array(join_keys[0])))
    return df.join(rekeyed_df, list(join_keys), how)


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never forces a group into one task.

    `df` is read twice, and `group_cols` must not contain nulls.
    """
    agg_df = df.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return join_aggregate(df, agg_df, group_cols)
