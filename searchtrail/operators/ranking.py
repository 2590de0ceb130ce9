"""Distributed ranking for groups or whole tables that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.workspace import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `group_cols`, keeping the entire first row according to `order_by`."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add the running total of each amount, including the current row; summing 1s gives a rank.

    Rows are range-partitioned in sort order. Each partition is summed independently and then offset
    by the totals of the preceding partitions. `group_cols` must not contain nulls.
    """
    partitioned = materialize(
        df.withColumns(amounts)
        .repartitionByRange(*group_cols, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    keys = [*group_cols, "_range"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*keys).agg(
        *[
            F.sum(F.sum(name)).over(offset_window).alias(f"_before_{name}")
            for name in amounts
        ]
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(name).over(local_window) for name in amounts}
    )
    totals = {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in amounts}
    return (
        local_totals.join(offsets, keys)
        .withColumns(totals)
        .select(*df.columns, *amounts)
    )
