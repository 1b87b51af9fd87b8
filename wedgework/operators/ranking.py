"""Row positions and running sums within groups of any size.

A window function sends a whole group to one task. To avoid that skew, hot groups are
range-partitioned; each partition is summed independently, then offset by the preceding ones' total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.sources.scratch import save

Order = Sequence[Column | str]


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weight: Column,
    *,
    name: str,
    hot: DataFrame | None,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``weight`` per group, including the current row.

    ``hot`` lists the groups that are too large for one task, as returned by ``KeySizes.hot``.
    """
    if hot is None:
        return df.withColumn(name, _window_sum(weight, keys, order_by))
    with_shards = save(df.join(hot, list(keys), "left"), hot_rows=F.count("shards"))
    cold_rows = with_shards.frame.filter(F.col("shards").isNull()).drop("shards")
    hot_rows = with_shards.frame.filter(F.col("shards").isNotNull()).drop("shards")
    return cold_rows.withColumn(name, _window_sum(weight, keys, order_by)).unionByName(
        _sum_across_slices(
            hot_rows, with_shards.metrics["hot_rows"], keys, order_by, weight, name
        )
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Order, *, hot: DataFrame | None
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group."""
    numbered = running_sum(df, keys, order_by, F.lit(1), name="position", hot=hot)
    return numbered.withColumn("position", F.col("position") - 1)


def with_sliced_position(
    df: DataFrame, row_count: int, order_by: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` when every group is large or the whole table is one group."""
    numbered = _sum_across_slices(df, row_count, keys, order_by, F.lit(1), "position")
    return numbered.withColumn("position", F.col("position") - 1)


def with_offset(
    df: DataFrame,
    row_count: int,
    order_by: Order,
    size_col: str,
    name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``size_col`` over preceding rows of the group or table."""
    summed = _sum_across_slices(df, row_count, keys, order_by, F.col(size_col), name)
    return summed.withColumn(name, F.col(name) - F.col(size_col))


def _window_sum(
    weight: Column, keys: Sequence[str], order_by: Order, last: int = 0
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )
    return F.sum(weight).over(window)


def _sum_across_slices(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order_by: Order,
    weight: Column,
    name: str,
) -> DataFrame:
    num_partitions = settings.estimate_num_partitions(df.sparkSession, row_count)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    # Range boundaries are sampled, so materialize the slices to give both readers the same ones.
    sliced = save(partitioned.withColumn("_slice", F.spark_partition_id())).frame
    group_cols = [*keys, "_slice"]
    # Only a slice's first group can start in an earlier slice, so each has at most one offset.
    offsets = (
        sliced.groupBy(*group_cols)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            _window_sum(F.col("_weight"), keys, ["_slice"], last=-1).alias("_offset"),
        )
        .dropna(subset="_offset")
    )
    # Partition by id, since hash partitioning could put several slices in one task.
    return (
        sliced.repartitionById(num_partitions, "_slice")
        .withColumn(name, _window_sum(weight, group_cols, order_by))
        .join(F.broadcast(offsets), group_cols, "left")
        .select(
            *df.columns, (F.col(name) + F.coalesce("_offset", F.lit(0))).alias(name)
        )
    )
