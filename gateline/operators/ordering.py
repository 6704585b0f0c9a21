"""Ranks and quantiles over groups that are too large for one task.

A window partitioned by day or station would sort the whole group in a single partition. Instead,
each group is split into range buckets on its sort key, and only the bucket totals are combined in
one partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.columns import evaluate_once
from gateline.workspace import materialize


def integer_bucket(col: Column | str) -> Column:
    """Bucket integers into ranges of 65,536 consecutive values, with nulls last."""
    return F.coalesce(F.shiftright(col, 16), F.lit(2**63 - 1))


def with_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``block``, the id of an evenly sized range of ``order``, for any key distribution.

    Range boundaries are sampled, so the result is materialized to keep them consistent across
    consumers and task retries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame, group: Sequence[str], order: Column, block: Column, weight: Column
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``weight_total``.

    ``order`` must be unique within a group. The group columns and ``block`` must be non-null, and
    ``block`` must be non-decreasing in ``order``.
    """
    df = df.withColumn("_block", evaluate_once(block)).withColumn(
        "_weight", weight.cast("long")
    )
    group_window = Window.partitionBy(*group)
    offsets = (
        df.groupBy(*group, "_block")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group,
            "_block",
            _sum_preceding_weight(group_window.orderBy("_block")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    offset_in_block = _sum_preceding_weight(
        Window.partitionBy(*group, "_block").orderBy(order)
    )
    return (
        df.join(offsets, [*group, "_block"])
        .withColumn("weight_before", F.col("_offset") + offset_in_block)
        .drop("_block", "_weight", "_offset")
    )


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` per group.

    Rows are first reduced to a histogram. ``extra_aggs`` are additional aggregates over that
    histogram, whose columns are ``value_col`` and ``frequency``.
    """
    histogram = df.groupBy(*group, value_col).agg(F.count("*").alias("frequency"))
    frequency = F.col("frequency")
    cumulative = with_running_total(
        histogram, group, F.col(value_col), integer_bucket(value_col), frequency
    )
    scaled_rank = (F.col("weight_before") + frequency) * 100
    return cumulative.groupBy(*group).agg(
        *extra_aggs,
        *(
            F.min(
                F.when(
                    scaled_rank >= F.col("weight_total") * percentile, F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def _sum_preceding_weight(window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(running_window) - F.col("_weight")
