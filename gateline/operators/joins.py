"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salt buckets per hot key. Adaptive query execution may split their partitions further.
_NUM_SALTS = 64


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where one key may account for a large share of ``left_df``.

    Adaptive query execution (AQE) splits a hot key across tasks, but not when the join shares a
    shuffle with a preceding or following aggregation on the same key. That pattern is common here:
    rows are joined to their own aggregate and then grouped. Prepending a hash to the join key gives
    the join its own shuffles, so it can always be split, and later aggregations combine map-side.
    The hash is also cheaper to sort by than serials with long common prefixes. Spark still
    broadcasts ``right_df`` if its measured size is small enough.
    """
    if any(
        left_df.schema[name].dataType != right_df.schema[name].dataType for name in on
    ):
        raise TypeError(
            f"The join columns {list(on)} must have equal types on both sides."
        )
    key_hash = F.xxhash64(*on)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (left_df, right_df))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the keys that match ``is_hot`` on both sides.

    Hot rows in ``right_df`` are replicated once per salt. A left row's salt is derived from its
    partition id, which spreads even duplicate rows and is stable across task retries.
    """
    salt = F.when(is_hot, F.spark_partition_id() % _NUM_SALTS).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0))
    )
    left = left_df.withColumn("_salt", salt)
    right = right_df.withColumn("_salt", all_salts)
    return join_skewed(left, right, [*on, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
