"""Run per-serial transformations with a single shuffle.

A feed has about one row per unit and item, so grouping by item barely reduces it, and every
subsequent aggregation or join would shuffle all of it again. Once the data is partitioned by
serial, any aggregation whose keys include the serial needs no further shuffle.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import is_true
from gateline.operators.joins import union_all
from gateline.sources.schemas import SERIAL

# Keep partitions small: a task holds a copy of its rows for each aggregation and sort.
TASK_ROWS = 125_000


def run_partitioned_by_serial(
    transform: Callable[..., DataFrame], *dfs: DataFrame
) -> DataFrame:
    """Run ``transform(*dfs)`` partitioned by serial. It must process each serial independently.

    Rows with a null serial are dropped. The partition count is derived from the remaining row
    count, because adaptive query execution (AQE) uses compressed size, a poor proxy for memory use.
    Hot serials, which would fill a partition on their own, are transformed separately without
    repartitioning the input, so their rows are combined map-side and distributed by the
    transform's own keys.
    """
    dfs = [df.filter(F.col(SERIAL).isNotNull()) for df in dfs]
    counts = union_all(df.select(SERIAL) for df in dfs).groupBy(SERIAL).count()
    hot_serial = F.when(F.col("count") > TASK_ROWS, F.col(SERIAL))
    num_rows, hot_serials = counts.agg(
        F.sum("count"), F.collect_list(hot_serial)
    ).first()
    shuffle_partitions = int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, ceil((num_rows or 0) / TASK_ROWS))

    is_hot = is_true(F.col(SERIAL).isin(hot_serials))
    non_hot_result = transform(
        *(df.filter(~is_hot).repartition(num_partitions, SERIAL) for df in dfs)
    )
    if not hot_serials:
        return non_hot_result
    hot_result = transform(*(df.filter(is_hot) for df in dfs))
    return non_hot_result.unionByName(hot_result.repartition(num_partitions, SERIAL))
