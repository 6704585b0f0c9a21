"""Writers for partitioned Parquet tables, usually partitioned by ``report_date``."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from gateline import filesystem
from gateline.sinks.drafts import move_to_backup


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rebalancing writes a small partition as a single file and splits a large one across many tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite_day_partitions(
    df: DataFrame,
    path: str,
    covered: Callable[[date], bool],
    within: Sequence[str] = (),
) -> None:
    """Overwrite the ``covered`` dates with ``df``, clearing those for which it has no rows.

    The table is partitioned by the ``within`` columns and then by ``report_date``, which must not
    be null. The write is idempotent, so an interrupted call can be retried.
    """
    spark = df.sparkSession
    partition_cols = [*within, "report_date"]
    partition_dirs = [path]
    for _ in partition_cols:
        partition_dirs = [
            f"{parent}/{name}"
            for parent in partition_dirs
            for name in filesystem.children(spark, parent)
        ]
    files_before = {
        partition_dir: filesystem.children(spark, partition_dir)
        for partition_dir in partition_dirs
        if covered(date.fromisoformat(partition_dir.rpartition("=")[2]))
    }

    overwrite_partitions(df, path, partition_cols)

    # Every write generates new file names, so a partition with unchanged files received no rows.
    for partition_dir, files in files_before.items():
        if filesystem.children(spark, partition_dir) == files:
            move_to_backup(spark, partition_dir)
