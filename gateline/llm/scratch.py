"""Intermediate tables materialized to shared storage, so they survive executor loss.

Tables are written as Parquet rather than checkpointed: they use less space, downstream steps
benefit from column pruning, and Spark can use their size to choose a join strategy.
"""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gateline.workspace import new_scratch_path


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a persistent scratch table and return a DataFrame that reads it."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


class TempTableStore:
    """Context manager that stores temporary tables in a new folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
        self._free_shuffle_files()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a temporary table, truncating its lineage."""
        self._free_shuffle_files()
        return _write_and_reload(df, f"{self._folder}/{next(self._numbers)}")

    def _free_shuffle_files(self) -> None:
        """Trigger cleanup of completed steps' shuffle files before the next step writes more.

        Spark's ContextCleaner only runs after a garbage collection, which it otherwise requests
        every 30 minutes. Spark also keeps a reference to its latest query, so an empty query is
        run to release it.
        """
        self._spark.range(0).collect()
        self._spark._jvm.System.gc()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Small row groups keep the writer's buffers small relative to the task's own memory use.
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
