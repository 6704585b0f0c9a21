"""Upserts into plain Parquet tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gateline import filesystem
from gateline.sinks.drafts import new_staging_path
from gateline.sources.literals import literal_table
from gateline.sources.schemas import SERIAL

# Serials are sequential, so units in production at the same time fall into only a few buckets.
SERIAL_BUCKET_EXPR = f"pmod(xxhash64(left({SERIAL}, length({SERIAL}) - 4)), 64)"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, partitioned, copy-on-write table with one current row per key.

    An upsert fully rewrites the affected partitions without reading or writing any others. A single
    rename commits them as ``_committed/version=<n>``. Readers load each partition from the latest
    version that contains it, so older copies of that partition can be expired.

    Committed versions are immutable, so an upsert can be replayed after a failure. Concurrent
    writers are not supported.

    Attributes:
        part: A SQL expression over the key columns that gives a row's partition value. It must
            evaluate to a non-null date or small integer.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    part: str = "0"

    def versions(self) -> list[int]:
        if filesystem.children(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds data in another layout. Use a new folder."
            )
        return sorted(map(int, self._values_in(f"{self.path}/_committed")))

    def read(
        self, before: int | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in ``parts``.

        When replaying a batch, pass its version as ``before`` to read the preceding snapshot.
        """
        return self._rows(self._newest_folders(parts, before))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``keys_df``, which is evaluated twice."""
        existing_df = self.read(parts=self._parts_of(keys_df))
        return existing_df.join(keys_df, list(self.key), "left_semi").select(
            *existing_df.columns
        )

    def upsert(self, df: DataFrame, version: int, remove: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove`` delete their key.

        Versions must increase monotonically. Replaying a committed version is a no-op.
        """
        is_deleted = (F.lit(False) if remove is None else remove).alias("removed")
        changes_df = df.select(
            *StructType.fromDDL(self.schema).names, is_deleted
        ).persist()
        try:
            # Evaluate even a replayed batch, since streaming expects it to be fully consumed.
            parts = self._parts_of(changes_df)
            if version not in self.versions():
                self._list(
                    self._drafted(self._merged(changes_df, parts), parts), version
                )
        finally:
            changes_df.unpersist()

    def _merged(self, changes_df: DataFrame, parts: set[str]) -> DataFrame:
        """Return the full contents of the given partitions after applying the changes."""
        upserts_df = changes_df.filter(~F.col("removed")).drop("removed")
        paths = self._newest_folders(parts, None)
        if not paths:
            return upserts_df
        existing_df = self._rows(paths).alias("stored")
        join_conditions = (
            F.col(f"stored.{name}").eqNullSafe(F.col(f"changes.{name}"))
            for name in self.key
        )
        unchanged_df = existing_df.join(
            changes_df.alias("changes"),
            reduce(and_, join_conditions, F.lit(True)),
            "left_anti",
        )
        return unchanged_df.unionByName(upserts_df)

    def _drafted(self, df: DataFrame, parts: set[str]) -> str:
        staging_path = new_staging_path(self.path)
        df = df.withColumn("part", F.expr(self.part))
        df.hint("rebalance", "part").write.partitionBy("part").parquet(staging_path)
        # An emptied partition still needs a directory, or readers would use its previous version.
        for part in parts.difference(self._values_in(staging_path)):
            filesystem.make_directory(self.spark, f"{staging_path}/part={part}")
        return staging_path

    def _list(self, staging_path: str, version: int) -> None:
        filesystem.move(self.spark, staging_path, self._folder(version))

    def _parts_of(self, df: DataFrame) -> set[str]:
        parts_df = df.select(F.expr(self.part).cast("string")).distinct()
        parts = {part for (part,) in parts_df.collect()}
        if None in parts:
            raise ValueError(f"A row's part, {self.part}, must not be null.")
        return parts

    def _newest_folders(self, parts: Iterable | None, before: int | None) -> list[str]:
        """Return the path of the latest committed version of each partition."""
        requested_parts = None if parts is None else set(map(str, parts))
        paths_by_part = {}
        for version in reversed(self.versions()):
            if paths_by_part.keys() == requested_parts:
                break
            if before is None or version < before:
                for part in self._values_in(self._folder(version)):
                    if requested_parts is None or part in requested_parts:
                        paths_by_part.setdefault(
                            part, f"{self._folder(version)}/part={part}"
                        )
        return list(paths_by_part.values())

    def _values_in(self, path: str) -> list[str]:
        return [
            name.partition("=")[2] for name in filesystem.children(self.spark, path)
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/_committed/version={version}"

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
