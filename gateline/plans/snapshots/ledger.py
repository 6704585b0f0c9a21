"""Tracking of the snapshots that an incremental job has processed."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.plans.snapshots.timeline import (
    filter_complete_snapshots,
    snapshot_sort_key,
)
from gateline.sources.literals import literal_table
from gateline.sources.tables import read_or_empty

SNAPSHOTS_PER_PASS = 1000
_SNAPSHOT_SCHEMA = "snapshot_id bigint, taken_at timestamp_ntz"


class PendingSnapshots(NamedTuple):
    """A batch of unprocessed snapshots: their IDs and log entries."""

    ids: list[int]
    log: DataFrame

    def rows_in(self, snapshots: DataFrame) -> DataFrame:
        """Return this batch's rows. Filtering on literal IDs lets the scan prune other snapshots."""
        return snapshots.filter(F.col("snapshot_id").isin(self.ids))

    def dated(self, rows: DataFrame) -> DataFrame:
        """Add ``taken_at`` to this batch's rows. ``SNAPSHOTS_PER_PASS`` caps the broadcast size."""
        return rows.join(F.broadcast(self.log), "snapshot_id")


@dataclass(frozen=True)
class SnapshotLedger:
    """Checkpoint table with one row per processed snapshot, or per snapshot and day for per-day jobs.

    Its size depends on the number of exports, not on feed volume. Jobs record snapshots only after
    writing their results, so a failure in between causes reprocessing rather than data loss
    (at-least-once semantics).
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.path, f"{_SNAPSHOT_SCHEMA}, report_date date"
        )

    def backlog(self, log: DataFrame) -> Iterator[PendingSnapshots]:
        """Yield complete, unprocessed snapshots in bounded batches, oldest first.

        Each batch must be recorded before the next is requested.
        """
        while True:
            unprocessed = filter_complete_snapshots(log).join(
                self.entries(), "snapshot_id", "left_anti"
            )
            batch = unprocessed.orderBy(snapshot_sort_key()).take(SNAPSHOTS_PER_PASS)
            if batch:
                entries = literal_table(self.spark, set(batch), _SNAPSHOT_SCHEMA)
                yield PendingSnapshots([entry.snapshot_id for entry in batch], entries)
            if len(batch) < SNAPSHOTS_PER_PASS:
                return

    def record(self, entries: DataFrame) -> None:
        # Write a single file so the entries become visible atomically.
        entries.coalesce(1).write.mode("append").parquet(self.path)

    def newest_id(self) -> int | None:
        return self.entries().agg(F.max(snapshot_sort_key())["snapshot_id"]).first()[0]
