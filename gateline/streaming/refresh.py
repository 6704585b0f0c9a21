"""Refresh station compliance whenever a complete snapshot arrives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gateline.plans.report.matrices import station_compliance
from gateline.plans.snapshots.ledger import SnapshotLedger
from gateline.plans.snapshots.restatement import restate_days
from gateline.sources.tables import read_or_empty
from gateline.streaming.job import StreamJob

_SCHEMA = """
    report_date date, snapshot_id bigint, family string, item_order int, item_label string,
    unit_count bigint, complete_count bigint, completion_pct int"""


@dataclass(frozen=True)
class ComplianceRefresh(StreamJob):
    """Maintains each day's compliance from the latest snapshot taken on that day.

    The job streams the snapshot log, where each entry marks an export as complete; streaming the
    snapshot rows would expose partially written exports. ``read_snapshots`` is called for every
    batch to pick up new files. An export that arrives after a newer one does not change the result.
    """

    read_snapshots: Callable[[], DataFrame]

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        return log_df.writeStream.foreachBatch(
            lambda batch_df, _: self.apply_batch(batch_df)
        )

    def apply_batch(self, batch_df: DataFrame) -> None:
        """Recompute the dates of the newly completed snapshots in a batch of log entries."""
        ledger = SnapshotLedger(self.spark, f"{self.output}/compliance_ledger")
        for pending in ledger.backlog(batch_df):
            dates_df = pending.log.withColumn(
                "report_date", F.col("taken_at").cast("date")
            )
            path = f"{self.output}/compliance"
            restate_days(
                self.read_snapshots(),
                dates_df,
                self.rules,
                station_compliance,
                path,
                ledger,
            )

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.output}/compliance", _SCHEMA)
