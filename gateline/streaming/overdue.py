"""Streaming alerts for units with an overdue gate sign-off."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gateline.functions.columns import is_true
from gateline.functions.times import timestamp_literal
from gateline.operators.cohort import UNIT_KEY, report_rows
from gateline.operators.gate import gate_signoff_time
from gateline.operators.joins import union_all
from gateline.sinks.keyed import KeyedTable
from gateline.streaming.job import StreamJob, cached


@dataclass(frozen=True)
class OverdueGateAlerts(StreamJob):
    """Flags units with no gate sign-off within ``grace`` of leaving the line.

    The job uses event time: its clock is the maximum end-of-line time seen so far. A unit is flagged
    when the clock passes its due time, even if no new rows arrive for it. The flag is cleared
    whenever a sign-off timestamped at or before the due time arrives.
    """

    grace: timedelta = timedelta(hours=2)

    @property
    def watched(self) -> KeyedTable:
        """Table of units without an on-time gate sign-off, including those not yet due."""
        schema = """
            report_date date, unit_serial_number string, due_at timestamp_ntz,
            first_gate_time timestamp_ntz, is_flagged boolean"""
        return KeyedTable(
            self.spark, f"{self.output}/watched", schema, UNIT_KEY, "report_date"
        )

    @property
    def clock(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/clock", "clock timestamp_ntz", key=()
        )

    def writer(self, status_df: DataFrame) -> DataStreamWriter:
        units_df = (
            report_rows(status_df, self.rules)
            .groupBy(*UNIT_KEY)
            .agg(
                (F.min("end_of_line_time") + F.lit(self.grace)).alias("due_at"),
                F.min(gate_signoff_time(self.rules)).alias("first_gate_time"),
                F.max("end_of_line_time").alias("clock"),
            )
        )
        return units_df.writeStream.outputMode("update").foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the event-time clock, then upsert changed and newly overdue units."""
        with cached(batch_df) as changed_df:
            event_times_df = self.clock.read(before=batch_id).union(
                changed_df.select("clock")
            )
            self.clock.upsert(
                event_times_df.agg(F.max("clock").alias("clock")), batch_id
            )
            prev_time, curr_time = (
                self._reading(before=version) for version in (batch_id, batch_id + 1)
            )
            is_due = is_true(F.col("due_at") < curr_time)

            # Skip earlier date partitions, since all of their units were already due.
            is_recent = F.col("report_date") >= (prev_time - F.lit(self.grace)).cast(
                "date"
            )
            pending_df = self.watched.read(before=batch_id).filter(
                is_recent & ~F.col("is_flagged")
            )
            newly_due_df = pending_df.filter(is_due).join(
                changed_df, list(UNIT_KEY), "left_anti"
            )
            self.watched.upsert(
                union_all([newly_due_df, changed_df]).withColumn("is_flagged", is_due),
                batch_id,
                remove=is_true(F.col("first_gate_time") <= F.col("due_at")),
            )

    def result(self) -> DataFrame:
        return self.watched.read().filter("is_flagged").drop("is_flagged")

    def _reading(self, before: int) -> Column:
        """Return the event-time clock before the given batch, or null if no report row had arrived."""
        (event_time,) = self.clock.read(before).first() or (None,)
        return timestamp_literal(event_time)
