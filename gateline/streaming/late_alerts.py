"""Streaming alerts for units with late sign-offs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gateline.functions.columns import is_true, sum_if
from gateline.operators import gate
from gateline.operators.cohort import UNIT_KEY, report_rows
from gateline.operators.joins import union_all
from gateline.operators.lookup import LookupTable
from gateline.sinks.keyed import KeyedTable
from gateline.sources.schemas import ORDER
from gateline.streaming.job import StreamJob, cached

_GATE_SCHEMA = "report_date date, unit_serial_number string, gate_time timestamp_ntz"
_SIGNOFF_KEY = (*UNIT_KEY, "validation_time")


class LateSignoffAlerts(StreamJob):
    """Inserts, updates and deletes one alert per unit and date as status rows arrive.

    A later gate sign-off can clear any number of earlier rows, so their timestamps must be retained.
    They are stored as table rows because a single state store entry per unit would grow without
    bound for a heavily reused serial. Gate times never decrease, so sign-offs at or before the gate
    time can never become late again and are evicted.
    """

    @property
    def gates(self) -> KeyedTable:
        """Table of all units seen so far, with their latest gate time."""
        return KeyedTable(
            self.spark, f"{self.output}/gates", _GATE_SCHEMA, UNIT_KEY, "report_date"
        )

    @property
    def uncleared(self) -> KeyedTable:
        """Table of upstream sign-offs not yet cleared by a gate, counted per unit and timestamp."""
        schema = f"{_GATE_SCHEMA}, validation_time timestamp_ntz, rows bigint"
        return KeyedTable(
            self.spark, f"{self.output}/uncleared", schema, _SIGNOFF_KEY, "report_date"
        )

    @property
    def alerts(self) -> KeyedTable:
        schema = f"{_GATE_SCHEMA}, late_count bigint, max_delay_seconds bigint"
        return KeyedTable(
            self.spark, f"{self.output}/alerts", schema, UNIT_KEY, "report_date"
        )

    def writer(self, status_df: DataFrame) -> DataStreamWriter:
        df = report_rows(
            status_df.filter(F.col(ORDER) <= self.rules.gate_order), self.rules
        )
        return df.select(*_SIGNOFF_KEY, ORDER).writeStream.foreachBatch(
            self.apply_batch
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute alerts for only the units in this micro-batch."""
        with cached(batch_df) as df:
            dates = [date for (date,) in df.select("report_date").distinct().collect()]
            prev_gates_df, prev_signoffs_df = (
                table.read(before=batch_id, parts=dates)
                for table in (self.gates, self.uncleared)
            )
            with (
                cached(self._moved_gates(df, prev_gates_df)) as gates_df,
                cached(
                    self._open_signoffs(df, prev_signoffs_df, gates_df)
                ) as signoffs_df,
            ):
                self.gates.upsert(gates_df, batch_id)
                self.uncleared.upsert(signoffs_df, batch_id, remove=_is_cleared())
                self.alerts.upsert(
                    _aggregate_alerts(signoffs_df),
                    batch_id,
                    remove=F.col("late_count") == 0,
                )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _moved_gates(self, df: DataFrame, prev_df: DataFrame) -> DataFrame:
        """Return each unit in the batch with the later of its stored and incoming gate times."""
        new_df = df.groupBy(*UNIT_KEY).agg(gate.latest_gate_time(self.rules))
        joined_df = new_df.join(
            prev_df.withColumnRenamed("gate_time", "old"), list(UNIT_KEY), "left"
        )
        return joined_df.select(
            *UNIT_KEY, F.greatest("gate_time", "old").alias("gate_time")
        )

    def _open_signoffs(
        self, df: DataFrame, prev_df: DataFrame, gates_df: DataFrame
    ) -> DataFrame:
        """Merge the stored sign-offs of the batch's units with new ones not already cleared."""
        upstream_df = df.filter(gate.is_upstream(self.rules)).dropna(
            subset="validation_time"
        )
        new_df = upstream_df.select(*_SIGNOFF_KEY, F.lit(1).alias("rows"))
        stored_df = prev_df.select(
            *_SIGNOFF_KEY, "rows", F.lit(True).alias("is_stored")
        )
        return (
            LookupTable.of_stored(df, gates_df)
            .join(union_all([new_df, stored_df]), UNIT_KEY)
            .filter(F.col("is_stored") | ~_is_cleared())
            .groupBy(*_SIGNOFF_KEY, "gate_time")
            .agg(F.sum("rows").alias("rows"))
        )


def _is_cleared() -> Column:
    return is_true(F.col("validation_time") <= F.col("gate_time"))


def _aggregate_alerts(signoffs_df: DataFrame) -> DataFrame:
    return signoffs_df.groupBy(*UNIT_KEY, "gate_time").agg(
        sum_if(gate.is_signed_after(), "rows").alias("late_count"),
        F.max(gate.delay_seconds()).alias("max_delay_seconds"),
    )
