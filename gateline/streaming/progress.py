"""Running counts, kept in Spark's state store and upserted as they change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gateline.functions.times import hour_start
from gateline.operators.cells import is_passed, filter_required_checks
from gateline.operators.cohort import filter_monitored_rows, timed
from gateline.sinks.keyed import SERIAL_BUCKET_EXPR, KeyedTable
from gateline.sources.schemas import CHECK, CLOCK_NUMBER, SERIAL, STATION
from gateline.streaming.job import StreamJob
from gateline.streaming.repeats import deduplicate_stream


class HourlySignoffCounts(StreamJob):
    """Counts distinct sign-offs per monitored station and hour; redelivered rows count once."""

    @property
    def table(self) -> KeyedTable:
        schema = "hour_start timestamp_ntz, work_station_description string, signoff_count bigint"
        key_cols = ["hour_start", STATION]
        partition_expr = "trunc(date(hour_start), 'week')"
        return KeyedTable(
            self.spark, f"{self.output}/hourly", schema, key_cols, partition_expr
        )

    def writer(self, status_df: DataFrame) -> DataStreamWriter:
        signed_df = filter_monitored_rows(
            status_df.filter(F.col("employee_name").isNotNull()), self.rules
        )
        validation_time = self.rules.time("validation_date").alias("validation_time")
        counts_df = (
            deduplicate_stream(
                timed(signed_df.select(SERIAL, STATION, CLOCK_NUMBER, validation_time))
            )
            .groupBy(hour_start("validation_time").alias("hour_start"), STATION)
            .agg(F.count("*").alias("signoff_count"))
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ChecklistProgress(StreamJob):
    """Counts each unit's passed, open and unseen checks.

    State per unit is limited to two sets of monitored checks, regardless of its row count.
    """

    @property
    def table(self) -> KeyedTable:
        schema = """
            unit_serial_number string, family string,
            passed_checks bigint, open_checks bigint, unseen_checks bigint"""
        return KeyedTable(
            self.spark, f"{self.output}/progress", schema, [SERIAL], SERIAL_BUCKET_EXPR
        )

    def writer(self, checklist_df: DataFrame) -> DataStreamWriter:
        tractor_total, cab_total = self.rules.checks.agg(
            F.count("*"), F.count_if("for_cab")
        ).first()
        required_count = F.when(self.rules.is_tractor(), tractor_total).otherwise(
            cab_total
        )
        seen_count = F.size(F.collect_set(CHECK)).cast("long")
        passed_count = F.size(F.collect_set(F.when(is_passed(), F.col(CHECK)))).cast(
            "long"
        )
        progress_df = (
            filter_required_checks(checklist_df, self.rules)
            .groupBy(SERIAL)
            .agg(
                self.rules.family(),
                passed_count.alias("passed_checks"),
                (seen_count - passed_count).alias("open_checks"),
                (required_count - seen_count).alias("unseen_checks"),
            )
        )
        return progress_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()
