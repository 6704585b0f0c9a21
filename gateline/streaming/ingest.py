"""Streaming ingestion of status files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gateline.operators.cohort import with_parsed_timestamps
from gateline.sinks.quarantine import (
    QuarantineSplit,
    split_by_disposition,
    with_disposition,
)
from gateline.sources.delimited import parse_lines
from gateline.sources.schemas import SERIAL, UNIT_STATUS
from gateline.sources.tables import read_or_empty
from gateline.streaming.job import StreamJob


class StatusIngest(StreamJob):
    """Appends each input line exactly once to the date-partitioned typed table or to quarantine.

    Both are partitions of one file sink, whose log commits each batch to them atomically. Accepted
    rows include parsed timestamps and can replace the status feed in any job. Each batch is
    rebalanced first, so a small date partition gets one file and a large one is split across tasks.
    """

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        parsed_df = with_parsed_timestamps(
            parse_lines(lines_df, UNIT_STATUS), self.rules
        )
        partition_cols = "disposition", "report_date"
        return (
            with_disposition(parsed_df, F.col("reason").isNotNull())
            .hint("rebalance", *partition_cols)
            .writeStream.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", f"{self.output}/unit_status")
        )

    def stored(self) -> QuarantineSplit:
        """Read the accepted rows and quarantined lines from all committed batches."""
        schema = f"""
            folder string, {UNIT_STATUS.toDDL()}, reason string, line_text string,
            end_of_line_time timestamp_ntz, validation_time timestamp_ntz,
            disposition string, report_date date"""
        split = split_by_disposition(
            read_or_empty(self.spark, f"{self.output}/unit_status", schema)
        )
        return QuarantineSplit(
            split.accepted.drop("reason", "line_text"),
            split.quarantined.select("folder", "line_text", "reason"),
        )

    def result(self) -> DataFrame:
        """Count accepted rows, rows with an employee name and distinct units per folder and date."""
        grouped = self.stored().accepted.groupBy("folder", "report_date")
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.count("employee_name").alias("named_count"),
            F.count_distinct(SERIAL).alias("unit_count"),
        )
