"""Alerts for blank component serials on units that have left the line."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gateline.functions.text import is_blank
from gateline.operators.cohort import UNIT_KEY, report_rows
from gateline.sources.schemas import COMPONENT, COMPONENT_SERIAL, SERIAL
from gateline.sources.tables import read_or_empty
from gateline.streaming.job import StreamJob
from gateline.streaming.repeats import deduplicate_stream

_SCHEMA = (
    "report_date date, unit_serial_number string, family string, component_descp string"
)


class BlankComponentAlerts(StreamJob):
    """Joins the status and component streams; either side of a match may arrive first.

    Both sides are deduplicated before the join, so each alert is appended once and the join state
    for a serial holds only its distinct dates and blank components rather than every input row.
    """

    def writer(
        self, status_df: DataFrame, components_df: DataFrame
    ) -> DataStreamWriter:
        units_df = deduplicate_stream(
            report_rows(status_df, self.rules).select(*UNIT_KEY)
        )
        blank_df = (
            components_df.filter(is_blank(COMPONENT_SERIAL))
            .select(SERIAL, COMPONENT)
            .dropna()
        )
        alerts_df = units_df.join(deduplicate_stream(blank_df), SERIAL)
        return (
            alerts_df.select(*UNIT_KEY, self.rules.family(), COMPONENT)
            .writeStream.format("parquet")
            .option("path", f"{self.output}/alerts")
        )

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.output}/alerts", _SCHEMA)
