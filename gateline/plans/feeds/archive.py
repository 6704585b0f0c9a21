"""Archive of the status feed, partitioned by end-of-line date, with parsed timestamps.

The archive can replace the status feed in any job, so single-day jobs read only one partition.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.operators.cohort import with_parsed_timestamps
from gateline.rules import Rules
from gateline.sinks.partitions import overwrite_partitions
from gateline.sources.schemas import SERIAL, UNIT_STATUS
from gateline.sources.tables import read_or_empty

_PARSED_SCHEMA = """
    set_time timestamp_ntz, end_of_line_time timestamp_ntz, complete_time timestamp_ntz,
    validation_time timestamp_ntz, report_date date"""


def archive_status(status: DataFrame, rules: Rules, output: str) -> DataFrame:
    """Overwrite the dates in ``status`` and return the archive. Null dates share one partition."""
    parsed = with_parsed_timestamps(status, rules).withColumns(
        {
            "set_time": rules.time("unit_set_date"),
            "complete_time": rules.time("unit_complete_date"),
        }
    )
    overwrite_partitions(parsed, f"{output}/status_archive", ["report_date"])
    return read_archive(status.sparkSession, output)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the archive. Filtering on ``report_date`` enables partition pruning."""
    return read_or_empty(
        spark, f"{output}/status_archive", f"{UNIT_STATUS.toDDL()}, {_PARSED_SCHEMA}"
    )


def summarize_archive(archive: DataFrame, today: date) -> DataFrame:
    """Return one summary row per archived date, tagging dates within one day of ``today``."""
    day_offset = F.date_diff("report_date", F.lit(today))
    day_tag = (
        F.when(day_offset == -1, "yesterday")
        .when(day_offset == 0, "today")
        .when(day_offset == 1, "tomorrow")
    )
    return archive.groupBy("report_date").agg(
        day_tag.alias("day_tag"),
        F.count("*").alias("row_count"),
        F.count_distinct(SERIAL).alias("unit_count"),
        F.min("validation_time").alias("first_validation"),
        F.max("validation_time").alias("last_validation"),
    )
