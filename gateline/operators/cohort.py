"""Select the status rows and units included in each daily report.

A *report row* is a status row with a serial, a monitored station and a parseable end-of-line time,
whose date is its ``report_date``. A day's *cohort* is the set of serials in its report rows. Dates
are assigned per row, so a reworked unit can belong to several cohorts.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import evaluate_once
from gateline.operators.joins import join_skewed
from gateline.rules import Rules
from gateline.sources.schemas import SERIAL, STATION

UNIT_KEY = ("report_date", SERIAL)


def with_parsed_timestamps(status: DataFrame, rules: Rules) -> DataFrame:
    """Add ``end_of_line_time``, ``validation_time`` and ``report_date``.

    Input that already has these columns, such as the archive, is returned unchanged, so filters
    on its ``report_date`` benefit from partition pruning.
    """
    if _has_parsed_timestamps(status):
        return status
    return (
        status.withColumn(
            "end_of_line_time", evaluate_once(rules.time("unit_end_of_line_date"))
        )
        .withColumn("validation_time", rules.time("validation_date"))
        .withColumn("report_date", F.col("end_of_line_time").cast("date"))
    )


def is_report_date_between(start_date: date | None, end_date: date | None) -> Column:
    """Return whether ``report_date`` is in the inclusive range. Either bound may be ``None``."""
    if start_date and end_date and start_date > end_date:
        raise ValueError(
            f"The range from {start_date} to {end_date} ends before it starts."
        )
    report_date = F.col("report_date")
    always_true = F.lit(True)
    return (report_date >= start_date if start_date else always_true) & (
        report_date <= end_date if end_date else always_true
    )


def filter_by_date_range(
    status: DataFrame, rules: Rules, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return the status rows in a report date range, or all rows if both bounds are ``None``."""
    if not start_date and not end_date:
        return status
    if start_date and start_date == end_date and not _has_parsed_timestamps(status):
        # A substring filter is pushed down to the scan and avoids parsing rows from other dates.
        raw_timestamp = F.col("unit_end_of_line_date")
        date_strings = {
            time_format.day_text.format(start_date)
            for time_format in rules.time_formats
        }
        status = status.filter(
            reduce(or_, map(raw_timestamp.contains, sorted(date_strings)))
        )
    return with_parsed_timestamps(status, rules).filter(
        is_report_date_between(start_date, end_date)
    )


def filter_by_report_date(
    status: DataFrame, rules: Rules, report_date: date
) -> DataFrame:
    """Return the status rows for a single report date."""
    return filter_by_date_range(status, rules, report_date, report_date)


def filter_monitored_rows(status: DataFrame, rules: Rules) -> DataFrame:
    """Keep status rows that have a non-null serial and exactly match a monitored station."""
    return status.filter(F.col(SERIAL).isNotNull()).join(
        rules.stations, STATION, "left_semi"
    )


def report_rows(status: DataFrame, rules: Rules) -> DataFrame:
    """Return the monitored status rows that have a ``report_date``, with timestamps parsed."""
    return with_parsed_timestamps(filter_monitored_rows(status, rules), rules).filter(
        F.col("report_date").isNotNull()
    )


def timed(df: DataFrame) -> DataFrame:
    """Keep rows whose ``validation_time`` was parsed successfully."""
    df = df.withColumn("validation_time", evaluate_once("validation_time"))
    return df.filter(F.col("validation_time").isNotNull())


def build_cohort(status: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per ``report_date`` and serial."""
    return report_rows(status, rules).select(*UNIT_KEY).distinct()


def with_serial_count(units: DataFrame, rules: Rules) -> DataFrame:
    """Add ``family``, ``unit_label`` and the per-date ``serial_count`` of units sharing them."""
    label_key = ["report_date", "family", "unit_label"]
    labeled_units = units.select(
        "report_date", rules.family(), rules.unit_label(), SERIAL
    )
    serial_counts = labeled_units.groupBy(label_key).agg(
        F.count("*").alias("serial_count")
    )
    return join_skewed(labeled_units, serial_counts, label_key)


def _has_parsed_timestamps(status: DataFrame) -> bool:
    return {"end_of_line_time", "validation_time", "report_date"} <= set(status.columns)
