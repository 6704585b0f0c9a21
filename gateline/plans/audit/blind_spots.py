"""Audits for cases where reporting conventions overstate or understate a unit's compliance."""

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateline import defaults
from gateline.functions.columns import is_true
from gateline.functions.text import is_blank
from gateline.functions.times import combine_date_and_time
from gateline.operators import gate
from gateline.operators.cells import ITEM_KEY
from gateline.operators.cohort import (
    UNIT_KEY,
    build_cohort,
    report_rows,
    with_serial_count,
)
from gateline.operators.lookup import LookupTable
from gateline.operators.matrix import (
    compute_item_totals_from_columns,
    expand_to_dense_grid,
    collect_cells_by_unit,
)
from gateline.rules import Rules
from gateline.sources.schemas import COMPONENT, COMPONENT_SERIAL, ORDER, SERIAL, STATION
from gateline.workspace import materialize


def absent_station_cells(status: DataFrame, rules: Rules) -> DataFrame:
    """Find station cells shown as done only because the unit has no row for that station."""
    matrix_key = ("report_date", "family")
    # Only the presence of a row matters, so the gate audit is skipped.
    present_cells = (
        report_rows(status, rules)
        .filter(F.col(ORDER).isNotNull())
        .select(
            "report_date",
            rules.family(),
            rules.unit_label(),
            F.lit(False),
            ORDER,
            STATION,
        )
        .toDF(*matrix_key, "unit_label", *ITEM_KEY)
        .withColumn("done_count", F.lit(1))
    )
    cells_by_unit = materialize(collect_cells_by_unit(present_cells, matrix_key))
    incomplete_items = compute_item_totals_from_columns(
        cells_by_unit, matrix_key
    ).filter(F.col("cell_count") < F.col("unit_count"))
    grid = expand_to_dense_grid(cells_by_unit, incomplete_items, matrix_key)
    return grid.filter(F.col("done_count").isNull()).select(
        *matrix_key,
        "item_order",
        "item_label",
        "unit_label",
        F.col("cell_count").alias("present_units"),
        "unit_count",
    )


def missing_component_serials(
    status: DataFrame, components: DataFrame, rules: Rules
) -> DataFrame:
    """Find components of finished units whose serial is null or blank in every row.

    ``hidden_by_null`` flags those that pass in the report because it treats a null as recorded.
    """
    missing_serials = (
        components.dropna(subset=[SERIAL, COMPONENT])
        .groupBy(SERIAL, COMPONENT)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(COMPONENT_SERIAL).isNull()).alias("null_count"),
            F.count_if(is_blank(COMPONENT_SERIAL)).alias("blank_count"),
        )
        .filter(F.col("null_count") + F.col("blank_count") == F.col("row_count"))
    )
    return missing_serials.join(build_cohort(status, rules), SERIAL).select(
        *UNIT_KEY,
        COMPONENT,
        "null_count",
        "blank_count",
        (F.col("null_count") > 0).alias("hidden_by_null"),
    )


def find_label_collisions(status: DataFrame, rules: Rules) -> DataFrame:
    """Find units that share a sheet column with another serial, so their counts are summed."""
    return with_serial_count(build_cohort(status, rules), rules).filter(
        F.col("serial_count") > 1
    )


def units_on_several_days(status: DataFrame, rules: Rules) -> DataFrame:
    """Find serials with multiple report dates and count late rows by daily and overall gate time."""
    report_df = report_rows(status, rules)
    daily_gate_times = report_df.groupBy(*UNIT_KEY).agg(gate.latest_gate_time(rules))
    # A serial has at most one row per calendar day here, so window partitions stay small.
    serial_window = Window.partitionBy(SERIAL)
    multi_day_units = daily_gate_times.withColumns(
        {
            "day_count": F.count("*").over(serial_window),
            "last_gate_time": F.max("gate_time").over(serial_window),
        }
    ).filter(F.col("day_count") > 1)
    is_upstream = is_true(gate.is_upstream(rules))
    return (
        LookupTable.for_feed(status, multi_day_units)
        .join(report_df, UNIT_KEY)
        .groupBy(SERIAL, "day_count")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count_if(is_upstream & gate.is_signed_after()).alias("late_by_day"),
            F.count_if(is_upstream & gate.is_signed_after("last_gate_time")).alias(
                "late_overall"
            ),
        )
    )


def units_missed_by_schedule(
    status: DataFrame, rules: Rules, run_time: time = defaults.RUN_TIME
) -> DataFrame:
    """Find units that left the line after that day's run and so appear in no scheduled report."""
    return (
        gate.get_audited_rows(status, rules)
        .groupBy(*UNIT_KEY)
        .agg(
            rules.family(),
            F.min("end_of_line_time").alias("end_of_line_time"),
            F.count("*").alias("row_count"),
            F.count_if("is_late").alias("late_count"),
            F.count_if(gate.is_unsigned()).alias("unsigned_count"),
        )
        .filter(
            F.col("end_of_line_time") > combine_date_and_time("report_date", run_time)
        )
    )
