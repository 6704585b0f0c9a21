"""Backfill of date-partitioned report tables, in which individual days can be recomputed."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gateline.concurrency import run_concurrently
from gateline.operators import cells, gate
from gateline.operators.cohort import (
    UNIT_KEY,
    build_cohort,
    is_report_date_between,
    filter_by_date_range,
    report_rows,
)
from gateline.operators.joins import union_all
from gateline.operators.lookup import LookupTable
from gateline.operators.matrix import compute_matrix_totals
from gateline.plans.report.matrices import compliance_gaps, in_build_order
from gateline.plans.report.sheets import (
    LATE_SIGNOFF_SCHEMA,
    SHEET_KEY,
    summarize_late_signoffs,
    with_late_sheet_name,
    with_sheet_name,
)
from gateline.rules import Rules
from gateline.sinks.partitions import overwrite_day_partitions
from gateline.sources.tables import UnitFeeds, read_or_empty
from gateline.workspace import materialize

_CELL_SCHEMA = """
    report_date date, sheet string, pinned boolean, item_order int, item_label string,
    unit_label string, done_count bigint"""


def backfill(
    feeds: UnitFeeds,
    rules: Rules,
    output: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Recompute all seven sheets for a date range in one batch and summarize the stored output.

    Sheets are partitioned by ``report_date`` under ``<output>/matrices`` or ``<output>/audit``.
    Matrices are stored sparsely, with only the cells that have a record. To resume an interrupted
    backfill, run it again.
    """
    spark = feeds.status.sparkSession
    status = filter_by_date_range(feeds.status, rules, first, last)
    rows = report_rows(status, rules)
    # Compute the cohort and gate times in a single scan, since every sheet needs them.
    units = materialize(rows.groupBy(*UNIT_KEY).agg(gate.latest_gate_time(rules)))
    gate_lookup = LookupTable.of_stored(status, units)
    should_overwrite = _make_overwrite_predicate(units, first, last)

    def write_matrices() -> None:
        station_marks = cells.build_station_marks(
            gate.with_late_flag(rows, gate_lookup, rules)
        )
        undated_cells = cells.build_undated_label_cells(
            cells.build_undated_marks(feeds, rules), units, rules
        )
        matrices = cells.build_label_cells(station_marks, rules).unionByName(
            undated_cells
        )
        overwrite_day_partitions(
            with_sheet_name(matrices),
            f"{output}/matrices",
            should_overwrite,
            within=["sheet"],
        )

    def write_audit() -> None:
        late = in_build_order(
            gate.flag_auditable_rows(rows, gate_lookup, rules).filter("is_late")
        )
        overwrite_day_partitions(
            with_late_sheet_name(late),
            f"{output}/audit",
            should_overwrite,
            within=["sheet"],
        )

    run_concurrently(spark, write_matrices, write_audit)
    return summarize_backfill(spark, output, first, last)


def read_backfilled_cells(spark: SparkSession, output: str) -> DataFrame:
    """Read the cells of all backfilled matrices, with their ``sheet`` and ``report_date``."""
    return read_or_empty(spark, f"{output}/matrices", _CELL_SCHEMA)


def read_backfilled_late_signoffs(spark: SparkSession, output: str) -> DataFrame:
    """Read the late sign-offs of all backfilled days."""
    return read_or_empty(
        spark, f"{output}/audit", f"report_date date, {LATE_SIGNOFF_SCHEMA}"
    )


def summarize_backfill(
    spark: SparkSession,
    output: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return one row per non-empty sheet and stored day in a range. Other partitions are pruned."""
    matrices = read_backfilled_cells(spark, output).filter(
        is_report_date_between(first, last)
    )
    late = read_backfilled_late_signoffs(spark, output).filter(
        is_report_date_between(first, last)
    )
    return union_all(
        [
            compute_matrix_totals(matrices, SHEET_KEY),
            summarize_late_signoffs(late, *SHEET_KEY),
        ]
    )


def store_gaps(
    feeds: UnitFeeds,
    rules: Rules,
    output: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Recompute a date range of the exception table ``<output>/gaps`` and return the table."""
    status = filter_by_date_range(feeds.status, rules, first, last)
    gaps = compliance_gaps(feeds.with_status(status), rules)
    overwrite_day_partitions(
        gaps,
        f"{output}/gaps",
        _make_overwrite_predicate(build_cohort(status, rules), first, last),
    )
    return read_or_empty(status.sparkSession, f"{output}/gaps", gaps.schema)


def _make_overwrite_predicate(
    units: DataFrame, first: date | None, last: date | None
) -> Callable[[date], bool]:
    """Return a predicate that selects the date partitions to overwrite.

    A bounded range matches all of its days. An open-ended range matches only the days present in
    ``units``; otherwise a feed with only recent units, or an isolated row from an older day, would
    delete stored history. The dates in ``units`` are collected lazily, only if partitions exist.
    """
    if first is not None and last is not None:
        return lambda day: first <= day <= last

    @cache
    def collect_report_dates() -> set[date]:
        report_dates = units.select("report_date").distinct()
        return {day for (day,) in report_dates.collect()}

    return lambda day: day in collect_report_dates()
