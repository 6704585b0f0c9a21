"""Names and layout of the report's sheets: six matrices and the list of late sign-offs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.operators import matrix
from gateline.operators.cells import (
    CHECKLIST_KIND,
    COMPONENT_KIND,
    ITEM_KEY,
    STATION_KIND,
)
from gateline.rules import CAB, TRACTOR, Rules
from gateline.sources.schemas import CHECK, COMPONENT, ORDER, SERIAL, STATION

PERCENTAGE_SHEET = "Tractor"
LATE_SHEET = "Late_SignOffs"
# Matrix sheet names mapped to (family, item kind), in display order.
MATRIX_SHEETS = {
    PERCENTAGE_SHEET: (TRACTOR, STATION_KIND),
    "Cab": (CAB, STATION_KIND),
    "Tractor_Req_Comps": (TRACTOR, COMPONENT_KIND),
    "Cab_Req_Comps": (CAB, COMPONENT_KIND),
    "Cab_Checklist": (CAB, CHECKLIST_KIND),
    "Tractor_Checklist": (TRACTOR, CHECKLIST_KIND),
}
# Each source feed's column names for the item order and item label.
ITEM_HEADINGS = {
    STATION_KIND: (ORDER, STATION),
    COMPONENT_KIND: ("display_order", COMPONENT),
    CHECKLIST_KIND: ("item_order", CHECK),
}
SHEET_KEY = ("report_date", "sheet")

LATE_SIGNOFF_SCHEMA = """
    sheet string, sequence_rank bigint, unit_serial_number string, unit_sequence bigint,
    unit_set_date string, unit_end_of_line_date string, unit_complete_date string,
    zone_description string, work_station_description string, employee_clock_number string,
    employee_name string, validation_time timestamp_ntz, gate_time timestamp_ntz"""


def sheet_position() -> Column:
    """Return the sheet's 1-based position in the fixed order of the seven sheets."""
    return F.array_position(F.lit([*MATRIX_SHEETS, LATE_SHEET]), F.col("sheet")).cast(
        "int"
    )


def with_sheet_name(cells: DataFrame) -> DataFrame:
    """Replace the ``family`` and ``item_kind`` columns with the corresponding ``sheet`` name."""
    family, kind = F.col("family"), F.col("item_kind")
    sheet_cases = (
        F.when((family == f) & (kind == k), name)
        for name, (f, k) in MATRIX_SHEETS.items()
    )
    return cells.withColumn("sheet", F.coalesce(*sheet_cases)).drop(
        "family", "item_kind"
    )


def with_late_sheet_name(late: DataFrame) -> DataFrame:
    return late.withColumn("sheet", F.lit(LATE_SHEET))


def summarize_late_signoffs(late: DataFrame, *group_cols: str) -> DataFrame:
    """Count the late sign-off rows and distinct serials, grouped by ``group_cols``."""
    return late.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), F.count_distinct(SERIAL).alias("unit_count")
    )


def build_sheet_columns(cells: DataFrame) -> DataFrame:
    """Collect the cells into one row per sheet and unit, as the input for sheet layout."""
    return matrix.collect_cells_by_unit(with_sheet_name(cells), SHEET_KEY)


def build_dense_sheets(sheet_columns: DataFrame, rules: Rules) -> DataFrame:
    """Expand ``build_sheet_columns`` output to one row per item and unit, with its ``cell_value``.

    ``row_position`` sorts pinned components last, regardless of their item order. ``has_record``
    distinguishes recorded cells from default-filled ones. ``completion_pct`` is populated only for
    tractor stations.
    """
    row_position = F.row_number().over(
        Window.partitionBy(*SHEET_KEY).orderBy(*ITEM_KEY)
    )
    completion_pct = F.when(
        F.col("sheet") == PERCENTAGE_SHEET, matrix.completion_pct(rules.absent_value)
    )
    items = matrix.compute_item_totals_from_columns(sheet_columns, SHEET_KEY).select(
        *SHEET_KEY,
        row_position.cast("long").alias("row_position"),
        *ITEM_KEY,
        completion_pct.alias("completion_pct")
    )
    cell_exprs = {
        "cell_value": F.coalesce("done_count", F.lit(rules.absent_value)),
        "has_record": F.col("done_count").isNotNull(),
    }
    return (
        matrix.expand_to_dense_grid(sheet_columns, items, SHEET_KEY)
        .withColumns(cell_exprs)
        .drop("pinned", "done_count")
    )
