"""Report sheets in wide format, with one column per unit."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.operators.cohort import filter_by_report_date
from gateline.operators.ordering import with_range_buckets
from gateline.plans.report.matrices import (
    build_single_day_cells,
    materialize_report_rows,
)
from gateline.plans.report.sheets import (
    PERCENTAGE_SHEET,
    SHEET_KEY,
    build_dense_sheets,
    build_sheet_columns,
)
from gateline.rules import Rules
from gateline.sinks.drafts import replacing
from gateline.sources.delimited import quoted
from gateline.sources.tables import UnitFeeds
from gateline.workspace import materialize

_ROW_COLUMNS = ("row_position", "item_order", "item_label", "completion_pct")
_UNITS_PER_CHUNK = 4096


def export_day(
    feeds: UnitFeeds, rules: Rules, output: str, report_date: date
) -> DataFrame:
    """Write one day's six matrices as delimited text and return their wide-format rows."""
    status = materialize_report_rows(
        filter_by_report_date(feeds.status, rules, report_date), rules
    )
    rows = materialize(
        build_wide_rows(build_single_day_cells(feeds.with_status(status), rules), rules)
    )
    write_wide_sheets(rows, output)
    return rows.drop("report_date", "quoted_labels")


def build_wide_rows(
    cells: DataFrame, rules: Rules, strip_width: int = _UNITS_PER_CHUNK
) -> DataFrame:
    """Format each sheet as pipe-delimited ``cell_text`` rows with a header of sorted unit labels.

    To support any number of units, adjacent columns are split into chunks that are concatenated
    in parallel, so a full row is only assembled from preformatted strings. The header has
    ``row_position`` 0, and ``quoted_labels`` holds its labels quoted for delimited output.
    """
    return columns_to_wide_rows(build_sheet_columns(cells), rules, strip_width)


def columns_to_wide_rows(
    columns: DataFrame, rules: Rules, strip_width: int = _UNITS_PER_CHUNK
) -> DataFrame:
    """Convert the output of ``build_sheet_columns`` to the ``build_wide_rows`` format."""
    columns = with_range_buckets(columns, [*SHEET_KEY, "unit_label"])
    position_in_bucket = F.row_number().over(
        Window.partitionBy(*SHEET_KEY, "block").orderBy("unit_label")
    )
    columns = columns.withColumn("strip", F.floor(position_in_bucket / strip_width))

    position_columns = (*SHEET_KEY, "block", "strip", "unit_label")
    header = columns.select(
        *position_columns,
        F.lit(0).alias("row_position"),
        F.col("unit_label").alias("cell_text"),
        quoted(F.col("unit_label")).alias("quoted_labels"),
    )
    body = build_dense_sheets(columns, rules).select(
        *position_columns,
        *_ROW_COLUMNS,
        F.col("cell_value").cast("string").alias("cell_text"),
    )
    return (
        body.unionByName(header, allowMissingColumns=True)
        .groupBy(*SHEET_KEY, *_ROW_COLUMNS, "block", "strip")
        .agg(*_ordered_concat_aggregates("unit_label"))
        .groupBy(*SHEET_KEY, *_ROW_COLUMNS)
        .agg(*_ordered_concat_aggregates("block, strip"))
    )


def write_wide_sheets(rows: DataFrame, output: str) -> None:
    """Overwrite ``<output>/wide_sheets`` with one partition per sheet, part files in row order."""
    line = format_delimited_row(F.lit("item_order"), F.lit("item_label"))
    with replacing(rows.sparkSession, f"{output}/wide_sheets") as staging_path:
        write_lines(rows.orderBy(*SHEET_KEY, "row_position"), line, staging_path)


def format_delimited_row(order_heading: Column, label_heading: Column) -> Column:
    """Format a wide row as a delimited line, with the percentage before the unit columns."""

    def format_field(heading: Column, value: Column) -> Column:
        return F.when(F.col("row_position") == 0, heading).otherwise(
            value.cast("string")
        )

    return F.concat_ws(
        "|",
        format_field(order_heading, F.col("item_order")),
        format_field(label_heading, quoted(F.col("item_label"))),
        F.when(
            F.col("sheet") == PERCENTAGE_SHEET,
            format_field(F.lit("%"), F.col("completion_pct")),
        ),
        F.coalesce("quoted_labels", "cell_text"),
    )


def write_lines(sorted_rows: DataFrame, line: Column, path: str) -> None:
    """Write rows as text partitioned by day and sheet. They must be sorted by those keys first."""
    sorted_rows.select(*SHEET_KEY, line.alias("line")).write.partitionBy(
        *SHEET_KEY
    ).text(path)


def format_sheet_rows(dense_sheets: DataFrame, sheet: str) -> DataFrame:
    """Format one of a day's dense sheets as sorted rows of all units, like ``build_wide_rows``."""
    sheet_cells = dense_sheets.filter(F.col("sheet") == sheet)
    body = sheet_cells.select(
        *_ROW_COLUMNS,
        "unit_label",
        F.col("cell_value").cast("string").alias("cell_text"),
    )
    header = sheet_cells.filter(F.col("row_position") == 1).select(
        F.lit(0).alias("row_position"),
        "unit_label",
        F.col("unit_label").alias("cell_text"),
    )
    cell_text, _ = _ordered_concat_aggregates("unit_label")
    rows = (
        body.unionByName(header, allowMissingColumns=True)
        .groupBy(*_ROW_COLUMNS)
        .agg(cell_text)
    )
    return rows.orderBy("row_position")


def _ordered_concat_aggregates(order_by: str) -> list[Column]:
    return [
        F.expr(f"listagg({name}, '|') WITHIN GROUP (ORDER BY {order_by})").alias(name)
        for name in ("cell_text", "quoted_labels")
    ]
