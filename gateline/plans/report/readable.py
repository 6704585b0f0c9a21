"""Write and read the seven sheets as pipe-delimited UTF-8 text for report recipients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.operators.ordering import with_running_total
from gateline.plans.report import wide
from gateline.plans.report.matrices import AUDIT_DETAIL_COLUMNS
from gateline.plans.report.sheets import (
    ITEM_HEADINGS,
    MATRIX_SHEETS,
    SHEET_KEY,
    with_late_sheet_name,
)
from gateline.rules import Rules
from gateline.sources.delimited import quoted, split_lines
from gateline.sources.literals import literal_table
from gateline.workspace import materialize

FILE_EXTENSION = ".txt"
_FIELDS_SCHEMA = (
    "sheet string, row_position bigint, column_position bigint, cell_text string"
)


def write_matrices(columns: DataFrame, rules: Rules, path: str) -> None:
    """Write ``build_sheet_columns`` output in wide format, with feed column names as item headers."""

    def get_item_header(index: int) -> Column:
        headers = (
            (sheet, ITEM_HEADINGS[kind][index])
            for sheet, (_, kind) in MATRIX_SHEETS.items()
        )
        return F.coalesce(
            *(F.when(F.col("sheet") == sheet, header) for sheet, header in headers)
        )

    rows = wide.columns_to_wide_rows(columns, rules).orderBy(*SHEET_KEY, "row_position")
    wide.write_lines(
        rows, wide.format_delimited_row(get_item_header(0), get_item_header(1)), path
    )


def write_late_signoffs(late: DataFrame, path: str) -> None:
    """Write each day's late sign-offs with a header, sorted by build order and then field text."""
    string_fields = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in AUDIT_DETAIL_COLUMNS
    )
    data_rows = late.select(
        "report_date", F.lit(True), "unit_sequence", F.array(*string_fields)
    )
    report_dates = late.select("report_date").distinct()
    header_rows = report_dates.select(
        "report_date", F.lit(False), F.lit(None), F.lit(list(AUDIT_DETAIL_COLUMNS))
    )
    rows = with_late_sheet_name(
        data_rows.union(header_rows).toDF(
            "report_date", "is_body", "sequence", "fields"
        )
    )
    sorted_rows = rows.orderBy(
        *SHEET_KEY, "is_body", F.asc_nulls_last("sequence"), "fields"
    )
    wide.write_lines(
        sorted_rows, F.array_join(F.transform("fields", quoted), "|"), path
    )


def read_sheet_fields(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every field of the sheets at ``paths``, unquoted, with its row and column position.

    Each line is one row. Rows are numbered from 0 across a sheet's part files in file name order.
    """
    if not paths:
        return literal_table(spark, [], _FIELDS_SCHEMA)
    sheet_name = F.regexp_extract(
        "_metadata.file_path", rf"([^/]+)\Q{FILE_EXTENSION}\E/[^/]+\z", 1
    )
    # A task reads each file split sequentially, so the generated IDs follow line order within it.
    lines = materialize(
        spark.read.text(list(paths)).select(
            sheet_name.alias("sheet"),
            F.struct("_metadata.file_name", "_metadata.file_block_start").alias(
                "stretch"
            ),
            F.monotonically_increasing_id().alias("number"),
            F.col("value").alias("line_text"),
        )
    )
    numbered_lines = with_running_total(
        lines, ["sheet"], F.col("number"), F.col("stretch"), F.lit(1)
    )
    fields = split_lines(numbered_lines).select(
        "sheet", "weight_before", F.posexplode("fields")
    )
    return fields.select(
        "sheet",
        F.col("weight_before").alias("row_position"),
        (F.col("pos") + 1).cast("long").alias("column_position"),
        F.col("col").alias("cell_text"),
    )
