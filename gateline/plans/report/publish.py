"""Publish one day's sheets as a named run.

A run is the directory ``<output>/<run name>``. It contains one Parquet dataset ``sheet=<name>`` per
non-empty sheet, under ``matrices`` or, for late sign-offs, under ``audit``. A run with text output
also contains each sheet as delimited text in ``sheets/<name>.txt``. Runs are published atomically
and are immutable.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import defaults, filesystem
from gateline.concurrency import run_concurrently
from gateline.operators.cohort import filter_by_report_date
from gateline.plans.report import readable, sheets
from gateline.plans.report.matrices import (
    late_signoffs,
    build_single_day_cells,
    materialize_report_rows,
)
from gateline.rules import Rules
from gateline.sinks.drafts import drafting, new_staging_path, reveal
from gateline.sources.tables import UnitFeeds, read_or_empty
from gateline.workspace import materialize

logger = logging.getLogger(__name__)

_MATRIX_SCHEMA = """
    sheet string, row_position bigint, item_order int, item_label string, completion_pct int,
    unit_label string, cell_value bigint, has_record boolean"""


def run_name(run_at: datetime, prefix: str = defaults.REPORT_PREFIX) -> str:
    return f"{prefix}{run_at:%Y-%m-%d_%H_%M}"


@dataclass(frozen=True)
class ReportRun:
    """A handle to the stored run for ``run_at``. An unpublished run reads as empty."""

    spark: SparkSession
    output: str
    run_at: datetime

    @property
    def name(self) -> str:
        return run_name(self.run_at)

    @property
    def day(self) -> date:
        return self.run_at.date()

    @property
    def path(self) -> str:
        return f"{self.output}/{self.name}"

    @property
    def is_published(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def publish(self, staging_path: str) -> None:
        """Atomically publish this day's sheets from the output of ``write_staged_sheets``."""
        with drafting(self.spark, self.output, self.name) as staged_run:
            for dataset in ("matrices", "audit"):
                reveal(
                    self.spark,
                    f"{staging_path}/{dataset}/report_date={self.day}",
                    f"{staged_run}/{dataset}",
                )
                text_dir = f"{staging_path}/{dataset}_text/report_date={self.day}"
                for partition_dir in filesystem.children(self.spark, text_dir):
                    file_name = (
                        partition_dir.removeprefix("sheet=") + readable.FILE_EXTENSION
                    )
                    reveal(
                        self.spark,
                        f"{text_dir}/{partition_dir}",
                        f"{staged_run}/sheets/{file_name}",
                    )

    def sheet_paths(self) -> dict[str, str]:
        """Return the absolute path of each published text sheet, keyed by sheet name."""
        sheets_dir = filesystem.get_absolute_path(self.spark, f"{self.path}/sheets")
        names = filesystem.children(self.spark, sheets_dir)
        return {
            name.removesuffix(readable.FILE_EXTENSION): f"{sheets_dir}/{name}"
            for name in names
        }

    def sheet_fields(self) -> DataFrame:
        """Read the text sheets as one row per field, with the header as row 0."""
        return readable.read_sheet_fields(self.spark, list(self.sheet_paths().values()))

    def matrices(self) -> DataFrame:
        """Read the dense matrices, with one row per sheet, item and unit."""
        return read_or_empty(self.spark, f"{self.path}/matrices", _MATRIX_SCHEMA)

    def late_signoffs(self) -> DataFrame:
        """Read the audit sheet. Sort by ``sequence_rank`` to get build order."""
        return read_or_empty(
            self.spark, f"{self.path}/audit", sheets.LATE_SIGNOFF_SCHEMA
        )

    def summary(self) -> DataFrame:
        """Return one row per stored sheet with its dimensions, gap count and sum of cell values."""
        # Stored matrices are dense and their rows are numbered, so no distinct counts are needed.
        matrix_summary = (
            self.matrices()
            .groupBy("sheet")
            .agg(
                F.max("row_position").alias("row_count"),
                F.count_if(F.col("row_position") == 1).alias("unit_count"),
                F.count_if(F.col("has_record") & (F.col("cell_value") == 0)).alias(
                    "gap_count"
                ),
                F.sum("cell_value").alias("cell_sum"),
            )
        )
        late_summary = sheets.summarize_late_signoffs(self.late_signoffs(), "sheet")
        return matrix_summary.unionByName(
            late_summary, allowMissingColumns=True
        ).select(
            F.lit(self.name).alias("run_name"),
            "sheet",
            sheets.sheet_position().alias("sheet_position"),
            "row_count",
            "unit_count",
            "gap_count",
            "cell_sum",
        )


def write_staged_sheets(
    cells: DataFrame,
    status: DataFrame,
    rules: Rules,
    staging_path: str,
    as_text: bool = False,
) -> None:
    """Stage dense matrices from ``cells`` and late sign-offs from ``status``, partitioned by day.

    If ``as_text`` is set, also write them as delimited text. Empty sheets produce no directory.
    """
    spark = cells.sparkSession

    def write_dataset(
        dataset: str, df: DataFrame, write_text: Callable[[str], None]
    ) -> None:
        writers = [
            partial(
                df.write.partitionBy(*sheets.SHEET_KEY).parquet,
                f"{staging_path}/{dataset}",
            )
        ]
        if as_text:
            writers.append(partial(write_text, f"{staging_path}/{dataset}_text"))
        run_concurrently(spark, *writers)

    def write_matrices() -> None:
        sheet_columns = materialize(sheets.build_sheet_columns(cells))
        dense_sheets = sheets.build_dense_sheets(sheet_columns, rules)
        write_dataset(
            "matrices",
            dense_sheets,
            partial(readable.write_matrices, sheet_columns, rules),
        )

    def write_audit() -> None:
        late = late_signoffs(status, rules)
        sorted_rows = sheets.with_late_sheet_name(late).sortWithinPartitions(
            *sheets.SHEET_KEY, "sequence_rank"
        )
        write_dataset("audit", sorted_rows, partial(readable.write_late_signoffs, late))

    run_concurrently(spark, write_matrices, write_audit)


def publish_report(
    feeds: UnitFeeds, rules: Rules, output: str, run_at: datetime, as_text: bool = False
) -> ReportRun:
    """Publish the report for the date of ``run_at``, unless it is empty or already published.

    If ``as_text`` is set, the run also includes its sheets as delimited text. To restate a day,
    rerun with a later ``run_at``.
    """
    run = ReportRun(feeds.status.sparkSession, output, run_at)
    if run.is_published:
        logger.info("%s is already published.", run.name)
        return run
    status = materialize_report_rows(
        filter_by_report_date(feeds.status, rules, run.day), rules
    )
    staging_path = new_staging_path(output)
    write_staged_sheets(
        build_single_day_cells(feeds.with_status(status), rules),
        status,
        rules,
        staging_path,
        as_text,
    )
    run.publish(staging_path)
    if not run.is_published:
        logger.info("%s has no sheets, so nothing was published.", run.day)
    return run
