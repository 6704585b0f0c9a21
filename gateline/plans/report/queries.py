"""Entry points that run the report jobs on a directory of input tables.

Jobs that write data take an ``output`` directory, which defaults to a new shared scratch path.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gateline import defaults
from gateline.plans.report import backfill, matrices, publish, wide
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def daily_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units reported on each day, with their family, label and gate state."""
    tables = Tables(spark, data_dir)
    return matrices.daily_cohort(tables.status, tables.rules)


def voided_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's status rows, with the signer and time of late sign-offs set to null."""
    tables = Tables(spark, data_dir)
    return matrices.voided_status_rows(tables.status, tables.rules)


def late_signoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upstream sign-offs made after the unit passed the gate, ranked by build order."""
    tables = Tables(spark, data_dir)
    return matrices.late_signoffs(tables.status, tables.rules)


def station_signoff_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid sign-offs per day, station and unit."""
    tables = Tables(spark, data_dir)
    return matrices.station_signoff_matrix(tables.status, tables.rules)


def station_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily completion percentage."""
    tables = Tables(spark, data_dir)
    return matrices.station_compliance(tables.status, tables.rules)


def component_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded component serials per day, required component and unit."""
    tables = Tables(spark, data_dir)
    return matrices.component_matrix(tables.status, tables.components, tables.rules)


def checklist_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed checklist items per day, monitored check and unit."""
    tables = Tables(spark, data_dir)
    return matrices.checklist_matrix(tables.status, tables.checklist, tables.rules)


def cab_checklist_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checklist rows of finished cabs, with their rank and pass status."""
    tables = Tables(spark, data_dir)
    return matrices.cab_checklist_detail(tables.status, tables.checklist, tables.rules)


def compliance_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the zero-valued cells of all six matrices to one exception table partitioned by day."""
    tables = Tables(spark, data_dir)
    return backfill.store_gaps(
        tables.feeds, tables.rules, output or new_scratch_path(spark, "gaps")
    )


def daily_report_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = defaults.REPORT_DAY,
) -> DataFrame:
    """Publish one day's seven sheets as a named run and summarize the stored output."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "reports")
    run_at = datetime.combine(day, defaults.RUN_TIME)
    return publish.publish_report(tables.feeds, tables.rules, output, run_at).summary()


def report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the seven sheets for every report date and summarize the stored output."""
    tables = Tables(spark, data_dir)
    return backfill.backfill(
        tables.feeds, tables.rules, output or new_scratch_path(spark, "backfill")
    )


def wide_sheet_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = defaults.REPORT_DAY,
) -> DataFrame:
    """Export one day's six matrices as delimited text with one column per unit."""
    tables = Tables(spark, data_dir)
    return wide.export_day(
        tables.feeds, tables.rules, output or new_scratch_path(spark, "export"), day
    )
