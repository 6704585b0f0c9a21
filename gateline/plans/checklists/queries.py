"""Entry points that run the checklist detail jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gateline.concurrency import run_concurrently
from gateline.plans.checklists import results
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def checklist_detail_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each item's summary status with its details, quarantining rows with a null key."""
    tables, output = Tables(spark, data_dir), output or new_scratch_path(
        spark, "reconciliation"
    )
    summary = tables.checklist
    details = tables.read("checklist_details")
    run_concurrently(
        spark,
        lambda: results.quarantine_null_key_rows(summary, f"{output}/keyless_summary"),
        lambda: results.quarantine_null_key_rows(details, f"{output}/keyless_details"),
    )
    return results.reconcile(summary, details)


def check_first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pass yield for monitored checks, showing rework that the final status hides."""
    tables = Tables(spark, data_dir)
    details = tables.read("checklist_details")
    return results.first_pass_yield(
        tables.checklist, details, tables.status, tables.rules
    )
