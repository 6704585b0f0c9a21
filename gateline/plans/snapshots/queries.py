"""Entry points that run the snapshot jobs on a directory of tables.

Incremental jobs resume from their previous state when rerun with the same ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from gateline.plans.snapshots import changes, current, drift, history, restatement, runs
from gateline.rules import Rules
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-offs added, removed, signed, withdrawn or altered between consecutive snapshots."""
    return changes.snapshot_changes(*_read_inputs(spark, data_dir))


def late_verdict_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-offs flagged as late in one snapshot but no longer late in the next."""
    return changes.late_verdict_retractions(*_read_inputs(spark, data_dir))


def gap_closure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each station gap stayed open across snapshots."""
    return changes.gap_closure_times(*_read_inputs(spark, data_dir))


def signoff_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each sign-off with its validity interval."""
    versions = history.signoff_history(*_read_inputs(spark, data_dir))
    return history.write_history(versions, output or new_scratch_path(spark, "history"))


def status_snapshot_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new snapshots into the current-state sign-off table, keyed by unit and station."""
    output = output or new_scratch_path(spark, "current")
    return current.upsert_snapshots(*_read_inputs(spark, data_dir), output)


def late_audit_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored late sign-off audit for days restated by newer snapshots."""
    output = output or new_scratch_path(spark, "audit")
    return restatement.restate_late_audit(*_read_inputs(spark, data_dir), output)


def scheduled_runs_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each day's station report on the snapshot available at its run time, with retries."""
    return runs.DailyReportRunner(
        *_read_inputs(spark, data_dir), output or new_scratch_path(spark, "runs")
    ).catch_up()


def report_drift_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tractor station's percentage in the daily report with its final value."""
    return drift.report_drift(*_read_inputs(spark, data_dir))


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Rules]:
    tables = Tables(spark, data_dir)
    return tables.read("status_snapshots"), tables.read("snapshot_log"), tables.rules
