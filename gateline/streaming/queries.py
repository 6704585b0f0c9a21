"""Entry points that run each streaming job on all available input in a data folder.

When rerun with the same ``output``, a job reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from gateline.sources.tables import Tables
from gateline.streaming.blank_components import BlankComponentAlerts
from gateline.streaming.late_alerts import LateSignoffAlerts
from gateline.streaming.overdue import OverdueGateAlerts
from gateline.streaming.progress import ChecklistProgress, HourlySignoffCounts
from gateline.streaming.refresh import ComplianceRefresh
from gateline.workspace import new_scratch_path


def stream_late_signoff_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one alert per unit with late sign-offs, deleting it when a later gate clears them."""
    tables = Tables(spark, data_dir)
    job = LateSignoffAlerts(
        spark, tables.rules, output or new_scratch_path(spark, "late-alerts")
    )
    return job.catch_up(tables.stream("unit_status"))


def stream_hourly_signoffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of distinct sign-offs per monitored station and hour."""
    tables = Tables(spark, data_dir)
    job = HourlySignoffCounts(
        spark, tables.rules, output or new_scratch_path(spark, "hourly")
    )
    return job.catch_up(tables.stream("unit_status"))


def stream_checklist_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of passed, open and unseen monitored checks per unit."""
    tables = Tables(spark, data_dir)
    job = ChecklistProgress(
        spark, tables.rules, output or new_scratch_path(spark, "progress")
    )
    return job.catch_up(tables.stream("unit_checklist_summary"))


def stream_blank_component_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag blank component serials as soon as their unit leaves the line."""
    tables = Tables(spark, data_dir)
    job = BlankComponentAlerts(
        spark, tables.rules, output or new_scratch_path(spark, "blank-alerts")
    )
    return job.catch_up(tables.stream("unit_status"), tables.stream("req_comps"))


def stream_gate_overdue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag units with no gate sign-off within two hours of leaving the line."""
    tables = Tables(spark, data_dir)
    job = OverdueGateAlerts(
        spark, tables.rules, output or new_scratch_path(spark, "overdue")
    )
    return job.catch_up(tables.stream("unit_status"))


def refresh_on_arrival(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute a day's station compliance whenever a newer snapshot for that day arrives."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "refresh")
    job = ComplianceRefresh(
        spark, tables.rules, output, lambda: tables.read("status_snapshots")
    )
    return job.catch_up(tables.stream("snapshot_log"))
