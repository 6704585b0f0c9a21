"""Drift in a day's completion percentages after its report is published."""

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline import defaults
from gateline.plans.report.matrices import station_compliance
from gateline.plans.snapshots.restatement import covered_days, select_status_by_day
from gateline.plans.snapshots.runs import plan_runs
from gateline.plans.snapshots.timeline import (
    filter_complete_snapshots,
    snapshot_sort_key,
)
from gateline.rules import Rules

_ROW_KEY = ("report_date", "item_order", "item_label")


def report_drift(
    snapshots: DataFrame,
    log: DataFrame,
    rules: Rules,
    run_time: time = defaults.RUN_TIME,
    window_days: int = 1,
) -> DataFrame:
    """Compare each run day's ``reported`` and final (``settled``) tractor station compliance.

    Reported values are as of the run time. Exports retain a unit for ``window_days`` after it
    leaves the line, so settled values come from the latest complete snapshot taken by then that
    contains units for the day; later snapshots only contain occasional reworked units. Stations
    present on only one side have nulls for the other. Large drift indicates that the run is
    scheduled too early.
    """
    planned_by_day = plan_runs(log, run_time)
    latest_snapshots = (
        covered_days(snapshots, filter_complete_snapshots(log), rules)
        .filter(
            F.col("taken_at").cast("date") <= F.date_add("report_date", window_days)
        )
        .groupBy("report_date")
        .agg(F.max_by("snapshot_id", snapshot_sort_key()))
    )
    # Safe to collect: one row per calendar day.
    settled_by_day = {
        day: snapshot_id
        for day, snapshot_id in latest_snapshots.collect()
        if day in planned_by_day
    }
    tractors = snapshots.filter(rules.is_tractor())
    reported, settled = (
        station_compliance(
            select_status_by_day(tractors, rules, snapshot_by_day), rules
        ).select(
            *_ROW_KEY,
            F.col("unit_count").alias(f"{prefix}_units"),
            F.col("completion_pct").alias(f"{prefix}_pct"),
        )
        for prefix, snapshot_by_day in (
            ("reported", planned_by_day),
            ("settled", settled_by_day),
        )
    )
    drift = F.col("settled_pct") - F.col("reported_pct")
    return reported.join(settled, list(_ROW_KEY), "full").withColumn("drift_pct", drift)
