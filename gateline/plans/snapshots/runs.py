"""Daily station reports, each built from the snapshot available at its run time.

This job does not schedule itself. Trigger it from any scheduler, and it executes the runs missing
from its run log. Reports are written to ``<output>/reports`` and the log to ``<output>/run_log``.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateline import defaults, filesystem
from gateline.concurrency import run_concurrently
from gateline.functions.times import combine_date_and_time
from gateline.operators.cells import is_gap
from gateline.operators.gate import get_audited_rows
from gateline.operators.joins import union_all
from gateline.plans.report.matrices import materialize_report_rows, station_cells
from gateline.plans.report.publish import ReportRun, write_staged_sheets
from gateline.plans.snapshots.restatement import select_status_by_day
from gateline.plans.snapshots.timeline import snapshot_sort_key
from gateline.retry import RetryPolicy
from gateline.rules import Rules
from gateline.sinks.drafts import new_staging_path, reveal
from gateline.sources.literals import literal_table
from gateline.sources.schemas import SERIAL
from gateline.sources.tables import read_or_empty

logger = logging.getLogger(__name__)

_LOG_SCHEMA = """
    run_date date, snapshot_id bigint, published boolean, run_name string,
    unit_count bigint, late_count bigint, cell_count bigint, gap_count bigint"""


def plan_runs(
    log: DataFrame, run_time: time = defaults.RUN_TIME
) -> dict[date, int | None]:
    """Map each export day, in date order, to the latest snapshot that arrived by its run time."""
    arrivals = log.withColumn("day", F.col("arrived_at").cast("date")).dropna(
        subset="day"
    )
    is_after_cutoff = F.col("arrived_at") > combine_date_and_time("day", run_time)
    available_snapshots = arrivals.select(
        F.date_add("day", is_after_cutoff.cast("int")).alias("day"),
        snapshot_sort_key().alias("snapshot"),
    )
    run_days = log.select(
        F.col("taken_at").cast("date").alias("day"), F.lit(True).alias("runs")
    )
    # The log has only a few rows per day, so a single-partition window is acceptable.
    latest_snapshot_id = F.max("snapshot").over(Window.orderBy("day"))["snapshot_id"]
    runs = (
        union_all([available_snapshots, run_days])
        .withColumn("snapshot_id", latest_snapshot_id)
        .filter("runs")
    )
    return dict(sorted(runs.select("day", "snapshot_id").distinct().collect()))


@dataclass(frozen=True)
class DailyReportRunner:
    """Runs the daily reports for one output directory. Reruns never publish a day twice."""

    snapshots: DataFrame
    log: DataFrame
    rules: Rules
    output: str
    run_time: time = defaults.RUN_TIME
    retry: RetryPolicy = RetryPolicy()

    def catch_up(self, now: datetime = datetime.max) -> DataFrame:
        """Execute the unlogged runs due by ``now`` in date order and return the run log.

        A backlog is staged in one pass over the snapshots, which counts as the first attempt for
        all its days. Retries process one day at a time, so a bad snapshot cannot block earlier days.
        """
        backlog = self._backlog(now)
        is_bulk = len(backlog) > 1
        bulk_staging_path = self._draft_together(backlog) if is_bulk else None
        attempts_used = int(is_bulk and bulk_staging_path is None)

        def run_report(day: date, attempt: int) -> None:
            is_staged = attempt == 1 and bulk_staging_path
            self.finish(
                day, bulk_staging_path if is_staged else self.draft({day: backlog[day]})
            )

        for day in backlog:
            self.retry.run(partial(run_report, day), f"the run of {day}", attempts_used)
        return read_or_empty(
            self.log.sparkSession, f"{self.output}/run_log", _LOG_SCHEMA
        )

    def run_of(self, day: date) -> ReportRun:
        run_at = datetime.combine(day, self.run_time)
        return ReportRun(self.log.sparkSession, f"{self.output}/reports", run_at)

    def draft(self, snapshot_by_day: Mapping[date, int | None]) -> str:
        """Write the days' sheets and log entries to a hidden staging directory and return its path."""
        staging_path = new_staging_path(self.output)
        rules = self.rules
        status = materialize_report_rows(
            select_status_by_day(self.snapshots, rules, snapshot_by_day), rules
        )
        cells = station_cells(status, rules)
        log_writer = self._log_entries(
            snapshot_by_day, status, cells
        ).write.partitionBy("run_date")
        run_concurrently(
            status.sparkSession,
            lambda: write_staged_sheets(cells, status, rules, staging_path),
            lambda: log_writer.parquet(f"{staging_path}/run_log"),
        )
        return staging_path

    def finish(self, day: date, staging_path: str) -> None:
        """Publish a staged report, then its log entry. An already published report is kept."""
        self.run_of(day).publish(staging_path)
        log_partition = f"run_log/run_date={day}"
        reveal(
            self.log.sparkSession,
            f"{staging_path}/{log_partition}",
            f"{self.output}/{log_partition}",
        )

    def _draft_together(self, backlog: Mapping[date, int | None]) -> str | None:
        """Stage all days at once and return the path, or None on failure if retries remain."""
        try:
            return self.draft(backlog)
        except Exception:
            if self.retry.attempts == 1:
                raise
            logger.warning(
                "Attempt 1 at %d runs together failed.", len(backlog), exc_info=True
            )
            return None

    def _backlog(self, now: datetime) -> dict[date, int | None]:
        logged_partitions = set(
            filesystem.children(self.log.sparkSession, f"{self.output}/run_log")
        )
        return {
            day: snapshot_id
            for day, snapshot_id in plan_runs(self.log, self.run_time).items()
            if f"run_date={day}" not in logged_partitions
            and self.run_of(day).run_at <= now
        }

    def _log_entries(
        self,
        snapshot_by_day: Mapping[date, int | None],
        status: DataFrame,
        cells: DataFrame,
    ) -> DataFrame:
        planned_runs = literal_table(
            status.sparkSession,
            [
                (day, snapshot_id, self.run_of(day).name)
                for day, snapshot_id in snapshot_by_day.items()
            ],
            "report_date date, snapshot_id bigint, run_name string",
        )
        audit_counts = (
            get_audited_rows(status, self.rules)
            .groupBy("report_date")
            .agg(
                F.count_distinct(SERIAL).alias("unit_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )
        cell_counts = cells.groupBy("report_date").agg(
            F.count("*").alias("cell_count"), F.count_if(is_gap()).alias("gap_count")
        )
        is_published = F.col("cell_count") > 0
        return (
            planned_runs.join(audit_counts, "report_date", "left")
            .join(cell_counts, "report_date", "left")
            .fillna(0, ["unit_count", "late_count", "cell_count", "gap_count"])
            .withColumns(
                {
                    "published": is_published,
                    "run_name": F.when(is_published, F.col("run_name")),
                }
            )
            .withColumnRenamed("report_date", "run_date")
        )
