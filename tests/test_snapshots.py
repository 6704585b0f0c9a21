"""Tests for the incremental snapshot jobs with batched input, out-of-order arrival and crashes."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gateline import Tables
from gateline.plans.snapshots import ledger, runs, sql
from gateline.plans.snapshots.changes import gap_closure_times, late_verdict_retractions
from gateline.plans.snapshots.current import upsert_snapshots
from gateline.plans.snapshots.history import as_of, signoff_history
from gateline.plans.snapshots.restatement import restate_late_audit
from gateline.plans.snapshots.runs import DailyReportRunner
from gateline.retry import RetryPolicy
from gateline.sinks.drafts import new_staging_path
from tests.builders import at, signoff, table, list_visible_files
from tests.comparison import assert_results_equal, sorted_rows, run_sql
from tests.faults import SimulatedCrash, stopping_at


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    return tables.read("status_snapshots"), tables.read("snapshot_log"), tables.rules


@pytest.mark.parametrize(
    "job, specification",
    [
        (upsert_snapshots, sql.STATUS_SNAPSHOT_UPSERT),
        (restate_late_audit, sql.LATE_AUDIT_RESTATEMENT),
    ],
    ids=["upsert", "restatement"],
)
def test_incremental_job_recovers_from_crash_and_is_idempotent(
    awkward, awkward_dir, output, job, specification
):
    snapshots_df, log_df, rules = awkward
    job(snapshots_df, log_df.filter("snapshot_id IN (3, 7)"), rules, output)
    with stopping_at(ledger.SnapshotLedger, "record"):
        job(snapshots_df, log_df.filter("snapshot_id IN (2, 5, 6)"), rules, output)
    assert_results_equal(
        job(snapshots_df, log_df, rules, output), run_sql(awkward_dir, specification)
    )

    files = sorted(Path(output).rglob("*.parquet"))
    job(snapshots_df, log_df, rules, output)
    assert sorted(Path(output).rglob("*.parquet")) == files


def test_large_backlog_is_fully_applied_in_multiple_passes(
    awkward, awkward_dir, output
):
    with patch.object(ledger, "SNAPSHOTS_PER_PASS", 4):
        current_df = upsert_snapshots(*awkward, output)
    assert list_visible_files(f"{output}/current/_committed") == [
        "version=0",
        "version=1",
    ]
    assert_results_equal(current_df, run_sql(awkward_dir, sql.STATUS_SNAPSHOT_UPSERT))


def test_rows_with_null_keys_are_quarantined(spark, rules, output):
    rows = [signoff(None, "FRAME", snapshot_id=1), signoff("Z1", None, snapshot_id=1)]
    log_df = table(spark, "snapshot_log", [(1, at("12:00"), at("12:01"))])
    assert upsert_snapshots(
        table(spark, "status_snapshots", rows), log_df, rules, output
    ).isEmpty()
    assert spark.read.parquet(f"{output}/keyless").count() == 2


class TestASecondGateSignoff:
    """The axle signoff is late in the noon snapshot; a second gate signoff clears it by 15:00."""

    @pytest.fixture
    def inputs(self, spark, rules):
        noon_rows = [
            signoff("Z1", "GATE", "g", "10:00"),
            signoff("Z1", "AXLE", "a", "11:00"),
        ]
        snapshots = {1: noon_rows, 2: [*noon_rows, signoff("Z1", "GATE", "h", "13:00")]}
        rows = [
            {"snapshot_id": snapshot_id, **row}
            for snapshot_id in snapshots
            for row in snapshots[snapshot_id]
        ]
        log_rows = [(1, at("12:00"), at("12:01")), (2, at("15:00"), at("15:01"))]
        return (
            table(spark, "status_snapshots", rows),
            table(spark, "snapshot_log", log_rows),
            rules,
        )

    def test_late_verdict_is_retracted(self, inputs):
        retractions_df = late_verdict_retractions(*inputs)
        actual = sorted_rows(
            retractions_df, "snapshot_id", "old_gate_time", "new_gate_time"
        )
        assert actual == [(2, at("10:00"), at("13:00"))]

    def test_gap_is_closed(self, inputs):
        closures = sorted_rows(gap_closure_times(*inputs), "item_label", "open_seconds")
        assert closures == [("AXLE", 3 * 3600)]

    def test_restatement_clears_stored_audit_rows(self, inputs, output):
        snapshots_df, log_df, rules = inputs
        noon_log_df = log_df.filter(F.col("snapshot_id") == 1)
        assert restate_late_audit(snapshots_df, noon_log_df, rules, output).count() == 1
        assert restate_late_audit(snapshots_df, log_df, rules, output).isEmpty()

    def test_history_returns_signer_as_of_timestamp(self, inputs):
        gate_history_df = signoff_history(*inputs).filter(
            "work_station_description = 'GATE'"
        )
        signers = [
            sorted_rows(as_of(gate_history_df, at(t)), "employee_name")
            for t in ("11", "14:59", "15:00")
        ]
        assert signers == [[], [("g",)], [("h",)]]


class TestDailyRuns:
    @pytest.fixture
    def job(self, awkward, output) -> DailyReportRunner:
        return DailyReportRunner(*awkward, output, retry=RetryPolicy(max_wait=0))

    def test_failing_day_is_attempted_three_times_and_resumed_on_restart(
        self, job, awkward_dir
    ):
        failing_day = date(2024, 3, 4)
        attempts = []
        original_draft = DailyReportRunner.draft

        def failing_draft(self, sources):
            attempts.extend(sources)
            if failing_day in sources:
                raise SimulatedCrash
            return original_draft(self, sources)

        with patch.object(DailyReportRunner, "draft", failing_draft), pytest.raises(
            SimulatedCrash
        ):
            job.catch_up()
        assert attempts.count(failing_day) == 3
        assert list_visible_files(f"{job.output}/run_log") == ["run_date=2024-03-03"]

        run_log_df = job.catch_up()
        assert_results_equal(
            run_log_df, run_sql(awkward_dir, sql.SCHEDULED_RUNS_WITH_RESTART)
        )
        published_runs = sorted_rows(
            run_log_df.filter("published"), "run_name", "run_date", "late_count"
        )
        assert list_visible_files(f"{job.output}/reports") == [
            name for name, _, _ in published_runs
        ]
        for _, day, late_count in published_runs:
            assert job.run_of(day).late_signoffs().count() == late_count

    def test_failure_on_last_day_restages_earlier_days_once(self, spark, rules, output):
        days = [date(2024, 3, number) for number in range(1, 7)]
        log_rows = [(day.day, at("12:00", day), at("12:01", day)) for day in days]
        inputs = (
            table(spark, "status_snapshots"),
            table(spark, "snapshot_log", log_rows),
            rules,
        )
        attempts = Counter()

        def fake_draft(_, sources):
            attempts.update(list(sources))
            if days[-1] in sources:
                raise SimulatedCrash
            staging_path = new_staging_path(output)
            for day in sources:
                Path(staging_path, f"run_log/run_date={day}/entry").mkdir(parents=True)
            return staging_path

        with patch.object(DailyReportRunner, "draft", fake_draft), pytest.raises(
            SimulatedCrash
        ):
            DailyReportRunner(*inputs, output, retry=RetryPolicy(max_wait=0)).catch_up()
        assert [attempts[day] for day in days] == [2, 2, 2, 2, 2, 3]
        assert list_visible_files(f"{output}/run_log") == [
            f"run_date={day}" for day in days[:-1]
        ]

    def test_published_but_unlogged_report_is_not_republished(self, job):
        job.catch_up(now=datetime(2024, 3, 4, 15, 34))
        assert list_visible_files(f"{job.output}/reports") == []

        no_retry_job = DailyReportRunner(
            job.snapshots, job.log, job.rules, job.output, retry=RetryPolicy(attempts=1)
        )
        with stopping_at(runs, "reveal"):
            no_retry_job.catch_up(now=datetime(2024, 3, 4, 15, 35))
        report_dir = Path(job.run_of(date(2024, 3, 4)).path)
        files = sorted(report_dir.rglob("*.parquet"))

        assert job.catch_up(now=datetime(2024, 3, 4, 15, 35)).count() == 2
        assert files and sorted(report_dir.rglob("*.parquet")) == files
