"""Tests for the streaming jobs with batched input and a restart after each batch."""

from pathlib import Path
from random import Random

import pytest

from gateline import Tables
from gateline.plans.report.matrices import station_signoff_matrix
from gateline.session import default_settings
from gateline.sources.deliveries import stream_lines
from gateline.streaming import queries, sql
from gateline.streaming.ingest import StatusIngest
from gateline.streaming.late_alerts import LateSignoffAlerts
from gateline.streaming.overdue import OverdueGateAlerts
from gateline.streaming.progress import HourlySignoffCounts
from tests.awkward import awkward_tables
from tests.builders import (
    DAY,
    add_parquet_file,
    at,
    feed_text,
    signoff,
    list_visible_files,
    write_tables,
)
from tests.comparison import assert_results_equal, sorted_rows, run_sql

STREAMED_TABLES = {
    "stream_late_signoff_alerts": ["unit_status"],
    "stream_hourly_signoffs": ["unit_status"],
    "stream_gate_overdue": ["unit_status"],
    "stream_checklist_progress": ["unit_checklist_summary"],
    "stream_blank_component_alerts": ["unit_status", "req_comps"],
    "refresh_on_arrival": ["snapshot_log"],
}


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch's output is written."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(list_visible_files(commits_dir), key=int)
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_matches_reference_sql_after_each_batch_and_replay(
    spark, tmp_path, output, name
):
    tables = dict(awkward_tables())
    streamed_rows = {
        table: Random(4).sample(rows := tables.pop(table), len(rows))
        for table in STREAMED_TABLES[name]
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    for batch_index in range(3):
        for table, rows in streamed_rows.items():
            add_parquet_file(data_dir, table, rows[batch_index::3])
        result_df = getattr(queries, name)(spark, data_dir, output)
        assert_results_equal(result_df, run_sql(data_dir, getattr(sql, name.upper())))
        if batch_index == 1:
            delete_last_commit(output)


def collect_results_per_batch(job, data_dir: Path, *batches: list[dict]) -> list:
    """Run the job on each batch of status rows and return the result after each one."""
    results = []
    for rows in batches:
        add_parquet_file(data_dir, "unit_status", rows)
        results.append(
            job.catch_up(
                Tables(job.spark, str(data_dir)).stream("unit_status")
            ).toArrow()
        )
    return results


def test_late_alert_is_raised_updated_and_retracted(spark, rules, tmp_path, output):
    job = LateSignoffAlerts(spark, rules, output)
    results = collect_results_per_batch(
        job,
        tmp_path,
        [signoff("Z1", "FRAME", "a", "11:00"), signoff("Z1", "AXLE", "a", "12:00")],
        [signoff("Z1", "GATE", "g", "10:00")],
        [signoff("Z1", "GATE", "g", "11:00")],
        [signoff("Z1", "GATE", "g", "12:00")],
    )
    alerts = [
        sorted_rows(result, "late_count", "max_delay_seconds") for result in results
    ]
    assert alerts == [[], [(2, 7200)], [(1, 3600)], []]
    assert sorted_rows(job.gates.read(), "gate_time") == [(at("12:00"),)]
    assert job.uncleared.read().isEmpty()


def test_overdue_flag_is_set_by_event_time_and_cleared_by_on_time_signoff(
    spark, rules, tmp_path, output
):
    results = collect_results_per_batch(
        OverdueGateAlerts(spark, rules, output),
        tmp_path,
        [
            signoff("Z1", "FRAME"),
            signoff("Z2", "FRAME", unit_end_of_line_date=f"{DAY} 16:00:00"),
        ],
        [signoff("Z3", "FRAME", unit_end_of_line_date=f"{DAY} 16:00:01")],
        [signoff("Z1", "GATE", "g", "16:00")],
    )
    flags = [sorted_rows(result, "unit_serial_number", "due_at") for result in results]
    assert flags == [[], [("Z1", at("16:00"))], []]


def test_running_stream_deduplicates_resent_signoffs(spark, rules, tmp_path, output):
    job = HourlySignoffCounts(spark, rules, output)
    row = signoff("Z1", "FRAME", "a", "11:59")
    add_parquet_file(tmp_path, "unit_status", [row] * 50_000)
    streaming_query = job.start(
        Tables(spark, str(tmp_path)).stream("unit_status"), every="1 second"
    )
    try:
        streaming_query.processAllAvailable()
        # Duplicates are combined before the shuffle, so only a few reach the state store.
        operators = {
            o.operatorName: o for o in streaming_query.recentProgress[0].stateOperators
        }
        assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
        add_parquet_file(
            tmp_path, "unit_status", [row, signoff("Z2", "FRAME", "a", "11:00")]
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert sorted_rows(job.result()) == [(at("11:00"), "FRAME", 2)]


def test_landing_files_are_appended_exactly_once(spark, rules, tmp_path, output):
    job = StatusIngest(spark, rules, output)
    # The last line is intentionally malformed.
    lines = feed_text("unit_status", [signoff("Z1", "FRAME", "Zoë")] * 2) + '"broken\n'
    for subdir in ("north", "south"):
        (tmp_path / "landing" / subdir).mkdir(parents=True)
        (tmp_path / "landing" / subdir / "unit_status.txt").write_text(lines, "latin-1")
        result_df = job.catch_up(
            stream_lines(spark, f"{tmp_path}/landing", "unit_status.txt")
        )
        delete_last_commit(output)
    assert sorted_rows(result_df) == [("north", DAY, 2, 2, 1), ("south", DAY, 2, 2, 1)]
    assert sorted_rows(job.stored().accepted, "employee_name") == [("Zoë",)] * 4
    assert sorted_rows(
        station_signoff_matrix(job.stored().accepted, rules), "done_count"
    ) == [(4,)]
    assert sorted_rows(job.stored().quarantined, "reason") == [("bad_quoting",)] * 2
    assert list_visible_files(f"{output}/unit_status/disposition=accepted") == [
        f"report_date={DAY}"
    ]


@pytest.mark.parametrize(("file_size", "is_spread"), [("64m", False), ("100", True)])
def test_batch_writes_one_file_per_day_unless_partition_is_large(
    spark, rules, tmp_path, output, file_size, is_spread
):
    for number in range(6):
        plant_dir = tmp_path / "landing" / f"plant{number}"
        plant_dir.mkdir(parents=True)
        lines = feed_text("unit_status", [signoff(f"Z{number}", "FRAME", "Zoë")])
        (plant_dir / "unit_status.txt").write_text(lines, "latin-1")
    job = StatusIngest(spark, rules, output)
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size}
    ):
        job.catch_up(stream_lines(spark, f"{tmp_path}/landing", "unit_status.txt"))
    files = list_visible_files(
        f"{output}/unit_status/disposition=accepted/report_date={DAY}"
    )
    assert (len(files) > 1) == is_spread
    assert job.stored().accepted.count() == 6
