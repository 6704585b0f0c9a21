"""Test the jobs that write the report: publication, the daily job and the backfill."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from gateline import Deliveries
from gateline.plans.mailing.outbox import (
    OutboxError,
    attachments_by_recipient,
    read_outbox,
)
from gateline.plans.report import backfill as backfill_module
from gateline.plans.report import daily, publish
from gateline.plans.report.backfill import (
    backfill,
    summarize_backfill,
    store_gaps,
    read_backfilled_cells,
)
from gateline.plans.report.publish import publish_report
from gateline.sources.deliveries import MissingFileError
from tests import example
from tests.builders import (
    DAY,
    at,
    feed_text,
    signoff,
    table,
    unit_feeds,
    list_visible_files,
)
from tests.comparison import assert_results_equal, sorted_rows
from tests.faults import stopping_at

RUN_NAME = "line_report_2024-03-05_15_35"
PREVIOUS_DAY = date(2024, 3, 4)


class TestPublication:
    def test_publish_is_atomic_and_idempotent(self, feeds, rules, output):
        with stopping_at(publish, "late_signoffs"):
            publish_report(feeds, rules, output, at("15:35"))
        assert list_visible_files(output) == []

        run = publish_report(feeds, rules, output, at("15:35"))
        files = sorted(Path(run.path).rglob("*.parquet"))
        assert (
            sorted_rows(run.summary(), *example.SUMMARY_COLUMNS)
            == example.EXPECTED_SUMMARY
        )
        gate_df = run.matrices().filter("sheet = 'Tractor' AND item_label = 'GATE'")
        assert sorted_rows(
            gate_df, "unit_label", "cell_value", "has_record", "completion_pct"
        ) == [
            ("001", 1, True, 100),
            ("002", 1, True, 100),
            ("003", 1, False, 100),
        ]

        publish_report(feeds, rules, output, at("15:35"))
        assert list_visible_files(output) == [RUN_NAME]
        assert sorted(Path(run.path).rglob("*.parquet")) == files

    def test_omits_empty_sheets(self, feeds, rules, output):
        run = publish_report(feeds, rules, output, at("15:35", PREVIOUS_DAY))
        assert list_visible_files(run.path) == ["matrices"]
        assert list_visible_files(f"{run.path}/matrices") == ["sheet=Tractor"]

    def test_skips_day_without_data(self, feeds, rules, output):
        run = publish_report(feeds, rules, output, at("15:35", "2024-03-03"))
        assert (
            not run.is_published
            and list_visible_files(output) == []
            and run.summary().isEmpty()
        )


class TestDailyJob:
    @pytest.fixture
    def deliveries(self, spark, tmp_path) -> Deliveries:
        """Split the example feeds across two folders, adding one malformed line per feed file."""
        for offset, name in enumerate(("north", "south")):
            (tmp_path / name).mkdir()
            for feed, rows in example.FEEDS.items():
                content = feed_text(feed, rows[offset::2]) + '"broken\n'
                (tmp_path / name / f"{feed}.txt").write_text(content, "latin-1")
        (tmp_path / "south" / "unit_checklist_details.txt").write_bytes(
            b"\xe9|1\n\nend"
        )
        return Deliveries(spark, [f"{tmp_path}/north", f"{tmp_path}/south"])

    @pytest.fixture
    def run_on(self, spark, deliveries, rules, output):
        templates_df = table(
            spark, "mail_templates", [("daily", "Report", "Hi ${PERSON_NAME}")]
        )
        return partial(
            daily.run_daily_report,
            deliveries,
            output,
            rules=rules,
            templates=templates_df,
        )

    def test_retry_after_failure_produces_one_complete_report(
        self, spark, run_on, output
    ):
        with stopping_at(daily, "write_outbox"):
            run_on(DAY)
        run = run_on(DAY)

        assert list_visible_files(f"{output}/reports") == [RUN_NAME]
        assert (
            sorted_rows(run.summary(), *example.SUMMARY_COLUMNS)
            == example.EXPECTED_SUMMARY
        )
        assert sorted_rows(spark.read.parquet(f"{output}/feed_counts")) == sorted(
            (feed, len(rows), 2, DAY) for feed, rows in example.FEEDS.items()
        )
        assert spark.read.text(f"{output}/contacts.txt").count() == 2
        outbox_df = spark.read.parquet(f"{output}/outbox")
        assert sorted_rows(outbox_df, "recipient", "mail_body", "report_path") == [
            ("mary-ann.doe@example.com", "Hi Mary-Ann", run.path),
            ("ops@example.com", "Hi Ops@Example", run.path),
        ]

    def test_attachments_reference_readable_sheets_and_details_file(
        self, spark, run_on, output, caplog
    ):
        run_on(DAY)
        assert "north has no unit_checklist_details.txt" in caplog.text
        attachments_df = attachments_by_recipient(read_outbox(spark, output, DAY))
        files = {
            row.source_name: row
            for row in attachments_df.filter("recipient LIKE 'ops%'").collect()
        }
        assert files.keys() == {*example.EXPECTED_SHEETS, "Late_SignOffs", "south"}
        assert files["south"].line_count == 3
        assert Path(files["south"].attachment_path).read_bytes() == b"\xe9|1\n\nend"

        def read_lines(sheet: str) -> list[str]:
            part_files = sorted(Path(files[sheet].attachment_path).glob("part-*"))
            return "".join(path.read_text() for path in part_files).splitlines()

        assert all(
            read_lines(sheet)[1:] == expected[1:]
            for sheet, expected in example.EXPECTED_SHEETS.items()
        )
        assert (
            read_lines("Tractor")[0]
            == "work_station_order|work_station_description|%|001|002|003"
        )
        assert read_lines("Late_SignOffs")[1:] == [
            f"CBBBB101|1||{DAY} 14:00:00|||AXLE|e2|e2|{DAY} 10:30:00|{DAY} 10:00:00",
            f"ZAAAA001|2||{DAY} 14:00:00|||AXLE|e2|e2|{DAY} 11:00:00|{DAY} 10:00:00",
        ]

    def test_pending_messages_require_details_file_unless_check_is_disabled(
        self, run_on, deliveries, output
    ):
        deliveries.folders.pop()
        with pytest.raises(
            OutboxError, match="no folder has unit_checklist_details.txt"
        ):
            run_on(DAY)
        assert list_visible_files(f"{output}/reports") == [
            RUN_NAME
        ] and "outbox" not in list_visible_files(output)
        run_on(DAY, require_details=False)
        assert "outbox" in list_visible_files(output)

    def test_day_without_data_writes_contacts_but_no_outbox(self, run_on, output):
        assert not run_on(date(2024, 3, 3)).is_published
        assert "contacts.txt" in list_visible_files(
            output
        ) and "outbox" not in list_visible_files(output)

    def test_missing_feed_fails_before_writing(self, spark, rules, tmp_path, output):
        (tmp_path / "unit_status.txt").write_text("P1|Z1\n")
        deliveries = Deliveries(spark, [str(tmp_path)])
        templates_df = table(spark, "mail_templates")
        with pytest.raises(
            MissingFileError, match="^req_comps.txt, unit_checklist_summary.txt"
        ):
            daily.run_daily_report(deliveries, output, DAY, rules, templates_df)
        assert list_visible_files(output) == []


class TestBackfill:
    def test_is_idempotent_and_matches_incremental_runs(
        self, spark, feeds, rules, tmp_path
    ):
        full_path = f"{tmp_path}/together"
        incremental_path = f"{tmp_path}/singly"
        first_result = backfill(feeds, rules, full_path).toArrow()
        assert_results_equal(backfill(feeds, rules, full_path), first_result)
        backfill(feeds, rules, incremental_path, DAY, DAY)
        assert sorted_rows(
            backfill(feeds, rules, incremental_path, last=PREVIOUS_DAY), "sheet"
        ) == [("Tractor",)]
        assert_results_equal(summarize_backfill(spark, incremental_path), first_result)
        assert_results_equal(
            read_backfilled_cells(spark, incremental_path),
            read_backfilled_cells(spark, full_path),
        )

    def test_retry_after_failure_matches_uninterrupted_run(
        self, feeds, rules, tmp_path, output
    ):
        with stopping_at(backfill_module, "in_build_order"):
            backfill(feeds, rules, output)
        assert list_visible_files(output) == ["matrices"]
        assert_results_equal(
            backfill(feeds, rules, output),
            backfill(feeds, rules, f"{tmp_path}/at_once"),
        )

    def test_removes_stale_sheets_only_for_recomputed_days(
        self, spark, feeds, rules, output
    ):
        backfill(feeds, rules, output)
        corrected_feeds = unit_feeds(spark, [signoff("CBBBB101", "FRAME", "e1")])
        assert sorted_rows(
            backfill(corrected_feeds, rules, output), "report_date", "sheet"
        ) == [
            (PREVIOUS_DAY, "Tractor"),
            (DAY, "Cab"),
        ]
        full_range_df = backfill(corrected_feeds, rules, output, PREVIOUS_DAY, DAY)
        assert sorted_rows(full_range_df, "report_date", "sheet") == [(DAY, "Cab")]

    def test_out_of_scope_rows_do_not_overwrite_existing_partitions(
        self, spark, feeds, rules, output
    ):
        out_of_scope_feeds = unit_feeds(
            spark, [signoff(None, "FRAME"), signoff("Z1", "PAINT")]
        )
        for job in (backfill, store_gaps):
            expected = job(feeds, rules, output).toArrow()
            assert_results_equal(job(out_of_scope_feeds, rules, output), expected)

    def test_removes_resolved_gaps_from_exception_table(
        self, spark, feeds, rules, output
    ):
        assert store_gaps(feeds, rules, output).count() == 8
        assert list_visible_files(f"{output}/gaps") == [f"report_date={DAY}"]
        corrected_feeds = unit_feeds(spark, [signoff("CBBBB101", "FRAME", "e1")])
        assert store_gaps(corrected_feeds, rules, output).isEmpty()
