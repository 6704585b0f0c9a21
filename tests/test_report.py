"""Tests for the report's counting rules, using the worked example dataset."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from gateline import Rules, Tables
from gateline.functions.times import ISO, SLASHED
from gateline.operators.cohort import filter_by_report_date
from gateline.plans.report import matrices, queries, sheets, wide
from tests import example
from tests.builders import DAY, add_parquet_file, at, signoff, table, unit_feeds
from tests.comparison import assert_results_equal, sorted_rows


@pytest.fixture(scope="module")
def today(feeds, rules):
    return feeds.with_status(filter_by_report_date(feeds.status, rules, DAY))


def test_cohort_contains_finished_units_at_monitored_stations(feeds, rules):
    cohort_df = matrices.daily_cohort(feeds.status, rules)
    assert sorted_rows(
        cohort_df, "report_date", "family", "unit_label", "gate_state"
    ) == [
        (date(2024, 3, 4), "tractor", "004", "absent"),
        (DAY, "cab", "101", "timed"),
        (DAY, "cab", "102", "untimed"),
        (DAY, "tractor", "001", "timed"),
        (DAY, "tractor", "002", "timed"),
        (DAY, "tractor", "003", "absent"),
    ]


def test_late_signoffs_preserve_values_and_rank_by_build_order(feeds, rules):
    late_df = matrices.late_signoffs(feeds.status, rules)
    columns = (
        "sequence_rank",
        "unit_serial_number",
        "employee_name",
        "validation_time",
        "gate_time",
    )
    assert sorted_rows(late_df, *columns) == [
        (1, "CBBBB101", "e2", at("10:30"), at("10:00")),
        (2, "ZAAAA001", "e2", at("11:00"), at("10:00")),
    ]


def test_voiding_nulls_late_signoffs_without_dropping_rows(feeds, rules):
    voided_df = matrices.voided_status_rows(feeds.status, rules)
    rows = sorted_rows(
        voided_df,
        "is_late",
        "employee_clock_number",
        "employee_name",
        "validation_time",
    )
    assert len(rows) == 18
    assert [row for row in rows if row[0]] == [(True, None, None, None)] * 2


def test_wide_sheet_export_matches_expected_sheets(feeds, rules, output):
    wide.export_day(feeds, rules, output, DAY)
    actual_sheets = {
        sheet_dir.name.removeprefix("sheet="): [
            line
            for part in sorted(sheet_dir.glob("part-*"))
            for line in part.read_text().splitlines()
        ]
        for sheet_dir in Path(output, "wide_sheets", f"report_date={DAY}").iterdir()
    }
    assert actual_sheets == example.EXPECTED_SHEETS


def test_export_escapes_pipes_and_quotes_in_labels(spark, output):
    rules = Rules.from_lists(spark, ['Rim|38"'])
    rows = [
        signoff(s, 'Rim|38"', "e1", work_station_order=1)
        for s in ('CBBBB"|7', "CB", "CBBBB8")
    ]
    wide.export_day(unit_feeds(spark, rows), rules, output, DAY)
    text = "".join(part.read_text() for part in sorted(Path(output).rglob("part-*")))
    assert list(csv.reader(text.splitlines(), delimiter="|")) == [
        ["item_order", "item_label", "", '"|7', "8"],
        ["1", 'Rim|38"', "1", "1", "1"],
    ]


def test_wide_rows_preserve_lexicographic_order_across_column_chunks(spark, rules):
    labels = [str(number) for number in range(300)]
    rows = [
        signoff(f"ZAAAA{label}", "FRAME", "e1" if "7" in label else None)
        for label in labels
    ]
    cells_df = matrices.station_cells(table(spark, "unit_status", rows), rules)
    assert sorted_rows(
        wide.build_wide_rows(cells_df, rules, strip_width=7),
        "row_position",
        "cell_text",
    ) == [
        (0, "|".join(sorted(labels))),
        (1, "|".join("1" if "7" in label else "0" for label in sorted(labels))),
    ]


def test_formatted_sheet_includes_all_units(spark, rules):
    labels = [f"{number:04}" for number in range(1001)]
    status_df = table(
        spark, "unit_status", [signoff(f"ZAAAA{label}", "FRAME") for label in labels]
    )
    dense_df = sheets.build_dense_sheets(
        sheets.build_sheet_columns(matrices.station_cells(status_df, rules)), rules
    )
    assert sorted_rows(wide.format_sheet_rows(dense_df, "Tractor")) == [
        (0, None, None, None, "|".join(labels)),
        (1, 10, "FRAME", 0, "|".join("0" * 1001)),
    ]


def test_gaps_include_zero_cells_and_exclude_missing_cells(today, rules):
    assert sorted_rows(
        matrices.compliance_gaps(today, rules), "unit_label", "item_label"
    ) == [
        ("001", "AXLE"),
        ("001", "TORQUE"),
        ("002", "ENGINE"),
        ("002", "FLUIDS"),
        ("003", "FRAME"),
        ("101", "AXLE"),
        ("102", "GATE"),
        ("102", "WIRING"),
    ]


def test_cab_checklist_detail_marks_only_status_one(feeds, rules):
    detail_df = matrices.cab_checklist_detail(feeds.status, feeds.checklist, rules)
    assert sorted_rows(
        detail_df, "unit_label", "item_order", "check_status", "test_status"
    ) == [
        ("101", 1, 1, "Yes"),
        ("102", 1, None, None),
    ]


def test_serials_with_same_label_are_aggregated_per_family(spark, rules):
    serials = ["ZAAAA001", "ZCCCC001", "zAAAA001", "ZAB", "ZABCD"]
    status_df = table(
        spark, "unit_status", [signoff(serial, "FRAME", "e1") for serial in serials]
    )
    cells_df = matrices.station_signoff_matrix(status_df, rules)
    assert sorted_rows(cells_df, "family", "unit_label", "done_count") == [
        ("cab", "001", 1),
        ("tractor", "", 2),
        ("tractor", "001", 2),
    ]


def test_completion_pct_is_null_for_day_without_tractors(spark, rules):
    cab_feeds = unit_feeds(spark, [signoff("CBBBB101", "FRAME", "e1")])
    compliance_df = matrices.station_compliance(cab_feeds.status, rules)
    assert sorted_rows(compliance_df, "family", "complete_count", "completion_pct") == [
        ("cab", 1, None)
    ]


@pytest.mark.parametrize("day", [DAY, date(2024, 3, 10)])
def test_single_day_plan_matches_multi_day_plan(spark, awkward_dir, day):
    tables = Tables(spark, awkward_dir)
    day_feeds = tables.feeds.with_status(
        filter_by_report_date(tables.status, tables.rules, day)
    )
    all_days_df = matrices.build_report_cells(tables.feeds, tables.rules)
    assert_results_equal(
        matrices.build_single_day_cells(day_feeds, tables.rules),
        all_days_df.filter(all_days_df.report_date == day),
    )


def test_query_requires_only_its_input_tables(spark, tmp_path):
    add_parquet_file(tmp_path, "unit_status", example.STATUS)
    add_parquet_file(tmp_path, "monitored_stations", [("GATE",)])
    assert queries.daily_cohort(spark, str(tmp_path)).count() == 4
    add_parquet_file(tmp_path, "req_comps", example.COMPONENTS)
    with pytest.raises(FileNotFoundError, match="pinned_components.parquet"):
        queries.component_matrix(spark, str(tmp_path))


class TestSettings:
    def test_null_component_serials_can_count_as_unrecorded(self, today, rules):
        strict_rules = replace(rules, null_serial_is_recorded=False)
        cells_df = matrices.component_matrix(
            today.status, today.components, strict_rules
        )
        engines_df = cells_df.filter("item_label = 'ENGINE'")
        assert sorted_rows(engines_df, "unit_label", "done_count") == [
            ("001", 1),
            ("002", 0),
            ("003", 0),
        ]

    def test_missing_records_can_count_as_incomplete(self, today, rules):
        compliance_df = matrices.station_compliance(
            today.status, replace(rules, absent_value=0)
        )
        tractor_rows = sorted_rows(
            compliance_df.filter("family = 'tractor'"), "item_order", "completion_pct"
        )
        assert tractor_rows == [(10, 33), (50, 67), (182, 67), (200, 67)]

    def test_gate_station_is_configurable(self, spark, rules):
        rows = [
            signoff("Z1", "FRAME", "e1", "09:00"),
            signoff("Z1", "AXLE", "e2", "08:00"),
        ]
        status_df = table(spark, "unit_status", rows)
        late_df = matrices.late_signoffs(status_df, replace(rules, gate_order=50))
        assert sorted_rows(late_df, "work_station_description", "gate_time") == [
            ("FRAME", at("08:00"))
        ]

    def test_serial_parsing_is_configurable(self, spark, rules):
        status_df = table(
            spark, "unit_status", [signoff("TR-17", "FRAME"), signoff("Z-18", "FRAME")]
        )
        cohort_df = matrices.daily_cohort(
            status_df, replace(rules, tractor_prefix="TR", label_offset=3)
        )
        assert sorted_rows(cohort_df, "family", "unit_label") == [
            ("cab", "8"),
            ("tractor", "17"),
        ]

    def test_report_date_filter_supports_all_configured_time_formats(
        self, spark, rules
    ):
        timestamps = [
            "03/05/2024 14:00",
            "2024-03-05T14:00:00.123",
            "05/03/2024 14:00",
            "2024-03-05",
        ]
        rows = [signoff("Z1", "FRAME", unit_end_of_line_date=ts) for ts in timestamps]
        lenient_rules = replace(rules, time_formats=(ISO, SLASHED))
        filtered_df = filter_by_report_date(
            table(spark, "unit_status", rows), lenient_rules, DAY
        )
        assert sorted_rows(filtered_df, "unit_end_of_line_date") == [
            (ts,) for ts in timestamps[:2]
        ]
