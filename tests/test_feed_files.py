"""Tests for ingesting delimited feed files. The corrupt lines are synthetic."""

import csv
from itertools import product
from pathlib import Path

import pytest

from gateline import Deliveries
from gateline.operators.cohort import filter_by_report_date
from gateline.plans.feeds.archive import archive_status, summarize_archive
from gateline.plans.feeds.ingest import summarize_loads, load_feed
from gateline.plans.report.matrices import station_compliance
from gateline.sources.delimited import NULL_MARKERS, split_lines
from gateline.sources.deliveries import MissingFileError
from gateline.sources.literals import literal_table
from gateline.sources.schemas import FEEDS
from gateline.sources.sql import SPLIT_LINES_CTES, parsed_feed_sql
from tests.awkward import awkward_tables
from tests.builders import DAY, signoff, table, list_visible_files
from tests.comparison import assert_results_equal, sorted_rows, run_sql
from tests.plans import get_parquet_scans


def write_feed_file(
    input_dir: Path, feed: str, *lines: str, line_end: str = "\n"
) -> str:
    input_dir.mkdir(exist_ok=True)
    (input_dir / f"{feed}.txt").write_bytes(line_end.join(lines).encode("latin-1"))
    return str(input_dir)


def test_split_lines_matches_strict_csv_reader(spark):
    def parse_with_csv_reader(line: str) -> list[str] | None:
        try:
            return next(csv.reader([line], delimiter="|", strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a|"', repeat=size)
    ]
    lines += ['"' + 'x""|' * 50_000 + '"', '"x"|' * 50_000, '"' + "x" * 100_000]
    csv.field_size_limit(1 << 20)
    split_df = split_lines(
        literal_table(spark, [(line,) for line in lines], "line_text string")
    )
    assert dict(sorted_rows(split_df)) == {
        line: parse_with_csv_reader(line) for line in lines
    }


@pytest.mark.parametrize("feed", FEEDS)
def test_loading_edge_case_files_matches_reference_sql(
    spark, awkward_dir, tmp_path, output, feed
):
    lines = [
        line
        for *_, name, line in awkward_tables()["feed_lines"]
        if name == f"{feed}.txt"
    ]
    load = load_feed(
        Deliveries(spark, [write_feed_file(tmp_path, feed, *lines)]), feed, output
    )
    expected = run_sql(awkward_dir, f"WITH {SPLIT_LINES_CTES} {parsed_feed_sql(feed)}")
    assert_results_equal(load.rows.drop("folder"), expected.drop_columns("folder"))
    non_blank_count = sum(1 for line in lines if line.strip())
    assert load.quarantine.count() == non_blank_count - expected.num_rows > 0


def test_load_parses_valid_lines_and_quarantines_malformed_lines_unchanged(
    spark, tmp_path, output
):
    input_dir = write_feed_file(
        tmp_path / "süd 100%+",
        "req_comps",
        'P1|Z1| +7 |01|"Q|1"|Jante 38" é |1.5|  ',
        "P1|Z2",
        " \t",
        "1|2|3|4|5|6|7|8|9",
        'P1|"Z3',
        line_end="\r\n",
    )
    load = load_feed(Deliveries(spark, [input_dir]), "req_comps", output)
    assert sorted_rows(load.rows) == [
        ("süd 100%+", "P1", "Z1", 7, "01", "Q|1", 'Jante 38" é ', None, "  "),
        ("süd 100%+", "P1", "Z2", *[None] * 6),
    ]
    assert sorted_rows(load.quarantine, "line_text", "reason") == [
        ("1|2|3|4|5|6|7|8|9", "too_many_fields"),
        ('P1|"Z3', "bad_quoting"),
    ]
    assert sorted_rows(summarize_loads([load])) == [("req_comps", 2, 2)]


def test_null_markers_match_exactly_whether_quoted_or_not(spark, tmp_path, output):
    lines = [f'{marker}|"{marker}"|{marker} ' for marker in NULL_MARKERS]
    deliveries = Deliveries(
        spark, [write_feed_file(tmp_path, "email_addresses", *lines)]
    )
    rows = sorted_rows(
        load_feed(deliveries, "email_addresses", output).rows.drop("folder")
    )
    assert set(rows) == {(None, None, f"{marker} ") for marker in NULL_MARKERS}


def test_load_overwrites_previous_load_even_with_empty_file(spark, tmp_path, output):
    deliveries = Deliveries(
        spark, [write_feed_file(tmp_path, "req_comps", "P1|Z1", '"broken')]
    )
    load_feed(deliveries, "req_comps", output)
    write_feed_file(tmp_path, "req_comps")
    load = load_feed(deliveries, "req_comps", output)
    assert sorted_rows(summarize_loads([load])) == [("req_comps", 0, 0)]


def test_directory_without_feed_file_is_reported_and_skipped(
    spark, tmp_path, output, caplog
):
    input_dirs = [
        write_feed_file(tmp_path / "north", "req_comps", "P1|Z1"),
        str(tmp_path / "south"),
    ]
    load = load_feed(Deliveries(spark, input_dirs), "req_comps", output)
    assert sorted_rows(load.rows, "folder") == [("north",)]
    assert load.missing_from == (input_dirs[1],)
    assert "south has no req_comps.txt" in caplog.text


def test_feed_missing_from_all_directories_raises_unless_missing_ok(
    spark, tmp_path, output
):
    deliveries = Deliveries(spark, [str(tmp_path)])
    with pytest.raises(MissingFileError, match="req_comps.txt not found"):
        load_feed(deliveries, "req_comps", output)
    df = load_feed(deliveries, "req_comps", output, missing_ok=True).rows
    assert_results_equal(df.drop("folder"), table(spark, "req_comps"))


class TestArchive:
    def test_rerun_overwrites_only_affected_date_partitions(
        self, spark, feeds, rules, output
    ):
        archive_status(feeds.status, rules, output)
        updates_df = table(
            spark, "unit_status", [signoff("Z1", "FRAME", day="2024-03-04")] * 2
        )
        summary_df = summarize_archive(archive_status(updates_df, rules, output), DAY)
        assert sorted_rows(summary_df, "day_tag", "row_count") == [
            ("today", 20),
            ("yesterday", 2),
            (None, 1),
        ]
        assert len(list_visible_files(f"{output}/status_archive")) == 3

    def test_single_day_query_prunes_partitions_and_matches_feed(
        self, feeds, rules, output
    ):
        archive = archive_status(feeds.status, rules, output)
        from_archive, from_feed = (
            station_compliance(filter_by_report_date(status, rules, DAY), rules)
            for status in (archive, feeds.status)
        )
        assert all(
            f"= {DAY}" in scan["PartitionFilters"]
            for scan in get_parquet_scans(from_archive)
        )
        assert_results_equal(from_archive, from_feed)
