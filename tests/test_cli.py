"""Tests for the CLI and rule file parsing."""

import shutil

import pytest

from gateline.catalog import QUERIES
from gateline.cli import main
from gateline.sources.rule_file import read_rules
from tests import example
from tests.builders import (
    DAY,
    EXAMPLES_DIR,
    feed_text,
    list_visible_files,
    write_tables,
)
from tests.comparison import sorted_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that asserts success and returns stdout with spaces removed."""

    def run_command(command: str) -> str:
        assert main(command.split()) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def data(tmp_path) -> str:
    data_dir = write_tables(tmp_path / "tables", **example.FEEDS)
    shutil.copy(EXAMPLES_DIR / "rules.toml", data_dir)
    return data_dir


@pytest.fixture
def inputs(tmp_path) -> str:
    """Write the example feeds as input files and return the CLI options that point to them."""
    for feed, rows in example.FEEDS.items():
        (tmp_path / f"site_{feed}.txt").write_text(feed_text(feed, rows), "latin-1")
    (tmp_path / "site_unit_checklist_details.txt").write_text("any\n")
    return f"--input {tmp_path} --file-prefix site_"


def test_every_query_is_listed_and_documented(run):
    stdout = run("list")
    docs_text = (EXAMPLES_DIR.parent / "docs" / "jobs.md").read_text()
    assert [
        name for name in QUERIES if name not in stdout or f"`{name}`" not in docs_text
    ] == []


def test_daily_show_and_mail_end_to_end(run, inputs, output):
    mail_args = f"--template {EXAMPLES_DIR}/mail.txt --day {DAY}"
    summary = run(
        f"daily {inputs} --rules {EXAMPLES_DIR}/rules.toml {mail_args} --output {output}"
    )
    assert "|Tractor|1|4|3|2|11|" in summary

    report_args = f"--reports {output}/reports"
    assert "|FRAME|33|1|2|0|" in run(f"show {report_args} --day {DAY}")
    assert "|1|CBBBB101|" in run(
        f"show {report_args} --day {DAY} --sheet Late_SignOffs"
    )
    assert "HelloMary-Ann" in run(
        f"mail --contacts {output} {report_args} {mail_args} --output {output}/2"
    )


def test_publish_and_backfill_respect_date_options(run, data, output):
    run(f"publish --data {data} --output {output}/runs --day {DAY} --run-time 18:00")
    assert list_visible_files(f"{output}/runs") == ["line_report_2024-03-05_18_00"]
    run(f"backfill --data {data} --output {output}/days --last 2024-03-04")
    assert list_visible_files(f"{output}/days/matrices/sheet=Tractor") == [
        "report_date=2024-03-04"
    ]


def test_check_reports_every_directory_and_lists_malformed_lines(run, inputs, tmp_path):
    # Use a synthetic corrupt file and an input directory with no feed files.
    (tmp_path / "site_req_comps.txt").write_text('"broken')
    stdout = run(f"check {inputs} --input {tmp_path} {tmp_path}/bare")
    assert "|unit_status.txt|loaded|22|0|0|22|" in stdout
    assert "|req_comps.txt|empty|1|0|1|0|" in stdout
    assert stdout.count("|bare|") == stdout.count("|missing|") == 4
    assert '|"broken|bad_quoting|' in run(f"check {inputs} --faults")


def test_load_output_with_rule_file_is_queryable(spark, run, inputs, tmp_path, output):
    assert "|unit_status|22|0|" in run(f"load {inputs} --output {output}")
    shutil.copy(EXAMPLES_DIR / "rules.toml", output)
    run(f"query daily_cohort --data {output} --save {tmp_path}/saved --rows 1")
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 6


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("query daily_cohort --data {data} --day 2024-03-05", "does not take --day"),
        ("query daily_cohort --data {data}/nowhere", "does not exist"),
        ("query daily_cohort --data {data} --save {data}", "exists already"),
        ("query daily_report_publish --data {data}", "needs --output"),
        (
            "backfill --data {data} --output o --first 2024-03-02 --last 2024-03-01",
            "ends before",
        ),
        ("show --reports {data} --day 2024-03-05", "is not published"),
        (
            "daily --input {data} --output o --template t --rules {data}/none",
            "does not exist",
        ),
    ],
)
def test_invalid_command_fails_with_one_line_error(
    spark, capsys, data, line, complaint
):
    assert main(line.format(data=data).split()) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert complaint in message


def test_parses_example_rules(rules):
    assert rules.stations.count() == 6
    assert sorted_rows(rules.pins) == [("GPS", 999)]
    assert sorted_rows(rules.checks)[:2] == [
        ("FLUIDS", False, None),
        ("SEALS", True, 2),
    ]


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("gate_order = 1", "stations are not listed"),
        ("stations = []\ngate = 1", "gate is not a setting"),
        ("stations = 'GATE'", "stations must be of type list"),
        ("stations = []\ntime_formats = ['roman']", "time_formats must be chosen from"),
        ("stations = []\nchecks = [{name = 'A', cab = true}]", "each check must have"),
        (
            "stations = []\nchecks = [{name = 'A'}, {name = 'A'}]",
            "listed more than once",
        ),
    ],
)
def test_rejects_invalid_rule_file(spark, tmp_path, text, complaint):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_rules(spark, f"{tmp_path}/rules.toml")
