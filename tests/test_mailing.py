"""Test contact lists, attachments and the outbox. All names and addresses are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gateline.plans.mailing import contacts, outbox
from gateline.plans.mailing.attachments import latest_report_path
from gateline.sources.deliveries import MissingFileError
from gateline.sources.listing import list_reports
from tests import example
from tests.builders import DAY, component, signoff, table, unit_feeds
from tests.comparison import sorted_rows


@pytest.fixture
def templates(spark):
    return table(spark, "mail_templates", [("daily", "Report", "Hi $PERSON_NAME")])


def make_recipients(spark, *addresses: str):
    rows = [("P1", "UNITEOL", address) for address in addresses]
    return contacts.recipients(table(spark, "email_addresses", rows))


def test_write_contact_file_overwrites_and_preserves_padding_and_duplicates(
    spark, output
):
    contacts.write_contact_file(make_recipients(spark, "old.one@example.com"), output)
    addresses = [" éva.k@example.com  ", ".x@example.com", ".x@example.com"]
    contacts.write_contact_file(make_recipients(spark, *addresses), output)
    part_files = Path(output, "contacts.txt").glob("part-*")
    assert sorted(
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ) == [
        "\t.x@example.com",
        "\t.x@example.com",
        " éva\t éva.k@example.com  ",
    ]


def test_contact_file_round_trips_with_greeting_names(spark, output):
    recipients_df = contacts.recipients(
        table(spark, "email_addresses", example.ADDRESSES)
    )
    contacts.write_contact_file(recipients_df, output)
    accepted_df = contacts.load_contact_files(spark, [output], output).accepted
    assert sorted_rows(accepted_df, "email_address", "greeting_name") == [
        ("mary-ann.doe@example.com", "Mary-Ann"),
        ("ops@example.com", "Ops@Example"),
    ]


def test_manually_edited_contacts_are_split_on_any_whitespace(spark, tmp_path, output):
    with pytest.raises(MissingFileError):
        contacts.load_contact_files(spark, [str(tmp_path)], output)
    (tmp_path / "contacts.txt").write_text(
        " łucja\u00a0l@example.com  extra\nalone\n", "utf-8"
    )
    result = contacts.load_contact_files(spark, [str(tmp_path)], output)
    assert sorted_rows(result.accepted.drop("folder")) == [
        ("łucja", "l@example.com", "Łucja")
    ]
    assert sorted_rows(result.quarantined, "line_text") == [("alone",)]


def test_undecodable_line_is_quarantined_and_failed_load_preserves_previous_output(
    spark, tmp_path, output, monkeypatch
):
    # The second line is deliberately Latin-1.
    (tmp_path / "contacts.txt").write_bytes(
        b"ann a@example.com\n\xe9va e@example.com\n"
    )
    result = contacts.load_contact_files(spark, [str(tmp_path)], output)
    assert sorted_rows(result.accepted, "first_name") == [("ann",)]
    assert sorted_rows(result.quarantined, "line_text") == [("\ufffdva e@example.com",)]

    monkeypatch.setattr(
        contacts, "is_undecodable", lambda: F.raise_error(F.lit("lost")).isNull()
    )
    with pytest.raises(PySparkException, match="lost"):
        contacts.load_contact_files(spark, [str(tmp_path)], output)
    assert spark.read.parquet(f"{output}/contacts").count() == 2


def test_renders_large_number_of_templates(spark):
    templates_df = table(
        spark,
        "mail_templates",
        [(str(n), "", f"{n} $PERSON_NAME") for n in range(1001)],
    )
    rendered_df = outbox.render_templates(
        templates_df, make_recipients(spark, "ann.b@example.com", "bo.c@example.com")
    )
    expected = [(f"{n} {name}",) for n in range(1001) for name in ("Ann", "Bo")]
    assert sorted_rows(rendered_df, "mail_body") == sorted(expected)


def test_empty_report_is_listed_and_can_be_latest(spark, tmp_path):
    folder = tmp_path / "archive 1"
    folder.mkdir()
    for hours, text in enumerate(["x", ""]):
        (folder / f"line_report_{hours}").write_text(text)
        os.utime(folder / f"line_report_{hours}", (0, 1_700_000_000 + 3600 * hours))
    reports_df = list_reports(spark, str(folder))
    assert sorted_rows(reports_df, "size_bytes") == [(0,), (1,)]
    assert latest_report_path(reports_df).endswith("line_report_1")


def test_latest_report_is_selected_by_modification_time(spark, tmp_path):
    assert latest_report_path(list_reports(spark, str(tmp_path))) is None
    mtime_offsets = {
        "line_report_9.xlsx": 1,
        "line_report_1/a/part": 2,
        "line_report_1/b": 0,
        "other": 3,
    }
    for name, hours in mtime_offsets.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
        os.utime(tmp_path / name, (0, 1_700_000_000 + 3600 * hours))
    reports_df = list_reports(spark, str(tmp_path))
    assert sorted_rows(reports_df, "size_bytes") == [(1,), (2,)]
    assert latest_report_path(reports_df).endswith(f"{tmp_path}/line_report_1")


def test_write_outbox_is_idempotent_and_quarantines_incomplete_lines(
    spark, templates, output
):
    recipients_df = make_recipients(
        spark, "ann.b@example.com", "ann.b@example.com", ".x@example.com"
    )
    for _ in range(2):
        result = outbox.write_outbox(recipients_df, templates, "reports/1", output, DAY)
    assert (
        sorted_rows(result.accepted, "mail_body", "report_path")
        == [("Hi Ann", "reports/1")] * 2
    )
    assert sorted_rows(result.quarantined) == [("\t.x@example.com",)]


def test_pending_messages_require_report_and_template(spark, templates, output):
    valid_df = make_recipients(spark, "ann.b@example.com")
    blank_df = make_recipients(spark, " ")
    with pytest.raises(outbox.OutboxError, match="no report"):
        outbox.write_outbox(valid_df, templates, None, output, DAY)
    with pytest.raises(outbox.OutboxError, match="no template 'weekly'"):
        outbox.write_outbox(valid_df, templates, "reports/1", output, DAY, "weekly")
    assert outbox.write_outbox(
        blank_df, templates, None, output, DAY, "weekly"
    ).accepted.isEmpty()


def test_has_report_accepts_any_sheet_even_without_station_cells(spark, rules):
    null_order_rows = [signoff("Z1", "FRAME", work_station_order=None)]
    assert not outbox.has_report(unit_feeds(spark, null_order_rows), rules, DAY)
    feeds_with_component = unit_feeds(
        spark, null_order_rows, [component("Z1", "SEAT", 1, "S")]
    )
    assert outbox.has_report(feeds_with_component, rules, DAY)
