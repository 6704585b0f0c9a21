"""Personalised messages, written to an outbox table for a downstream mail system."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import defaults, filesystem
from gateline.functions.text import fill_template, title_case, tokens
from gateline.operators.cells import build_undated_marks
from gateline.operators.cohort import filter_by_report_date, report_rows
from gateline.operators.joins import join_skewed
from gateline.operators.lookup import cross_join_small_table
from gateline.plans.mailing.attachments import Attachment, count_attachment_lines
from gateline.plans.mailing.contacts import parse_contact_lines
from gateline.rules import Rules
from gateline.sinks.quarantine import QuarantineSplit, write_with_quarantine
from gateline.sources.schemas import ORDER, SERIAL
from gateline.sources.tables import UnitFeeds, read_or_empty

NAME_PLACEHOLDER = "PERSON_NAME"
_ATTACHMENTS_TYPE = (
    "array<struct<attachment_kind string, source_name string, attachment_path string>>"
)
_MESSAGE_SCHEMA = f"""
    recipient string, greeting_name string, mail_subject string, mail_body string,
    report_path string, details_file string, attachments {_ATTACHMENTS_TYPE}"""


class OutboxError(RuntimeError):
    """Raised when a required report, attachment or mail template is missing."""


def render_templates(templates: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Render every template for each distinct greeting name in the contacts."""
    first_names_df = (
        contacts_df.select(F.get(tokens("first_name"), 0).alias("word"))
        .distinct()
        .dropna()
    )
    greeting_names_df = first_names_df.select(
        title_case("word").alias("greeting_name")
    ).distinct()
    return cross_join_small_table(greeting_names_df, templates).select(
        "template_name",
        "greeting_name",
        "mail_subject",
        fill_template("mail_body", NAME_PLACEHOLDER, F.col("greeting_name")).alias(
            "mail_body"
        ),
    )


def has_report(feeds: UnitFeeds, rules: Rules, report_date: date) -> bool:
    """Return whether the date has at least one report sheet.

    This usually short-circuits on the first status row for that date.
    """
    status_df = report_rows(
        filter_by_report_date(feeds.status, rules, report_date), rules
    )
    if not status_df.filter(F.col(ORDER).isNotNull()).isEmpty():
        return True
    units_df = status_df.select(SERIAL).distinct()
    return not join_skewed(
        build_undated_marks(feeds, rules), units_df, [SERIAL], "left_semi"
    ).isEmpty()


def has_recipients(contacts_df: DataFrame) -> bool:
    """Return whether any contact has an email address after parsing."""
    return not _parse_recipients(contacts_df).dropna(subset="email_address").isEmpty()


def write_outbox(
    contacts_df: DataFrame,
    templates: DataFrame,
    report_path: str | None,
    output: str,
    report_date: date,
    template_name: str = defaults.MAIL_TEMPLATE,
    details_file: str = defaults.DETAILS_FILE,
    attachments: Sequence[Attachment] = (),
) -> QuarantineSplit:
    """Overwrite the ``report_date`` partition of ``<output>/outbox`` with one message per contact.

    Contacts are parsed the same way as contact file lines, and those missing a name or an address
    are quarantined. All ``attachments`` must exist and are listed on every message.
    """
    for attachment in attachments:
        if not filesystem.exists(contacts_df.sparkSession, attachment.path):
            raise OutboxError(f"The attachment {attachment.path} does not exist.")
    template_df = templates.filter(F.col("template_name") == template_name)
    subject, body = template_df.select("mail_subject", "mail_body").first() or (
        None,
        None,
    )
    if None in (report_path, body) and has_recipients(contacts_df):
        missing_input = (
            "report to attach" if report_path is None else f"template {template_name!r}"
        )
        raise OutboxError(
            f"Messages are due for {report_date}, but there is no {missing_input}."
        )

    subject, body, report_path_col = (
        F.lit(text).cast("string") for text in (subject, body, report_path)
    )
    messages_df = _parse_recipients(contacts_df).select(
        F.col("email_address").alias("recipient"),
        "greeting_name",
        subject.alias("mail_subject"),
        fill_template(body, NAME_PLACEHOLDER, F.col("greeting_name")).alias(
            "mail_body"
        ),
        report_path_col.alias("report_path"),
        F.lit(details_file).alias("details_file"),
        "line_text",
    )
    if attachments:
        attachments_col = F.array(
            *(F.struct(*map(F.lit, attachment)) for attachment in attachments)
        )
        messages_df = messages_df.withColumn(
            "attachments", attachments_col.cast(_ATTACHMENTS_TYPE)
        )
    result = write_with_quarantine(
        messages_df, F.col("recipient").isNull(), _path(output, report_date)
    )
    return QuarantineSplit(
        result.accepted.drop("line_text"), result.quarantined.select("line_text")
    )


def read_outbox(spark: SparkSession, output: str, report_date: date) -> DataFrame:
    """Read a date's messages from ``<output>/outbox``; the result is empty if none were written."""
    return read_or_empty(
        spark, f"{_path(output, report_date)}/disposition=accepted", _MESSAGE_SCHEMA
    )


def attachments_by_recipient(messages_df: DataFrame) -> DataFrame:
    """Return the line count and message count for each recipient and attachment in the outbox."""
    message_counts_df = (
        messages_df.groupBy("recipient", "attachments")
        .agg(F.count("*").alias("message_count"))
        .select("recipient", F.inline("attachments"), "message_count")
    )
    # Safe to collect: all messages share the same files (the sheets, plus at most one file per
    # delivery folder).
    paths = [
        path
        for (path,) in message_counts_df.select("attachment_path").distinct().collect()
    ]
    joined_df = message_counts_df.join(
        F.broadcast(count_attachment_lines(messages_df.sparkSession, paths)),
        "attachment_path",
    )
    return joined_df.select(
        *message_counts_df.columns[:-1], "line_count", "message_count"
    )


def _path(output: str, report_date: date) -> str:
    return f"{output}/outbox/report_date={report_date}"


def _parse_recipients(contacts_df: DataFrame) -> DataFrame:
    line = F.concat_ws("\t", "first_name", "email_address")
    return parse_contact_lines(contacts_df.select(line.alias("line_text")))
