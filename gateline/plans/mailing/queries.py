"""Entry points that run the mailing jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import defaults
from gateline.concurrency import run_concurrently
from gateline.plans.mailing import attachments, contacts, outbox, reach
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def recipient_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the report's distribution list and write it as a contact file."""
    subscribers_df = contacts.recipients(
        Tables(spark, data_dir).read("email_addresses")
    )
    contacts.write_contact_file(
        subscribers_df, output or new_scratch_path(spark, "recipients")
    )
    return subscribers_df


def latest_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report in each archive folder, which is the one a mailing would attach."""
    return attachments.latest_report_per_folder(
        Tables(spark, data_dir).read("report_files")
    )


def mail_template_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every mail template for each distinct subscriber name."""
    tables = Tables(spark, data_dir)
    subscribers_df = contacts.recipients(tables.read("email_addresses"))
    return outbox.render_templates(tables.read("mail_templates"), subscribers_df)


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = defaults.REPORT_DAY,
) -> DataFrame:
    """Write one outbox message per subscription, referencing the latest report.

    No messages are generated if ``day`` has no report data.
    """
    tables = Tables(spark, data_dir)
    has_report_data, report_path = run_concurrently(
        spark,
        lambda: outbox.has_report(tables.feeds, tables.rules, day),
        lambda: attachments.latest_report_path(tables.read("report_files")),
    )
    return outbox.write_outbox(
        contacts.recipients(tables.read("email_addresses")).filter(
            F.lit(has_report_data)
        ),
        tables.read("mail_templates"),
        report_path,
        output or new_scratch_path(spark, "mailing"),
        day,
    ).accepted


def subscription_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who miss the report or receive duplicates because of data entry errors."""
    return reach.subscription_audit(Tables(spark, data_dir).read("email_addresses"))


def report_archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production days with no archived report, which indicate silently failed runs."""
    tables = Tables(spark, data_dir)
    return reach.find_archive_gaps(
        tables.read("report_files"), tables.status, tables.rules
    )
