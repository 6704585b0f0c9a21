"""Report delivery audits: invalid subscriptions and days with a missing report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline import defaults
from gateline.functions.text import NON_WHITESPACE, is_blank, stripped
from gateline.operators.cohort import build_cohort
from gateline.operators.lookup import cross_join_small_table
from gateline.plans.mailing.attachments import file_folder, named_day
from gateline.plans.mailing.contacts import is_subscription
from gateline.rules import Rules
from gateline.workspace import materialize

_EMAIL_TOKEN_PATTERN = rf"[{NON_WHITESPACE}&&[^@.]]++"
_EMAIL_PATTERN = rf"\A{_EMAIL_TOKEN_PATTERN}(?:\.{_EMAIL_TOKEN_PATTERN})*+@{_EMAIL_TOKEN_PATTERN}(?:\.{_EMAIL_TOKEN_PATTERN})++\z"


def subscription_audit(
    addresses_df: DataFrame, report_code: str = defaults.REPORT_CODE
) -> DataFrame:
    """Find mailboxes that should receive exactly one copy of the report but do not.

    Unlike the mailing job, the audit normalises the case and surrounding whitespace of addresses
    and report codes. ``finding`` is the first that applies of ``never_listed`` (every entry has a
    mistyped code or a null plant), ``malformed`` (not of the form ``name@host.domain``) and
    ``listed_repeatedly``.
    """
    matches_report_code = F.upper(stripped("report_code")) == report_code.upper()
    listed_count = F.col("listed_count")
    finding = (
        F.when(listed_count == 0, "never_listed")
        .when(~F.col("mailbox").rlike(_EMAIL_PATTERN), "malformed")
        .when(listed_count > 1, "listed_repeatedly")
    )
    return (
        addresses_df.filter(matches_report_code & ~is_blank("email_address"))
        .groupBy(F.lower(stripped("email_address")).alias("mailbox"))
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(is_subscription(report_code)).alias("listed_count"),
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )


def find_archive_gaps(
    files_df: DataFrame,
    status_df: DataFrame,
    rules: Rules,
    prefix: str = defaults.REPORT_PREFIX,
) -> DataFrame:
    """Find production days for which an archive folder has no report.

    A folder is expected to have a report for every production day after its first report, through
    the latest production day. A folder with no reports is flagged for every production day. Report
    dates are parsed from file names, and empty files are ignored. ``unit_count`` is the number of
    units that left the line that day, and ``last_report_date`` is the date of the folder's previous
    report, if any.
    """
    # The report date sets and the production table stay small: at most one entry per calendar day.
    report_dates_df = files_df.groupBy(file_folder()).agg(
        F.collect_set(F.when(F.col("size_bytes") > 0, named_day(prefix))).alias(
            "reported"
        )
    )
    production_df = (
        build_cohort(status_df, rules)
        .groupBy("report_date")
        .agg(F.count("*").alias("unit_count"))
    )
    report_date = F.col("report_date")
    return (
        cross_join_small_table(report_dates_df, materialize(production_df))
        .withColumn(
            "last_report_date",
            F.array_max(
                F.filter("reported", lambda file_date: file_date <= report_date)
            ),
        )
        .filter((F.col("last_report_date") < report_date) | (F.size("reported") == 0))
        .select("folder", "report_date", "unit_count", "last_report_date")
    )
