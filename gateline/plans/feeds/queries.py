"""Entry points that run the feed data quality checks on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gateline import defaults
from gateline.plans.feeds import archive, coverage, profile, validation
from gateline.sources.schemas import FEEDS
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def feed_line_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List malformed feed lines and quarantine those that cannot be loaded."""
    lines = Tables(spark, data_dir).read("feed_lines")
    return validation.write_line_faults(
        lines, output or new_scratch_path(spark, "faults")
    )


def feed_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed is missing, empty or loaded in each delivery folder."""
    return validation.check_deliveries(Tables(spark, data_dir).read("feed_lines"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, blanks, padded and distinct values for each column of the four feeds."""
    tables = Tables(spark, data_dir)
    return profile.column_profile({feed: tables.read(feed) for feed in FEEDS})


def time_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status feed timestamps by format, showing how many are lost to nonstandard formats."""
    return profile.time_text_audit(Tables(spark, data_dir).status)


def status_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all status rows per plant by outcome: a valid sign-off, or the exclusion reason."""
    tables = Tables(spark, data_dir)
    return profile.status_row_funnel(tables.status, tables.rules)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials missing from a feed or from every report, whose open work goes unreported."""
    tables = Tables(spark, data_dir)
    return profile.reconciliation(tables.feeds, tables.rules)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured stations, checks and pins occur in the feeds, to find unused rules."""
    tables = Tables(spark, data_dir)
    return coverage.rule_coverage(tables.feeds, tables.rules)


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled names that silently fail to match a rule, with the closest configured name."""
    tables = Tables(spark, data_dir)
    return coverage.near_miss_names(tables.feeds, tables.rules)


def status_archive_by_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = defaults.REPORT_DAY,
) -> DataFrame:
    """Archive the status feed by end-of-line date and summarize each partition."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "archive")
    archived = archive.archive_status(tables.status, tables.rules, output)
    return archive.summarize_archive(archived, day)
