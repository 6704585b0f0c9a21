"""Distribution lists and contact files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import defaults
from gateline.functions.columns import evaluate_once
from gateline.functions.text import title_case, tokens
from gateline.sinks.drafts import replacing
from gateline.sinks.quarantine import QuarantineSplit, write_with_quarantine
from gateline.sources.delimited import is_undecodable
from gateline.sources.deliveries import Deliveries


def is_subscription(report_code: str) -> Column:
    """Check that a row matches ``report_code`` exactly and has a non-null plant and address."""
    is_complete = F.col("plant").isNotNull() & F.col("email_address").isNotNull()
    return (F.col("report_code") == report_code) & is_complete


def recipients(
    addresses_df: DataFrame, report_code: str = defaults.REPORT_CODE
) -> DataFrame:
    """Return a report's subscribers, without deduplicating or trimming whitespace.

    ``first_name`` is the part of the email address before the first dot.
    """
    first_name = F.substring_index("email_address", ".", 1).alias("first_name")
    return addresses_df.filter(is_subscription(report_code)).select(
        first_name, "email_address"
    )


def write_contact_file(contacts: DataFrame, output: str) -> None:
    """Overwrite the headerless, tab-separated UTF-8 contact list in the folder ``output``."""
    with replacing(
        contacts.sparkSession, f"{output}/{defaults.CONTACT_FILE}"
    ) as staging_path:
        contacts.select("first_name", "email_address").write.csv(
            staging_path,
            sep="\t",
            encoding="UTF-8",
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def parse_contact_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two tokens of ``line_text`` into ``first_name`` and ``email_address``.

    ``greeting_name`` is the name in title case. Lines with fewer than two tokens get a null
    address.
    """
    tokenized_df = lines.withColumn("words", evaluate_once(tokens("line_text")))
    first_name = F.get("words", 0)
    email_address = F.get("words", 1)
    return tokenized_df.withColumns(
        {
            "first_name": first_name,
            "email_address": email_address,
            "greeting_name": title_case(first_name),
        }
    ).drop("words")


def load_contact_files(
    spark: SparkSession, folders: Sequence[str], output: str, missing_ok: bool = False
) -> QuarantineSplit:
    """Load the folders' contact files into ``<output>/contacts``.

    Lines with fewer than two tokens or invalid UTF-8 are quarantined. Unless ``missing_ok`` is set,
    at least one folder must contain the file.
    """
    deliveries = Deliveries(spark, folders, encoding="UTF-8")
    if not missing_ok:
        deliveries.require(defaults.CONTACT_FILE)
    parsed_df = parse_contact_lines(deliveries.lines(defaults.CONTACT_FILE))
    is_invalid = F.col("email_address").isNull() | is_undecodable()
    result = write_with_quarantine(parsed_df, is_invalid, f"{output}/contacts")
    return QuarantineSplit(
        result.accepted.select(
            "folder", "first_name", "email_address", "greeting_name"
        ),
        result.quarantined.select("folder", "line_text"),
    )
