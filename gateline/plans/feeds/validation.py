"""Validation of raw feed lines, given as rows of ``folder``, ``file_name`` and ``line_text``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gateline.functions.text import is_blank
from gateline.sinks.quarantine import write_with_quarantine
from gateline.sources import delimited
from gateline.sources.deliveries import feed_file
from gateline.sources.schemas import FEEDS

_FEED_FILES = [feed_file(feed) for feed in FEEDS]


def line_faults(lines_df: DataFrame) -> DataFrame:
    """Return the feed lines that fail schema validation, with the first ``fault`` of each.

    ``rejected`` lines are not loaded. The rest are loaded with nulls for missing or unparseable
    fields.
    """
    feed_lines_df = lines_df.filter(
        F.col("file_name").isin(_FEED_FILES) & ~is_blank("line_text")
    )
    validated_df = delimited.split_lines(feed_lines_df).select(
        *lines_df.columns,
        _with_feed_schema(delimited.fault).alias("fault"),
        F.array_size("fields").alias("field_count"),
        _is_rejected().alias("rejected"),
    )
    return validated_df.filter(F.col("fault").isNotNull())


def write_line_faults(lines_df: DataFrame, output: str) -> DataFrame:
    """Write the invalid lines to ``<output>/line_faults``, quarantining the rejected ones."""
    result = write_with_quarantine(
        line_faults(lines_df), F.col("rejected"), f"{output}/line_faults"
    )
    return result.accepted.unionByName(result.quarantined)


def check_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the delivery state and line counts for each folder and feed file.

    The state is ``missing``, ``empty`` or ``loaded``.
    """
    is_feed = F.col("file_name").isin(_FEED_FILES)
    is_blank_line = is_blank("line_text")
    counts = F.struct(
        F.count("*").alias("line_count"),
        F.count_if(is_blank_line).alias("blank_count"),
        F.count_if(_is_rejected()).alias("rejected_count"),
    )
    # Non-feed files are only needed to detect their folder, so group them under an empty name.
    folder_counts_df = (
        delimited.split_lines(lines_df)
        .groupBy(
            "folder", F.when(is_feed, F.col("file_name")).otherwise("").alias("name")
        )
        .agg(counts.alias("counts"))
        .groupBy("folder")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "counts"))).alias(
                "files"
            )
        )
        .withColumn("file_name", F.explode(F.lit(_FEED_FILES)))
    )
    line_count, blank_count, rejected_count = (
        F.coalesce(F.try_element_at("files", "file_name")[name], F.lit(0)).alias(name)
        for name in ("line_count", "blank_count", "rejected_count")
    )
    row_count = line_count - blank_count - rejected_count
    state = (
        F.when(line_count == 0, "missing")
        .when(row_count == 0, "empty")
        .otherwise("loaded")
    )
    return folder_counts_df.select(
        "folder",
        "file_name",
        state.alias("delivery_state"),
        line_count,
        blank_count,
        rejected_count,
        row_count.alias("row_count"),
    )


def _with_feed_schema(build_expr: Callable[[StructType], Column | int]) -> Column:
    """Evaluate an expression with the schema of the feed that the line belongs to."""
    return F.coalesce(
        *(
            F.when(F.col("file_name") == feed_file(feed), build_expr(schema))
            for feed, schema in FEEDS.items()
        )
    )


def _is_rejected() -> Column:
    return delimited.rejection_reason(_with_feed_schema(len)).isNotNull()
