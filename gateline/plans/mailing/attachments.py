"""Discovery of the files to attach to report emails.

File listings have the columns ``file_path``, ``modified_at`` and ``size_bytes``. The latest report
is chosen by modification time, regardless of the timestamp in its name. Ties are broken by path,
descending.
"""

import logging
from collections.abc import Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import defaults, filesystem
from gateline.functions.times import DATE_ONLY
from gateline.operators.joins import union_all
from gateline.sources.deliveries import Deliveries
from gateline.sources.literals import literal_table

logger = logging.getLogger(__name__)


class Attachment(NamedTuple):
    """A file attached to a report email.

    ``source_name`` is the sheet name for a published ``sheet``, or the delivery folder name for a
    ``details`` file.
    """

    kind: str
    source_name: str
    path: str


def find_details_files(deliveries: Deliveries) -> list[Attachment]:
    """Return the delivered checklist details files as attachments, without reading them.

    Logs a warning for each folder where the file is missing.
    """
    file_name = deliveries.prefix + defaults.DETAILS_FILE
    details_folders = deliveries.folders_with(defaults.DETAILS_FILE)
    for folder in sorted(set(deliveries.folders) - set(details_folders)):
        logger.warning("%s has no %s.", folder, file_name)
    paths = (
        filesystem.get_absolute_path(deliveries.spark, f"{folder}/{file_name}")
        for folder in details_folders
    )
    return [
        Attachment("details", PurePosixPath(path).parent.name, path) for path in paths
    ]


def count_attachment_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``line_count`` of each ``attachment_path``, including blank lines."""
    empty_df = literal_table(spark, [], "attachment_path string, line_count bigint")
    count_dfs = (spark.read.text(path).agg(F.lit(path), F.count("*")) for path in paths)
    return union_all([empty_df, *(df.toDF(*empty_df.columns) for df in count_dfs)])


def file_folder() -> Column:
    """Extract the parent folder from ``file_path``, or an empty string if it has no slash."""
    return F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")


def named_day(prefix: str = defaults.REPORT_PREFIX) -> Column:
    """Parse the run date from a report's file name, returning null for any other file."""
    name_pattern = rf"\A\Q{prefix}\E(\d{{4}}-\d\d-\d\d)_\d\d_\d\d"
    return DATE_ONLY.read(F.regexp_extract(_file_name(), name_pattern, 1)).cast("date")


def latest_report_per_folder(
    files_df: DataFrame, prefix: str = defaults.REPORT_PREFIX
) -> DataFrame:
    """Return each folder's file count, report count and latest report, if any."""
    return (
        files_df.groupBy(file_folder())
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(_is_report(prefix)).alias("report_count"),
            _latest_report(prefix).alias("newest"),
        )
        .select(
            "folder",
            "file_count",
            "report_count",
            "newest.file_path",
            "newest.modified_at",
            "newest.size_bytes",
        )
    )


def latest_report_path(
    files_df: DataFrame, prefix: str = defaults.REPORT_PREFIX
) -> str | None:
    """Return the path of the latest report across all folders, or None if there are no reports."""
    return files_df.agg(_latest_report(prefix)["file_path"]).first()[0]


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def _is_report(prefix: str) -> Column:
    return _file_name().startswith(prefix)


def _latest_report(prefix: str) -> Column:
    return F.max(
        F.when(_is_report(prefix), F.struct("modified_at", "file_path", "size_bytes"))
    )
