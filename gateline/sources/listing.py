"""List the reports in an archive folder as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import defaults, filesystem
from gateline.sources.literals import literal_table


def list_reports(
    spark: SparkSession, folder: str, prefix: str = defaults.REPORT_PREFIX
) -> DataFrame:
    """Return the path, modification time and size of ``folder`` entries starting with ``prefix``.

    Empty reports are included. A directory report has the total size of its files and the
    modification time of its latest non-empty file, falling back to that of the directory. Only
    metadata is read, and hidden files are skipped. Timestamps are in the session time zone.
    """
    entries = [
        e for e in filesystem.entries(spark, folder) if e.name.startswith(prefix)
    ]
    reports_df = literal_table(
        spark, entries, "name string, file_path string, millis bigint"
    )
    paths = [entry.path for entry in entries]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    parent_dir = paths[0].rpartition("/")[0] if paths else ""
    report_name = F.substring_index(
        F.substr("path", F.lit(len(parent_dir) + 2)), "/", 1
    )
    file_stats_df = files_df.groupBy(report_name.alias("name")).agg(
        F.max("modificationTime").alias("newest"), F.sum("length").alias("size_bytes")
    )
    modified_at = F.coalesce("newest", F.timestamp_millis("millis")).cast(
        "timestamp_ntz"
    )
    joined_df = reports_df.join(file_stats_df, "name", "left").fillna(0, "size_bytes")
    return joined_df.select("file_path", modified_at.alias("modified_at"), "size_bytes")
