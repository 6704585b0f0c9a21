"""Read text files in delivery folders as rows of ``folder``, ``file_name`` and ``line_text``.

A delivered file may also be a directory of the same name with any number of part files. ``folder``
is the base name of the delivery folder. In UTF-8 files, invalid bytes are decoded as the
replacement character, which load jobs use to detect and quarantine the line.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import filesystem
from gateline.operators.joins import union_all
from gateline.sources.literals import literal_table
from gateline.sources.schemas import FEEDS
from gateline.sources.tables import file_stream_reader

FEED_ENCODING = "ISO-8859-1"
_LINES_SCHEMA = "folder string, file_name string, line_text string"


class MissingFileError(FileNotFoundError):
    """Raised when a required file is not found in any delivery folder."""


def feed_file(feed: str) -> str:
    """Return the file name for a feed."""
    return f"{feed}.txt"


@dataclass(frozen=True)
class Deliveries:
    """Reader for a set of delivery folders. ``prefix`` is prepended to every file name."""

    spark: SparkSession
    folders: Sequence[str]
    prefix: str = ""
    encoding: str = FEED_ENCODING

    def folders_with(self, file_name: str) -> list[str]:
        name = self.prefix + file_name
        return [
            path
            for path in self.folders
            if filesystem.exists(self.spark, f"{path}/{name}")
        ]

    def require(self, *file_names: str) -> None:
        """Raise ``MissingFileError`` unless each file exists in at least one folder."""
        if missing := [
            self.prefix + name for name in file_names if not self.folders_with(name)
        ]:
            raise MissingFileError(
                f"{', '.join(missing)} not found in {', '.join(self.folders)}."
            )

    def lines(self, file_name: str) -> DataFrame:
        """Read the lines of ``file_name`` from every folder that contains it."""
        name = self.prefix + file_name
        paths = [f"{folder}/{name}" for folder in self.folders_with(file_name)]
        if not paths:
            return literal_table(self.spark, [], _LINES_SCHEMA)
        return _decode_lines(self.spark.read.text(paths), file_name, self.encoding)

    def feed_lines(self) -> DataFrame:
        """Read all four feeds, adding a placeholder row per folder so that empty folders appear."""
        placeholders = [(PurePosixPath(folder).name, "", "") for folder in self.folders]
        feed_dfs = (self.lines(feed_file(feed)) for feed in FEEDS)
        return union_all(
            [literal_table(self.spark, placeholders, _LINES_SCHEMA), *feed_dfs]
        )


def stream_lines(
    spark: SparkSession,
    landing_dir: str,
    file_name: str,
    encoding: str = FEED_ENCODING,
    **options,
) -> DataFrame:
    """Stream lines from ``<landing_dir>/<folder>/<file_name>`` as folders and part files arrive.

    ``options`` are passed to Spark's file source.
    """
    raw_df = file_stream_reader(spark, **options).text(f"{landing_dir}/*/{file_name}")
    return _decode_lines(raw_df, file_name, encoding)


def _decode_lines(raw_df: DataFrame, file_name: str, encoding: str) -> DataFrame:
    # The text source passes bytes through unchanged, so files stay splittable in any encoding
    # with ASCII-compatible line endings.
    if codecs.lookup(encoding).name == "utf-8":
        text = F.make_valid_utf8("value")
    else:
        text = F.decode(F.col("value").cast("binary"), encoding)
    return raw_df.select(
        _delivery_folder(file_name).alias("folder"),
        F.lit(file_name).alias("file_name"),
        text.alias("line_text"),
    )


def _delivery_folder(file_name: str) -> Column:
    """Return the name of the source file's parent directory, or its grandparent for part files."""
    is_part_file = ~F.col("_metadata.file_path").endswith(file_name)
    parent, grandparent = (
        F.substring_index("_metadata.file_path", "/", -n) for n in (2, 3)
    )
    name = F.substring_index(
        F.when(is_part_file, grandparent).otherwise(parent), "/", 1
    )
    # The path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
