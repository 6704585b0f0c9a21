"""Batch and streaming readers for the Parquet tables in a data folder."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gateline import filesystem
from gateline.rules import Rules
from gateline.sources.literals import literal_table
from gateline.sources.rule_file import read_rules
from gateline.sources.schemas import FEEDS, TABLES

# Maximum on-disk size of a broadcast rule table and of a streaming micro-batch, respectively.
MAX_BROADCAST_BYTES = 1 << 20
MAX_BATCH_BYTES = 1 << 40


class UnitFeeds(NamedTuple):
    """The three feeds that describe units. The serial number is their only join key."""

    status: DataFrame
    components: DataFrame
    checklist: DataFrame

    def with_status(self, status: DataFrame) -> Self:
        """Return a copy with ``status`` replaced, typically by one filtered to certain dates."""
        return self._replace(status=status)


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with its declared schema.

    Feeds fall back to ``<folder>/<name>``, the output path of ``load_feed``.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Raises ``FileNotFoundError`` if it does not exist."""
        if filesystem.exists(self.spark, self.path(name)):
            return self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        load_path = f"{self.folder}/{name}"
        if name in FEEDS and filesystem.exists(self.spark, f"{load_path}/_SUCCESS"):
            return read_or_empty(
                self.spark, f"{load_path}/disposition=accepted", FEEDS[name]
            )
        raise FileNotFoundError(f"The table {self.path(name)} does not exist.")

    def stream(self, name: str, **options) -> DataFrame:
        """Read a table as a file stream. ``options`` are passed to Spark's file source."""
        if not filesystem.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"The table {self.path(name)} does not exist.")
        # A streaming source requires a directory or a glob; braces turn a single file into a glob.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            file_stream_reader(self.spark, **options)
            .schema(TABLES[name])
            .parquet(pattern)
        )

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, adding a broadcast hint if it is small enough on disk."""
        df = self.read(name)
        is_small = (
            filesystem.size_in_bytes(self.spark, self.path(name)) <= MAX_BROADCAST_BYTES
        )
        return F.broadcast(df) if is_small else df

    @cached_property
    def status(self) -> DataFrame:
        return self.read("unit_status")

    @cached_property
    def components(self) -> DataFrame:
        return self.read("req_comps")

    @cached_property
    def checklist(self) -> DataFrame:
        return self.read("unit_checklist_summary")

    @property
    def feeds(self) -> UnitFeeds:
        return UnitFeeds(self.status, self.components, self.checklist)

    @cached_property
    def rules(self) -> Rules:
        """Rules loaded from ``rules.toml`` if it exists, otherwise from the three rule tables."""
        rule_file = f"{self.folder}/rules.toml"
        if filesystem.exists(self.spark, rule_file):
            return read_rules(self.spark, rule_file)
        return Rules(self.lookup)


def file_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Create a file stream reader that skips no files and reads a backlog in bounded batches.

    ``maxFileAge`` is effectively disabled because a delivery may be copied in with an old
    modification time.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return spark.readStream.option("maxFileAge", "36500d").options(**options)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if nothing has been written yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not filesystem.children(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
