"""Ingest delivered feed files into typed tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.concurrency import run_concurrently
from gateline.operators.joins import union_all
from gateline.sinks.quarantine import write_with_quarantine
from gateline.sources.delimited import parse_lines
from gateline.sources.deliveries import Deliveries, feed_file
from gateline.sources.schemas import FEEDS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoad:
    """Result of a feed load: typed ``rows``, quarantined lines and folders missing the file."""

    feed: str
    rows: DataFrame
    quarantine: DataFrame
    missing_from: tuple[str, ...]


def load_feed(
    deliveries: Deliveries, feed: str, output: str, missing_ok: bool = False
) -> FeedLoad:
    """Load one feed from all delivery folders, overwriting ``<output>/<feed>``.

    Folders missing the file are logged and skipped. If no folder has it, the load fails unless
    ``missing_ok`` is set, in which case the result is an empty table with the full schema.
    """
    file_name, schema = feed_file(feed), FEEDS[feed]
    if not missing_ok:
        deliveries.require(file_name)
    folders_with_file = set(deliveries.folders_with(file_name))
    missing_from = tuple(
        folder for folder in deliveries.folders if folder not in folders_with_file
    )
    for folder in missing_from:
        logger.warning("%s has no %s%s.", folder, deliveries.prefix, file_name)

    parsed = parse_lines(deliveries.lines(file_name), schema)
    write_result = write_with_quarantine(
        parsed, F.col("reason").isNotNull(), f"{output}/{feed}"
    )
    return FeedLoad(
        feed,
        write_result.accepted.select("folder", *schema.names),
        write_result.quarantined.select("folder", "line_text", "reason"),
        missing_from,
    )


def load_feeds(deliveries: Deliveries, output: str) -> list[FeedLoad]:
    """Load all four feeds into ``output`` for ``Tables`` to read. Fail early if any is missing."""
    deliveries.require(*map(feed_file, FEEDS))
    load_tasks = (partial(load_feed, deliveries, feed, output) for feed in FEEDS)
    return run_concurrently(deliveries.spark, *load_tasks)


def summarize_loads(loads: Iterable[FeedLoad]) -> DataFrame:
    """Return accepted and rejected line counts for each load, including empty loads."""
    return union_all(
        load.rows.select(F.lit(True).alias("accepted"))
        .union(load.quarantine.select(F.lit(False)))
        .agg(
            F.lit(load.feed).alias("feed_name"),
            F.count_if("accepted").alias("row_count"),
            F.count_if(~F.col("accepted")).alias("rejected_count"),
        )
        for load in loads
    )
