"""Snapshot ordering and per-snapshot sign-off state for each unit and station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.operators.lookup import join_low_cardinality
from gateline.rules import Rules
from gateline.sources.schemas import SERIAL, STATION

SNAPSHOT_KEY = ("snapshot_id",)
SIGNOFF_KEY = (SERIAL, STATION)


def filter_complete_snapshots(log: DataFrame) -> DataFrame:
    """Return the snapshots that have fully arrived."""
    return log.filter(F.col("arrived_at").isNotNull()).select("snapshot_id", "taken_at")


def snapshot_sort_key() -> Column:
    """Return a sort key that orders snapshots from oldest to newest."""
    return F.struct("taken_at", "snapshot_id")


def join_timeline(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Filter to rows from complete snapshots and add each snapshot's position in the timeline.

    ``position`` is 1-based. ``next_snapshot_id`` and ``next_taken_at`` are null for the latest one.
    """
    # The log has only a few rows per day, so a single-partition window is acceptable.
    window = Window.orderBy(snapshot_sort_key())
    timeline = filter_complete_snapshots(log).withColumns(
        {
            "position": F.row_number().over(window),
            "next_snapshot_id": F.lead("snapshot_id").over(window),
            "next_taken_at": F.lead("taken_at").over(window),
        }
    )
    return join_low_cardinality(rows, timeline, SNAPSHOT_KEY)


def has_key() -> Column:
    return F.col(SERIAL).isNotNull() & F.col(STATION).isNotNull()


def signoff_state(rules: Rules) -> Column:
    """Return a struct of validation time and signer. Deduplication keeps the maximum per key."""
    return F.struct(
        rules.time("validation_date").alias("validation_time"), "employee_name"
    )


def signoff_states(snapshots: DataFrame, log: DataFrame, rules: Rules) -> DataFrame:
    """Return one ``state`` per serial, station and complete snapshot, including unmonitored rows."""
    states = (
        snapshots.filter(has_key())
        .withColumn("state", signoff_state(rules))
        .groupBy(*SIGNOFF_KEY, *SNAPSHOT_KEY)
        .agg(F.max("state").alias("state"))
    )
    return join_timeline(states, log)
