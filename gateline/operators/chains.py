"""Sessionization of events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.times import epoch_seconds, seconds_between
from gateline.operators.lookup import LookupTable
from gateline.workspace import materialize


def sessionize(
    events: DataFrame, key: str, timestamp_col: str, max_pause: int, min_rows: int = 1
) -> DataFrame:
    """Return events in sessions of at least ``min_rows`` rows, with a per-key ``chain`` session ID.

    A gap of more than ``max_pause`` seconds starts a new session. Events are pre-aggregated into
    time buckets of that length, which cannot contain a session boundary. Only buckets are sorted
    per key, so the work for a hot key is bounded by its time span rather than its event count.
    """
    events = events.withColumn(
        "_slot", F.floor(epoch_seconds(timestamp_col) / max_pause)
    )
    time_buckets = events.groupBy(key, "_slot").agg(
        F.min(timestamp_col).alias("first"),
        F.max(timestamp_col).alias("last"),
        F.count("*").alias("rows"),
    )
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    gap_seconds = seconds_between(F.lag("last").over(bucket_window), "first")
    sessions = (
        time_buckets.withColumn("breaks", gap_seconds > max_pause)
        .withColumn("chain", F.count_if("breaks").over(bucket_window))
        .withColumn("rows", F.sum("rows").over(Window.partitionBy(key, "chain")))
        .filter(F.col("rows") >= min_rows)
        .select(key, "_slot", "chain")
    )
    lookup = LookupTable.of_stored(events, materialize(sessions), key)
    return lookup.join(events, [key, "_slot"]).drop("_slot")
