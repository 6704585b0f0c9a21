"""Sign-off version history (SCD Type 2), for auditing past reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.times import timestamp_literal
from gateline.plans.snapshots.changes import adjacent_snapshot_value
from gateline.plans.snapshots.timeline import SIGNOFF_KEY, signoff_states
from gateline.rules import Rules
from gateline.sinks.drafts import replacing
from gateline.sources.tables import read_or_empty


def signoff_history(snapshots: DataFrame, log: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per key and sequence of consecutive snapshots with the same state.

    A key that is removed and later reappears starts a new version. ``valid_to`` is exclusive, and
    null for versions still present in the latest snapshot.
    """
    is_new_version = ~F.col("state").eqNullSafe(
        adjacent_snapshot_value("state", SIGNOFF_KEY, -1)
    )
    cumulative_window = Window.partitionBy(*SIGNOFF_KEY).orderBy("position")
    return (
        signoff_states(snapshots, log, rules)
        .withColumn("is_new", is_new_version)
        .withColumn(
            "version_number", F.count_if("is_new").over(cumulative_window).cast("int")
        )
        .groupBy(
            *SIGNOFF_KEY,
            "version_number",
            "state.employee_name",
            "state.validation_time",
        )
        .agg(
            F.min("taken_at").alias("valid_from"),
            F.max_by("next_taken_at", "position").alias("valid_to"),
        )
    )


def write_history(history: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/signoff_history`` and return the stored table."""
    path = f"{output}/signoff_history"
    with replacing(history.sparkSession, path) as staging_path:
        history.write.parquet(staging_path)
    return read_or_empty(history.sparkSession, path, history.schema)


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    as_of_time = timestamp_literal(timestamp)
    valid_to = F.col("valid_to")
    return history.filter(
        (F.col("valid_from") <= as_of_time)
        & (valid_to.isNull() | (as_of_time < valid_to))
    )
