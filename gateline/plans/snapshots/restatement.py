"""Tables partitioned by report date, each day computed from the latest snapshot that covers it."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.operators.cohort import report_rows, with_parsed_timestamps
from gateline.operators.gate import late_rows
from gateline.plans.snapshots.ledger import SnapshotLedger
from gateline.plans.snapshots.timeline import snapshot_sort_key
from gateline.rules import Rules
from gateline.sinks.partitions import overwrite_day_partitions
from gateline.sources.literals import literal_table
from gateline.sources.schemas import CLOCK_NUMBER, SERIAL, STATION
from gateline.sources.tables import read_or_empty
from gateline.workspace import materialize

_AUDIT_DETAIL_COLUMNS = (
    SERIAL,
    STATION,
    CLOCK_NUMBER,
    "employee_name",
    "validation_time",
    "gate_time",
)
_AUDIT_SCHEMA = """
    report_date date, snapshot_id bigint, unit_serial_number string,
    work_station_description string, employee_clock_number string, employee_name string,
    validation_time timestamp_ntz, gate_time timestamp_ntz"""


def build_snapshot_lookup(
    spark: SparkSession, snapshot_by_day: Mapping[date, int | None]
) -> DataFrame:
    """Build a date-to-snapshot lookup table, broadcast because it has at most one row per day."""
    schema = "report_date date, snapshot_id bigint"
    return F.broadcast(literal_table(spark, snapshot_by_day.items(), schema))


def select_status_by_day(
    snapshots: DataFrame, rules: Rules, snapshot_by_day: Mapping[date, int | None]
) -> DataFrame:
    """Return a status feed with each day's rows taken from its snapshot in ``snapshot_by_day``."""
    rows = with_parsed_timestamps(
        snapshots.filter(F.col("snapshot_id").isin(set(snapshot_by_day.values()))),
        rules,
    )
    lookup = build_snapshot_lookup(snapshots.sparkSession, snapshot_by_day)
    return rows.join(lookup, lookup.columns, "left_semi")


def covered_days(snapshots: DataFrame, log: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per log entry and cohort ``report_date``, which is null if it has no cohort."""
    days = report_rows(snapshots, rules).select("snapshot_id", "report_date").distinct()
    return log.join(days, "snapshot_id", "left")


def restate_days(
    snapshots: DataFrame,
    coverage: DataFrame,
    rules: Rules,
    transform: Callable[[DataFrame, Rules], DataFrame],
    path: str,
    ledger: SnapshotLedger,
) -> None:
    """Recompute each day for which a new snapshot supersedes all previously processed ones.

    ``coverage`` holds the ``snapshot_id`` and ``taken_at`` of the new snapshots, with one row per
    ``report_date`` they cover. Snapshots superseded within the same call are skipped. If
    ``transform`` returns no rows for a day, that day's partition is cleared.
    """
    candidates = coverage.withColumn("is_new", F.lit(True)).unionByName(
        ledger.entries().withColumn("is_new", F.lit(False))
    )
    latest_snapshots = (
        candidates.filter(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            F.max_by(F.when(F.col("is_new"), F.col("snapshot_id")), snapshot_sort_key())
        )
    )
    # Safe to collect: one row per calendar day.
    snapshot_by_day = dict(latest_snapshots.dropna().collect())
    if snapshot_by_day:
        rows = transform(select_status_by_day(snapshots, rules, snapshot_by_day), rules)
        rows_with_snapshot_id = rows.join(
            build_snapshot_lookup(rows.sparkSession, snapshot_by_day), "report_date"
        )
        overwrite_day_partitions(
            rows_with_snapshot_id, path, covered=lambda day: day in snapshot_by_day
        )
    ledger.record(coverage)


def restate_late_audit(
    snapshots: DataFrame, log: DataFrame, rules: Rules, output: str
) -> DataFrame:
    """Apply new snapshots to the audit table in ``<output>/late_audit`` and return it.

    A snapshot covers every day for which it has a cohort and overwrites that day's late rows,
    even if it has no late rows itself.
    """
    spark = snapshots.sparkSession
    path = f"{output}/late_audit"
    ledger = SnapshotLedger(spark, f"{output}/late_audit_ledger")
    for batch in ledger.backlog(log):
        coverage = materialize(covered_days(batch.rows_in(snapshots), batch.log, rules))
        restate_days(snapshots, coverage, rules, _build_late_audit, path, ledger)
    return read_or_empty(spark, path, _AUDIT_SCHEMA)


def _build_late_audit(status: DataFrame, rules: Rules) -> DataFrame:
    return late_rows(status, rules).select("report_date", *_AUDIT_DETAIL_COLUMNS)
