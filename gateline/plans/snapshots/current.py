"""Current-state table of sign-offs, retained beyond the rolling export window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.plans.snapshots import timeline
from gateline.plans.snapshots.ledger import SnapshotLedger
from gateline.plans.snapshots.timeline import SIGNOFF_KEY, SNAPSHOT_KEY
from gateline.rules import Rules
from gateline.sinks.keyed import SERIAL_BUCKET_EXPR, KeyedTable
from gateline.sinks.partitions import overwrite_partitions
from gateline.workspace import materialize

_SCHEMA = """
    unit_serial_number string, work_station_description string,
    first_seen struct<taken_at: timestamp_ntz, snapshot_id: bigint>,
    last_seen struct<taken_at: timestamp_ntz, snapshot_id: bigint>,
    state struct<validation_time: timestamp_ntz, employee_name: string>"""


def upsert_snapshots(
    snapshots: DataFrame, log: DataFrame, rules: Rules, output: str
) -> DataFrame:
    """Upsert unprocessed snapshots into ``<output>/current`` and return that table.

    Each key takes its state from the latest snapshot that contains it, even if that state is null,
    and is retained when missing from later snapshots. The merge uses only min and max, so it is
    idempotent: it can be rerun after an interruption, and snapshots may arrive out of order. Rows
    without a serial or station are quarantined in ``<output>/keyless``.
    """
    spark = snapshots.sparkSession
    table = KeyedTable(
        spark, f"{output}/current", _SCHEMA, SIGNOFF_KEY, SERIAL_BUCKET_EXPR
    )
    ledger = SnapshotLedger(spark, f"{output}/current_ledger")
    for batch in ledger.backlog(log):
        rows = batch.rows_in(snapshots)
        overwrite_partitions(
            rows.filter(~timeline.has_key()), f"{output}/keyless", SNAPSHOT_KEY
        )
        changes = _merged(_to_upsert_rows(batch.dated(rows), rules))
        versions = table.versions()
        if versions:
            changes = materialize(changes)
            changes = _merged(changes.unionByName(table.rows_for(changes)))
        table.upsert(changes, max(versions, default=-1) + 1)
        ledger.record(batch.log)

    last_snapshot_id = F.col("last_seen.snapshot_id")
    return table.read().select(
        *SIGNOFF_KEY,
        "state.employee_name",
        "state.validation_time",
        F.col("first_seen.snapshot_id").alias("first_snapshot_id"),
        last_snapshot_id.alias("last_snapshot_id"),
        last_snapshot_id.eqNullSafe(ledger.newest_id()).alias("in_latest"),
    )


def _to_upsert_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Project rows with a non-null key onto the target table schema, without deduplicating."""
    return rows.filter(timeline.has_key()).select(
        *SIGNOFF_KEY,
        timeline.snapshot_sort_key().alias("first_seen"),
        timeline.snapshot_sort_key().alias("last_seen"),
        timeline.signoff_state(rules).alias("state"),
    )


def _merged(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*SIGNOFF_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", "state")).alias("newest"),
        )
        .select(*SIGNOFF_KEY, "first_seen", "newest.*")
    )
