"""Change detection between consecutive snapshots.

All window functions here run after an aggregation, so each window partition has at most one row
per snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.times import seconds_between
from gateline.operators import cells, gate
from gateline.operators.cohort import UNIT_KEY, report_rows, timed
from gateline.operators.lookup import LookupTable
from gateline.plans.snapshots.timeline import (
    SIGNOFF_KEY,
    SNAPSHOT_KEY,
    join_timeline,
    signoff_states,
)
from gateline.rules import Rules
from gateline.sources.schemas import ORDER, STATION


def adjacent_snapshot_value(
    column: str, key_columns: tuple[str, ...], offset: int
) -> Column:
    """Return the key's value in the next (+1) or previous (-1) snapshot, or null if absent."""
    window = Window.partitionBy(*key_columns).orderBy("position")
    is_adjacent = F.lead("position", offset).over(window) == F.col("position") + offset
    return F.when(is_adjacent, F.lead(column, offset).over(window))


def snapshot_changes(snapshots: DataFrame, log: DataFrame, rules: Rules) -> DataFrame:
    """Return keys added, removed, signed, withdrawn or altered since the previous snapshot."""
    states = signoff_states(snapshots, log, rules).withColumns(
        {
            "before": adjacent_snapshot_value("state", SIGNOFF_KEY, -1),
            "after": adjacent_snapshot_value("state", SIGNOFF_KEY, +1),
        }
    )

    def build_change_struct(id_column: str, old_column: str, new_column: str) -> Column:
        return F.expr(
            f"struct({id_column} AS id, {old_column} AS old, {new_column} AS new)"
        )

    # A removed key has no row in the next snapshot, so emit the removal from its preceding row.
    is_changed = (F.col("position") > 1) & ~F.col("state").eqNullSafe(F.col("before"))
    is_removed_next = F.col("next_snapshot_id").isNotNull() & F.col("after").isNull()
    change_events = F.array(
        F.when(is_changed, build_change_struct("snapshot_id", "before", "state")),
        F.when(
            is_removed_next, build_change_struct("next_snapshot_id", "state", "after")
        ),
    )
    changes = states.select(*SIGNOFF_KEY, F.inline(change_events)).filter(
        F.col("id").isNotNull()
    )

    was_signed, is_signed = (
        F.col(f"{side}.employee_name").isNotNull() for side in ("old", "new")
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~was_signed & is_signed, "signed")
        .when(was_signed & ~is_signed, "withdrawn")
        .otherwise("altered")
    )
    return changes.select(
        F.col("id").alias("snapshot_id"),
        *SIGNOFF_KEY,
        change_kind.alias("change_kind"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("employee_name", "validation_time")
        ),
    )


def late_verdict_retractions(
    snapshots: DataFrame, log: DataFrame, rules: Rules
) -> DataFrame:
    """Return sign-offs that are late in one snapshot and present but no longer late in the next.

    This only happens when a gate time moves later or is removed. Such changes are rare, so they
    are identified first and only the sign-offs they affect are compared.
    """
    gate_times = join_timeline(
        gate.compute_gate_times(snapshots, rules, SNAPSHOT_KEY), log
    )
    old_time = F.col("old_gate_time")
    new_time = F.col("new_gate_time")
    gate_changes = (
        gate_times.withColumn(
            "new_gate_time", adjacent_snapshot_value("gate_time", UNIT_KEY, +1)
        )
        .withColumnRenamed("gate_time", "old_gate_time")
        .filter(
            F.col("next_snapshot_id").isNotNull()
            & (new_time.isNull() | (new_time > old_time))
        )
        .withColumn(
            "snapshot_id", F.explode(F.array("snapshot_id", "next_snapshot_id"))
        )
    )
    upstream_rows = timed(report_rows(snapshots, rules).filter(gate.is_upstream(rules)))
    signoff_columns = (*UNIT_KEY, ORDER, STATION, "validation_time")
    return (
        LookupTable.for_feed(snapshots, gate_changes)
        .join(upstream_rows, [*SNAPSHOT_KEY, *UNIT_KEY])
        .filter(
            gate.is_signed_after("old_gate_time")
            & ~gate.is_signed_after("new_gate_time")
        )
        .groupBy("next_snapshot_id", *signoff_columns, old_time, new_time)
        .agg((F.min("snapshot_id") != F.max("snapshot_id")).alias("in_both"))
        .filter("in_both")
        .select(
            F.col("next_snapshot_id").alias("snapshot_id"),
            *signoff_columns,
            old_time,
            new_time,
        )
    )


def gap_closure_times(snapshots: DataFrame, log: DataFrame, rules: Rules) -> DataFrame:
    """Return when each station gap first opened and closed. Removing a cell does not close it."""
    cell_key = ("report_date", "family", "item_order", "item_label", "unit_label")
    marks = cells.build_station_marks(
        gate.get_audited_rows(snapshots, rules, SNAPSHOT_KEY), SNAPSHOT_KEY
    )
    cell_history = join_timeline(
        cells.build_label_cells(marks, rules, SNAPSHOT_KEY), log
    )
    is_gap = cells.is_gap()
    first_gap_position = F.min(F.when(is_gap, F.col("position"))).over(
        Window.partitionBy(*cell_key)
    )
    is_closed = ~is_gap & (F.col("position") > F.col("first_gap"))
    opened_at = F.min(F.when(is_gap, F.col("taken_at")))
    closed_at = F.min(F.when(is_closed, F.col("taken_at")))
    return (
        cell_history.withColumn("first_gap", first_gap_position)
        .filter(F.col("first_gap").isNotNull())
        .groupBy(*cell_key)
        .agg(
            opened_at.alias("opened_at"),
            closed_at.alias("closed_at"),
            seconds_between(opened_at, closed_at).alias("open_seconds"),
            F.count_if(is_gap).alias("gap_snapshots"),
        )
    )
