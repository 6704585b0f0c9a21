"""Daily throughput and backlog metrics for the assembly line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.columns import is_true
from gateline.rules import Rules
from gateline.sources.schemas import SERIAL

_EVENT_DATE_COLUMNS = {
    "started": "unit_set_date",
    "left": "unit_end_of_line_date",
    "completed": "unit_complete_date",
}
# Maps each backlog column to its (entry event, exit event).
_BACKLOG_EVENTS = {
    "on_line_count": ("started", "left"),
    "awaiting_count": ("left", "completed"),
}


def compute_line_flow(status_df: DataFrame, rules: Rules) -> DataFrame:
    """Compute daily event counts and end-of-day backlogs per plant and family.

    Only days with at least one event are returned. Each unit is assigned to its minimum plant code,
    and each event is dated by its earliest parseable timestamp. A unit whose events are out of
    order is excluded from the backlog between those events.
    """
    # Timestamp strings mostly repeat across a unit's rows, so deduplicate before parsing.
    raw_df = (
        status_df.dropna(subset=SERIAL)
        .select(SERIAL, "plant_code", *_EVENT_DATE_COLUMNS.values())
        .distinct()
    )
    units_df = raw_df.groupBy(SERIAL).agg(
        F.min("plant_code").alias("plant_code"),
        *(
            F.min(rules.time(column)).cast("date").alias(event)
            for event, column in _EVENT_DATE_COLUMNS.items()
        ),
    )
    event_dates = F.array_distinct(F.array_compact(F.array(*_EVENT_DATE_COLUMNS)))
    daily_df = (
        units_df.withColumn("flow_date", F.explode(event_dates))
        .groupBy("plant_code", rules.family(), "flow_date")
        .agg(
            *(
                F.count_if(_occurs_on_flow_date(event)).alias(f"{event}_count")
                for event in _EVENT_DATE_COLUMNS
            ),
            *(
                _backlog_delta(*events).alias(name)
                for name, events in _BACKLOG_EVENTS.items()
            ),
        )
    )
    cumulative_window = Window.partitionBy("plant_code", "family").orderBy("flow_date")
    return daily_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _BACKLOG_EVENTS}
    )


def _occurs_on_flow_date(event: str) -> Column:
    return F.col(event) == F.col("flow_date")


def _backlog_delta(entry_event: str, exit_event: str) -> Column:
    """Return an aggregate expression for the daily net change in the backlog between two events."""
    is_queued = F.col(entry_event).isNotNull() & ~is_true(
        F.col(exit_event) <= F.col(entry_event)
    )
    return F.count_if(is_queued & _occurs_on_flow_date(entry_event)) - F.count_if(
        is_queued & _occurs_on_flow_date(exit_event)
    )
