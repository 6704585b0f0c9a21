"""Compare the sequence of a unit's sign-offs with the order of the stations on the line.

Rows are first aggregated to the latest sign-off time per unit and station order. A unit's *route*
is the array of those times sorted by station order. Its length is bounded by the number of
positions on the line, however often the serial was reused.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.columns import sum_if
from gateline.functions.text import is_null_or_blank
from gateline.functions.times import seconds_between
from gateline.operators import gate
from gateline.operators.cohort import (
    UNIT_KEY,
    filter_monitored_rows,
    report_rows,
    timed,
)
from gateline.operators.joins import union_all
from gateline.operators.lookup import LookupTable
from gateline.operators.ordering import exact_percentiles
from gateline.rules import Rules
from gateline.sources.schemas import ORDER, SERIAL, STATION
from gateline.workspace import materialize


def out_of_order_signoffs(status: DataFrame, rules: Rules) -> DataFrame:
    """Find station orders signed after a downstream order of the same unit.

    Each row includes how many downstream orders were signed first and the lag behind the earliest.
    """
    earliest_downstream_time = F.array_min("overtakers.signed_at")
    return _find_out_of_order_signoffs(
        _build_unit_routes(_get_rows_with_order_and_time(status, rules))
    ).select(
        *UNIT_KEY,
        ORDER,
        "signed_at",
        F.size("overtakers").cast("long").alias("overtaken_by"),
        seconds_between(earliest_downstream_time, "signed_at").alias("lag_seconds"),
    )


def gate_choice_comparison(status: DataFrame, rules: Rules) -> DataFrame:
    """For each station order, count the sign-offs that would be voided if it were the gate.

    A row can only be late relative to a downstream order that was signed before its own. Rows are
    therefore joined to those few orders rather than to every candidate gate.
    """
    signoffs = _get_rows_with_order_and_time(status, rules)
    routes = materialize(_build_unit_routes(signoffs))
    candidate_gates = routes.select(SERIAL, F.inline("route"))
    late_counts = (
        LookupTable.of_stored(status, materialize(_find_out_of_order_signoffs(routes)))
        .join(signoffs, [*UNIT_KEY, ORDER])
        .select(*UNIT_KEY, "validation_time", F.explode("overtakers").alias("gate"))
        .filter(gate.is_signed_after("gate.signed_at"))
        .groupBy(*UNIT_KEY, F.col("gate")[ORDER].alias(ORDER))
        .agg(F.count("*").alias("late_rows"))
    )
    return (
        union_all([candidate_gates, late_counts])
        .groupBy(rules.family(), F.col(ORDER).alias("gate_order"))
        .agg(
            F.count("signed_at").alias("gated_units"),
            F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_count"),
            F.count("late_rows").alias("late_units"),
        )
    )


def station_transit_times(status: DataFrame, rules: Rules) -> DataFrame:
    """Compute the exact median and p90 of the seconds between consecutive signed station orders.

    Late sign-offs are excluded. Negative durations are included and also counted separately.
    """
    gate_lookup = gate.build_gate_lookup(status, rules)
    on_time_signoffs = gate.with_late_flag(
        _get_rows_with_order_and_time(status, rules), gate_lookup, rules
    ).filter(~F.col("is_late"))
    route_window = Window.partitionBy(*UNIT_KEY).orderBy(ORDER)
    transitions = _get_latest_signoff_per_order(on_time_signoffs).select(
        rules.family(),
        F.col(ORDER).alias("from_order"),
        F.lead(ORDER).over(route_window).alias("to_order"),
        seconds_between("signed_at", F.lead("signed_at").over(route_window)).alias(
            "seconds"
        ),
    )
    return exact_percentiles(
        transitions.filter(F.col("to_order").isNotNull()),
        ["family", "from_order", "to_order"],
        "seconds",
        {"median_seconds": 50, "p90_seconds": 90},
        F.sum("frequency").alias("step_count"),
        sum_if(F.col("seconds") < 0, "frequency").alias("backward_count"),
    )


def skipped_stations_on_line(status: DataFrame, rules: Rules) -> DataFrame:
    """Find unsigned stations that in-progress units have passed, before they are reported as gaps.

    A unit is in progress while its end-of-line date is null or blank in every row, at any station.
    A unit that returned for rework has already left the line once and appears in a daily report
    instead. ``reached_order`` is the highest monitored order signed so far. ``would_be_late`` flags
    upstream stations when the gate already has a parseable sign-off time, so signing them now would
    be too late to count.
    """
    serial_window = Window.partitionBy(SERIAL)
    gate_time = F.when(gate.is_gate(rules), rules.time("validation_date"))
    in_progress = (
        status.groupBy(SERIAL, ORDER, STATION)
        .agg(
            (F.count("employee_name") > 0).alias("is_signed"),
            (F.count(gate_time) > 0).alias("is_gated"),
            F.bool_and(is_null_or_blank("unit_end_of_line_date")).alias("is_open"),
        )
        .withColumn("is_open", F.bool_and("is_open").over(serial_window))
        .filter("is_open")
    )
    progress_cols = {
        "reached_order": F.max(F.when(F.col("is_signed"), F.col(ORDER))).over(
            serial_window
        ),
        "would_be_late": gate.is_upstream(rules)
        & F.bool_or("is_gated").over(serial_window),
    }
    return (
        filter_monitored_rows(in_progress, rules)
        .withColumns(progress_cols)
        .filter(~F.col("is_signed") & (F.col(ORDER) < F.col("reached_order")))
        .select(SERIAL, ORDER, STATION, *progress_cols)
    )


def _get_rows_with_order_and_time(status: DataFrame, rules: Rules) -> DataFrame:
    """Return report rows that have both a station order and a validation time."""
    return timed(report_rows(status, rules).filter(F.col(ORDER).isNotNull()))


def _get_latest_signoff_per_order(signoffs: DataFrame) -> DataFrame:
    return signoffs.groupBy(*UNIT_KEY, ORDER).agg(
        F.max("validation_time").alias("signed_at")
    )


def _build_unit_routes(signoffs: DataFrame) -> DataFrame:
    route = F.sort_array(F.collect_list(F.struct(ORDER, "signed_at")))
    # The per-order aggregation spreads a unit's rows across partitions, so repartition by unit first.
    return (
        _get_latest_signoff_per_order(signoffs)
        .repartition(*UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(route.alias("route"))
    )


def _find_out_of_order_signoffs(routes: DataFrame) -> DataFrame:
    """Return station orders with ``overtakers``, the unit's downstream orders signed earlier."""
    earlier_downstream_signoffs = F.filter(
        "route",
        lambda signoff: (signoff[ORDER] > F.col(ORDER))
        & (signoff["signed_at"] < F.col("signed_at")),
    )
    return (
        routes.filter(F.col("route.signed_at") != F.sort_array("route.signed_at"))
        .select("*", F.inline("route"))
        .select(
            *UNIT_KEY,
            ORDER,
            "signed_at",
            earlier_downstream_signoffs.alias("overtakers"),
        )
        .filter(F.size("overtakers") > 0)
    )
