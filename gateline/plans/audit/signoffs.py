"""Audits for duplicate, incomplete, rushed or frequently late sign-offs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import is_true, evaluate_once
from gateline.functions.text import is_blank, is_null_or_blank
from gateline.operators import gate
from gateline.operators.chains import sessionize
from gateline.operators.cohort import UNIT_KEY, report_rows, timed
from gateline.rules import Rules
from gateline.sources.schemas import CLOCK_NUMBER, ORDER, SERIAL, STATION

# Burst thresholds: the minimum sign-off count and the maximum gap between consecutive sign-offs.
MIN_BURST_SIZE = 5
MAX_BURST_GAP_SECONDS = 60


def repeated_signoffs(status: DataFrame, rules: Rules) -> DataFrame:
    """Find stations with multiple valid sign-offs, which lower the percentage but are not gaps."""
    station_key = (*UNIT_KEY, ORDER, STATION)
    return (
        _filter_valid_signoffs(gate.get_audited_rows(status, rules))
        .groupBy(*station_key)
        .agg(
            F.count("*").alias("signoff_count"),
            F.count_distinct("employee_name").alias("name_count"),
            F.min("validation_time").alias("first_time"),
            F.max("validation_time").alias("last_time"),
        )
        .filter(F.col("signoff_count") > 1)
    )


def doubtful_signoffs(status: DataFrame, rules: Rules) -> DataFrame:
    """Find valid sign-offs whose name, clock number or timestamp is missing or implausible."""
    quality_flags = {
        "blank_name": is_blank("employee_name"),
        "no_clock": is_null_or_blank(CLOCK_NUMBER),
        "no_time": F.col("validation_time").isNull(),
        "before_start": is_true(F.col("validation_time") < rules.time("unit_set_date")),
    }
    # Flagged rows are rare and the flags don't need the gate time, so filter before the gate join.
    rows = report_rows(status, rules).withColumns(quality_flags)
    flagged = rows.withColumn(
        "doubtful", evaluate_once(F.greatest(*quality_flags))
    ).filter("doubtful")
    valid = _filter_valid_signoffs(
        gate.with_late_flag(flagged, gate.build_gate_lookup(status, rules), rules)
    )
    return valid.select(
        *UNIT_KEY,
        STATION,
        CLOCK_NUMBER,
        "employee_name",
        "validation_date",
        *quality_flags
    )


def late_rate_by_employee(status: DataFrame, rules: Rules) -> DataFrame:
    """Compute the late rate and maximum delay per clock number, over auditable sign-offs."""
    is_late = F.col("is_late")
    return (
        gate.get_auditable_rows(status, rules)
        .groupBy(CLOCK_NUMBER)
        .agg(
            F.count("*").alias("signoff_count"),
            F.count_if(is_late).alias("late_count"),
            (F.count_if(is_late) / F.count("*")).alias("late_rate"),
            F.count_distinct(F.when(is_late, F.col(SERIAL))).alias("late_units"),
            F.max(F.when(is_late, gate.delay_seconds())).alias("max_delay_seconds"),
        )
    )


def signoff_bursts(
    status: DataFrame,
    rules: Rules,
    max_gap_seconds: int = MAX_BURST_GAP_SECONDS,
    min_signoffs: int = MIN_BURST_SIZE,
) -> DataFrame:
    """Find bursts of distinct sign-offs by one employee, at most ``max_gap_seconds`` apart.

    All stations and dates are included. Bursts suggest that work was signed off without inspection.
    """
    signoffs = timed(
        status.dropna(subset=[CLOCK_NUMBER, SERIAL, STATION]).select(
            CLOCK_NUMBER,
            SERIAL,
            STATION,
            rules.time("validation_date").alias("validation_time"),
        )
    )
    # Duplicates can only inflate a session's size, so deduplicate just the few large sessions.
    return (
        sessionize(
            signoffs, CLOCK_NUMBER, "validation_time", max_gap_seconds, min_signoffs
        )
        .distinct()
        .groupBy(CLOCK_NUMBER, "chain")
        .agg(
            F.min("validation_time").alias("burst_start"),
            F.max("validation_time").alias("burst_end"),
            F.count("*").alias("signoff_count"),
            F.count_distinct(SERIAL).alias("unit_count"),
            F.count_distinct(STATION).alias("station_count"),
        )
        .filter(F.col("signoff_count") >= min_signoffs)
        .drop("chain")
    )


def self_inspected_units(status: DataFrame, rules: Rules) -> DataFrame:
    """Find units where the same employee signed off both the gate and upstream work.

    The gate is meant to be an independent inspection. ``own_signoffs`` counts that employee's
    upstream rows, including late ones.
    """
    signoffs = report_rows(status, rules).filter(
        F.col("employee_name").isNotNull() & ~is_blank(CLOCK_NUMBER)
    )
    return (
        signoffs.filter(F.col(ORDER) <= rules.gate_order)
        .groupBy(*UNIT_KEY, CLOCK_NUMBER)
        .agg(
            F.count_if(gate.is_upstream(rules)).alias("own_signoffs"),
            F.bool_or(gate.is_gate(rules)).alias("signed_gate"),
        )
        .filter(F.col("signed_gate") & (F.col("own_signoffs") > 0))
        .drop("signed_gate")
    )


def _filter_valid_signoffs(audited: DataFrame) -> DataFrame:
    return audited.filter(F.col(ORDER).isNotNull() & gate.is_valid_signoff())
