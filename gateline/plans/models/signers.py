"""Anomaly scores for employees whose sign-off behavior deviates from their peers'."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.text import is_blank
from gateline.functions.times import shift
from gateline.operators.cohort import report_rows
from gateline.operators.gate import get_audited_rows
from gateline.operators.lookup import join_low_cardinality
from gateline.plans.audit.signoffs import signoff_bursts
from gateline.rules import Rules
from gateline.sources.schemas import CLOCK_NUMBER, STATION
from gateline.workspace import materialize

BEHAVIOR_METRICS = ("lateness", "bursts", "untimed", "shift_mix", "station_mix")
_SHIFT_COUNT_COLUMNS = ("early_count", "evening_count", "night_count")
_COUNT_COLUMNS = ("signoff_count", "late_count", "untimed_count")

# Mix metrics are shrunk toward zero for small samples; this many sign-offs gives half weight.
_SHRINKAGE_PRIOR_COUNT = 20


def signer_anomaly_scores(status: DataFrame, rules: Rules) -> DataFrame:
    """Score each clock number in the report rows against its peers at the same home plant.

    Five metrics are computed. ``lateness`` and ``untimed`` measure the employee's excess of such
    sign-offs over the count expected from the plant's rates at the same stations. ``bursts``
    measures the excess over the plant's overall rate. ``shift_mix`` and ``station_mix`` measure the
    distance between the employee's and the plant's sign-off distributions. Each ``<metric>_z`` is a
    z-score among the plant's signers. ``anomaly_score`` is the L2 norm of the positive z-scores,
    and ``main_habit`` names the metric with the largest one.

    A high score warrants review but is not proof of a problem: relief workers also score high.
    """
    bursts = signoff_bursts(report_rows(status, rules), rules)
    burst_counts = bursts.groupBy(CLOCK_NUMBER).agg(
        F.sum("signoff_count").alias("burst_count")
    )
    signers = _compute_station_metrics(_count_signoffs(status, rules)).join(
        burst_counts, CLOCK_NUMBER, "left"
    )
    metrics = _add_plant_metrics(materialize(signers.fillna({"burst_count": 0})))

    peer_stats = metrics.groupBy("home").agg(
        *(F.avg(metric).alias(f"{metric}_mean") for metric in BEHAVIOR_METRICS),
        *(F.std(metric).alias(f"{metric}_spread") for metric in BEHAVIOR_METRICS),
    )
    z_scores = {f"{metric}_z": _z_score(metric) for metric in BEHAVIOR_METRICS}
    l2_norm = F.sqrt(
        _sum_columns(F.greatest(name, F.lit(0.0)) ** 2 for name in z_scores)
    )
    top_metric = F.greatest(
        *(
            F.struct(F.col(f"{m}_z").alias("z"), F.lit(m).alias("habit"))
            for m in BEHAVIOR_METRICS
        )
    )
    scored = join_low_cardinality(
        metrics, materialize(peer_stats), ["home"]
    ).withColumns(z_scores)
    return scored.select(
        CLOCK_NUMBER,
        "home.plant_code",
        *_COUNT_COLUMNS,
        "burst_count",
        *z_scores,
        F.round(l2_norm, 4).alias("anomaly_score"),
        F.when(top_metric["z"] > 0, top_metric["habit"]).alias("main_habit"),
    )


def _count_signoffs(status: DataFrame, rules: Rules) -> DataFrame:
    """Count sign-offs per employee, plant and station. ``plant`` is a struct for null-safe joins."""
    signoff_shift = shift("validation_time")
    return materialize(
        get_audited_rows(status, rules)
        .filter(~is_blank(CLOCK_NUMBER))
        .groupBy(CLOCK_NUMBER, "plant_code", STATION)
        .agg(
            F.count("*").alias("signoff_count"),
            F.count_if("is_late").alias("late_count"),
            F.count_if(signoff_shift.isNull()).alias("untimed_count"),
            *(
                F.count_if(signoff_shift == index).alias(name)
                for index, name in enumerate(_SHIFT_COUNT_COLUMNS)
            ),
        )
        .withColumn("plant", F.struct("plant_code"))
    )


def _compute_station_metrics(signoff_counts: DataFrame) -> DataFrame:
    """Return one row per employee with their counts, ``home`` plant and station-based metrics."""
    signoff_count = F.col("signoff_count")
    station_baselines = (
        signoff_counts.groupBy("plant", STATION)
        .agg(
            F.sum(signoff_count).alias("volume"),
            _rate_per_signoff("late_count").alias("late_rate"),
            _rate_per_signoff("untimed_count").alias("untimed_rate"),
        )
        .withColumn("usual_share", _share_within("volume", "plant"))
    )
    employee_shares = signoff_counts.withColumns(
        {
            "share": _share_within("signoff_count", CLOCK_NUMBER),
            "at_plant": F.sum(signoff_count).over(
                Window.partitionBy(CLOCK_NUMBER, "plant")
            ),
        }
    )
    expected_late = F.sum(signoff_count * F.col("late_rate"))
    expected_untimed = F.sum(signoff_count * F.col("untimed_rate"))
    return (
        join_low_cardinality(
            employee_shares, materialize(station_baselines), ["plant", STATION]
        )
        .groupBy(CLOCK_NUMBER)
        .agg(
            F.max(F.struct("at_plant", "plant"))["plant"].alias("home"),
            *(
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, *_SHIFT_COUNT_COLUMNS)
            ),
            _excess_score(F.sum("late_count"), expected_late).alias("lateness"),
            _excess_score(F.sum("untimed_count"), expected_untimed).alias("untimed"),
            _distribution_distance(
                F.sum(F.least("share", "usual_share")), F.sum(signoff_count)
            ).alias("station_mix"),
        )
    )


def _add_plant_metrics(signers: DataFrame) -> DataFrame:
    """Add the metrics that use the whole home plant as their baseline."""
    plant_baselines = signers.groupBy("home").agg(
        _rate_per_signoff("burst_count").alias("burst_rate"),
        *(F.sum(name).alias(f"plant_{name}") for name in _SHIFT_COUNT_COLUMNS),
    )
    timed_count, plant_timed_count = (
        _sum_columns(F.col(prefix + name) for name in _SHIFT_COUNT_COLUMNS)
        for prefix in ("", "plant_")
    )
    overlap = _sum_columns(
        F.least(F.col(c) / timed_count, F.col(f"plant_{c}") / plant_timed_count)
        for c in _SHIFT_COUNT_COLUMNS
    )
    return join_low_cardinality(
        signers, materialize(plant_baselines), ["home"]
    ).withColumns(
        {
            "bursts": _excess_score(
                F.col("burst_count"), F.col("signoff_count") * F.col("burst_rate")
            ),
            "shift_mix": F.when(
                timed_count > 0, _distribution_distance(overlap, timed_count)
            ).otherwise(0.0),
        }
    )


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def _rate_per_signoff(count_col: str) -> Column:
    return F.sum(count_col) / F.sum("signoff_count")


def _share_within(count_col: str, partition_col: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(partition_col))


def _excess_score(observed: Column, expected: Column) -> Column:
    """Return observed minus expected count, scaled by a smoothed Poisson standard deviation."""
    return (observed - expected) / F.sqrt(expected + 1)


def _distribution_distance(overlap: Column, signoff_count: Column) -> Column:
    """Return the total variation distance (``1 - overlap``), shrunk toward 0 for small samples."""
    return (1 - overlap) * signoff_count / (signoff_count + _SHRINKAGE_PRIOR_COUNT)


def _z_score(metric: str) -> Column:
    stddev = F.col(f"{metric}_spread")
    z_score = F.round((F.col(metric) - F.col(f"{metric}_mean")) / stddev, 4)
    return F.when(stddev > 1e-9, z_score).otherwise(0.0)
