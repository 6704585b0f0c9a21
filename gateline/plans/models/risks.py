"""Feature engineering and model definitions for late sign-off and check failure risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import is_true
from gateline.functions.times import seconds_between, shift
from gateline.operators import gate
from gateline.operators.cells import build_checklist_marks
from gateline.operators.cohort import UNIT_KEY, report_rows
from gateline.operators.lookup import LookupTable
from gateline.plans.models.classifier import RiskModel, threshold_features, trait
from gateline.rules import Rules
from gateline.sources.schemas import CHECK, SERIAL, STATION

_BUILD_FACTOR_COLUMNS = ("family", "plant_code", "shift", "build_hours")
_HOUR_THRESHOLDS = (4, 6, 8, 10, 13, 16, 20, 24, 28, 34, 48)
_COUNT_THRESHOLDS = (1, 2, 3, 5, 8)


def build_late_signoff_samples(status_df: DataFrame, rules: Rules) -> DataFrame:
    """Build one sample per upstream station of each unit with a gate time, labelled ``is_late``."""
    report_rows_df = report_rows(status_df, rules)
    units_df = (
        report_rows_df.filter(gate.is_gate(rules))
        .groupBy(*UNIT_KEY)
        .agg(gate.latest_gate_time(rules), *_build_factor_aggregates(rules))
        .filter(F.col("gate_time").isNotNull())
    )
    upstream_df = report_rows_df.filter(gate.is_upstream(rules)).select(
        *UNIT_KEY, STATION, "validation_time"
    )
    return (
        LookupTable.for_feed(status_df, units_df)
        .join(upstream_df, UNIT_KEY)
        .groupBy(*UNIT_KEY, STATION, *_BUILD_FACTOR_COLUMNS)
        .agg(F.bool_or(gate.is_signed_after()).alias("is_late"))
    )


def build_check_samples(
    status_df: DataFrame, checklist_df: DataFrame, rules: Rules
) -> DataFrame:
    """Build one sample per required check of each finished unit, labelled ``is_failed``.

    Each sample includes aggregates of the unit's station history.
    """
    labels_df = (
        build_checklist_marks(checklist_df, rules)
        .groupBy(SERIAL, F.col("item_label").alias(CHECK))
        .agg((F.max("done_count") == 0).alias("is_failed"))
    )
    unsigned_stations = F.collect_set(
        F.when(F.col("employee_name").isNull(), F.col(STATION))
    )
    last_upstream_time = F.max(
        F.when(gate.is_upstream(rules), F.col("validation_time"))
    )
    unit_features_df = (
        report_rows(status_df, rules)
        .groupBy(*UNIT_KEY)
        .agg(
            *_build_factor_aggregates(rules),
            F.sort_array(unsigned_stations).alias("unsigned_stations"),
            is_true(last_upstream_time > F.max(gate.gate_signoff_time(rules))).alias(
                "has_late"
            ),
            (F.count_if(gate.is_gate(rules)) > 2).alias("is_rerun"),
        )
    )
    return labels_df.join(unit_features_df, SERIAL).withColumn(
        "unsigned", F.size("unsigned_stations")
    )


def _build_factor_aggregates(rules: Rules) -> list[Column]:
    """Return aggregates for a unit's family, plant, shift and build duration.

    None of them uses sign-off data.
    """
    end_time = F.min("end_of_line_time")
    build_hours = F.floor(
        seconds_between(F.min(rules.time("unit_set_date")), end_time) / 3600
    )
    return [
        rules.family(),
        F.min("plant_code").alias("plant_code"),
        shift(end_time).alias("shift"),
        build_hours.alias("build_hours"),
    ]


def _unit_build_features() -> list[Column]:
    return [
        trait("family", "family"),
        trait("plant", "plant_code"),
        trait("shift", "shift"),
        *threshold_features(trait("hours", "family"), "build_hours", _HOUR_THRESHOLDS),
    ]


def _late_signoff_features() -> Column:
    return F.array(trait("station", STATION), *_unit_build_features())


def _check_features() -> Column:
    main_features = F.array(
        trait("check", CHECK),
        trait("late", "has_late"),
        trait("rerun", "is_rerun"),
        *threshold_features(F.lit("unsigned"), "unsigned", _COUNT_THRESHOLDS),
        *_unit_build_features(),
    )
    # Cross station with check: a skipped station raises the risk of checks that inspect its work.
    interaction_features = F.transform(
        "unsigned_stations", lambda station: trait("skipped", station, CHECK)
    )
    return F.concat(main_features, interaction_features)


LATE_SIGNOFF_MODEL = RiskModel(
    key=(*UNIT_KEY, STATION),
    outcome="is_late",
    risk="late_risk",
    factors=(STATION, *_BUILD_FACTOR_COLUMNS),
    traits=_late_signoff_features,
)
CHECK_FAILURE_MODEL = RiskModel(
    key=(*UNIT_KEY, CHECK),
    outcome="is_failed",
    risk="failure_risk",
    factors=(
        CHECK,
        "unsigned_stations",
        "unsigned",
        "has_late",
        "is_rerun",
        *_BUILD_FACTOR_COLUMNS,
    ),
    traits=_check_features,
)
