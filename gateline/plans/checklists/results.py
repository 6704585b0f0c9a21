"""Aggregate checklist step attempts and compare them with the final status in the summary.

An *item* is keyed by serial, checklist id and item id. Each of its *steps* can have several
attempts. The latest is chosen by ``recorded_at`` (nulls are oldest), then by highest ``result_id``.
Attempts are aggregated map-side, so a heavily reused serial is never sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.operators.cells import is_passed, filter_required_checks
from gateline.operators.cohort import build_cohort
from gateline.operators.gathering import run_partitioned_by_serial
from gateline.operators.joins import join_skewed, union_all
from gateline.rules import Rules
from gateline.sinks.drafts import replacing
from gateline.sources.schemas import CHECK, SERIAL

CHECKLIST_ITEM_KEY = (SERIAL, "checklist_id", "checklist_item_id")


def aggregate_item_results(details: DataFrame) -> DataFrame:
    """Count attempts, steps, open steps (latest attempt not passed) and failures per item."""
    passed = F.col("result_status").eqNullSafe(1)
    latest_attempt = F.max(F.struct("recorded_at", "result_id", passed.alias("passed")))
    return (
        details.filter(_has_item_key())
        .groupBy(*CHECKLIST_ITEM_KEY, "step_number")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(~passed).alias("failed"),
            latest_attempt.alias("last"),
        )
        .groupBy(*CHECKLIST_ITEM_KEY)
        .agg(
            F.sum("tries").alias("detail_rows"),
            F.count("*").alias("step_count"),
            F.count_if(~F.col("last.passed")).alias("open_steps"),
            F.sum("failed").alias("failed_tries"),
        )
    )


def quarantine_null_key_rows(df: DataFrame, path: str) -> None:
    """Write rows with a null in the item key to ``path``, overwriting the previous run's output."""
    with replacing(df.sparkSession, path) as staging_path:
        df.filter(~_has_item_key()).write.parquet(staging_path)


def reconcile(summary: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per item in either table, with a ``verdict`` on whether the tables agree.

    The verdict is ``no_summary``, ``no_details``, ``unsupported_pass`` (passed despite an open
    step), ``unreported_pass`` (not passed although no step is open) or ``agrees``.
    """
    summary_by_item = (
        summary.filter(_has_item_key())
        .groupBy(*CHECKLIST_ITEM_KEY)
        .agg(
            F.count("*").alias("summary_rows"),
            F.bool_or(is_passed()).alias("summary_passed"),
        )
    )
    passed = F.col("summary_passed")
    has_open_steps = F.col("open_steps") > 0
    verdict = (
        F.when(F.col("summary_rows") == 0, "no_summary")
        .when(F.col("detail_rows") == 0, "no_details")
        .when(passed & has_open_steps, "unsupported_pass")
        .when(~passed & ~has_open_steps, "unreported_pass")
        .otherwise("agrees")
    )
    joined = summary_by_item.join(
        aggregate_item_results(details), list(CHECKLIST_ITEM_KEY), "full"
    ).fillna(0)
    metric_cols = ("summary_rows", "detail_rows", passed, "step_count", "open_steps")
    return joined.select(*CHECKLIST_ITEM_KEY, *metric_cols, verdict.alias("verdict"))


def first_pass_yield(
    summary: DataFrame, details: DataFrame, status: DataFrame, rules: Rules
) -> DataFrame:
    """Count first-pass, reworked and open items per report date, family and monitored check.

    Items with no attempts are excluded. An item is counted on every report date of its unit.
    """
    required_items = filter_required_checks(
        summary.filter(_has_item_key()), rules
    ).select(*CHECKLIST_ITEM_KEY, CHECK)
    outcome_conditions = {
        "first_pass_count": F.col("failed_tries") == 0,
        "reworked_count": (F.col("failed_tries") > 0) & (F.col("open_steps") == 0),
        "open_count": F.col("open_steps") > 0,
    }
    count_conditions = {"case_count": F.lit(True), **outcome_conditions}

    def count_outcomes(items: DataFrame, attempts: DataFrame) -> DataFrame:
        return (
            _join_item_results(items.distinct(), aggregate_item_results(attempts))
            .groupBy(SERIAL, CHECK)
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )

    # Pre-aggregate per unit, before the cohort join fans rows out by report date.
    unit_counts = run_partitioned_by_serial(count_outcomes, required_items, details)
    return (
        join_skewed(unit_counts, build_cohort(status, rules), [SERIAL])
        .groupBy("report_date", rules.family(), CHECK)
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn("first_pass_yield", F.col("first_pass_count") / F.col("case_count"))
    )


def _join_item_results(items: DataFrame, item_results: DataFrame) -> DataFrame:
    """Add ``failed_tries`` and ``open_steps`` to each item, dropping items without results.

    A window can reuse the partitioning by serial; a join on the item key reshuffles both sides.
    """
    item_window = Window.partitionBy(*CHECKLIST_ITEM_KEY)
    return (
        union_all([items, item_results])
        .withColumns(
            {
                name: F.max(name).over(item_window)
                for name in ("failed_tries", "open_steps")
            }
        )
        .filter(F.col(CHECK).isNotNull() & F.col("failed_tries").isNotNull())
    )


def _has_item_key() -> Column:
    has_serial, has_checklist_id, has_item_id = (
        F.col(name).isNotNull() for name in CHECKLIST_ITEM_KEY
    )
    return has_serial & has_checklist_id & has_item_id
