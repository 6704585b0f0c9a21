"""Gap and completion trends for stations, components and checks.

Window functions in this module run on daily, weekly or overall item aggregates, never on
unit-level rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.columns import is_true
from gateline.functions.times import week_start
from gateline.operators.cells import (
    build_dated_marks,
    is_gap,
    with_unit_labels,
    open_items,
    find_serial_gaps,
)
from gateline.operators.cohort import UNIT_KEY, build_cohort
from gateline.operators.joins import union_all
from gateline.operators.lookup import join_low_cardinality
from gateline.operators.matrix import complete_count, compute_item_totals
from gateline.plans.report.matrices import (
    build_report_cells,
    station_cells,
    station_compliance,
)
from gateline.rules import Rules
from gateline.sources.tables import UnitFeeds
from gateline.workspace import materialize


def compute_weekly_completion(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Compute the reported and strict weekly completion rates for each item.

    ``reported_rate`` matches the report, counting missing records as complete and duplicate records
    as incomplete. ``strict_rate`` is the fraction of existing cells that are not gaps.
    """
    item_key = ("family", "item_kind", "item_order", "item_label")
    cell_count = F.sum("cell_count")
    slot_count = F.sum("unit_count")
    weekly_df = (
        union_all(
            compute_item_totals(with_unit_labels(marks_df, rules))
            for marks_df in build_dated_marks(feeds, rules)
        )
        .groupBy(week_start("report_date").alias("week_start"), *item_key)
        .agg(
            cell_count.alias("cell_count"),
            slot_count.alias("slot_count"),
            (F.sum(complete_count(rules.absent_value)) / slot_count).alias(
                "reported_rate"
            ),
            ((cell_count - F.sum("gap_count")) / cell_count).alias("strict_rate"),
        )
    )
    prev_week_window = (
        Window.partitionBy(*item_key)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_df.withColumn(
        "previous_strict_rate", F.max("strict_rate").over(prev_week_window)
    )


def gap_pareto(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Rank items by gap count within each family, with individual and cumulative shares."""
    item_gaps_df = (
        build_report_cells(feeds, rules)
        .groupBy("family", "item_kind", "item_label")
        .agg(F.count_if(is_gap()).alias("gap_count"), F.count("*").alias("cell_count"))
        .filter(F.col("gap_count") > 0)
    )
    family_window = Window.partitionBy("family")
    rank_window = family_window.orderBy(F.desc("gap_count"), "item_kind", "item_label")
    total_gaps = F.sum("gap_count").over(family_window)
    return item_gaps_df.withColumns(
        {
            "gap_rank": F.row_number().over(rank_window).cast("long"),
            "gap_share": F.col("gap_count") / total_gaps,
            "cumulative_share": F.sum("gap_count").over(rank_window) / total_gaps,
        }
    )


def low_completion_streaks(
    status_df: DataFrame, rules: Rules, threshold_pct: int = 90, min_reports: int = 2
) -> DataFrame:
    """Find streaks of consecutive reports with a tractor station below ``threshold_pct`` completion.

    Days on which the station is missing from the report neither break nor extend a streak.
    """
    item_window = Window.partitionBy("item_order", "item_label")
    is_low = F.col("completion_pct") < threshold_pct
    daily_df = station_compliance(
        status_df.filter(rules.is_tractor()), rules
    ).withColumns(
        {
            "good_so_far": F.count_if(~is_low).over(item_window.orderBy("report_date")),
            "last_report": F.max("report_date").over(item_window),
        }
    )
    return (
        daily_df.filter(is_low)
        .groupBy("item_order", "item_label", "good_so_far")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.min("completion_pct").alias("lowest_pct"),
            (F.max("report_date") == F.max("last_report")).alias("is_ongoing"),
        )
        .filter(F.col("day_count") >= min_reports)
        .drop("good_so_far")
    )


def station_control_chart(
    status_df: DataFrame, rules: Rules, baseline_reports: int = 20, sigmas: float = 3
) -> DataFrame:
    """Build a p-chart per station, comparing each day's gap rate with a trailing baseline.

    A fixed threshold is too sensitive on low-volume days and not sensitive enough on high-volume
    days, so ``upper_limit`` tightens as the daily cell count grows. ``baseline_rate`` uses Laplace
    smoothing (one extra gap and one extra success) so that a gap-free history does not turn every
    gap into a signal. A station's first report has no baseline and is never flagged.
    """
    item_key = ("family", "item_order", "item_label")
    daily_df = (
        station_cells(status_df, rules)
        .groupBy("report_date", *item_key)
        .agg(F.count("*").alias("cell_count"), F.count_if(is_gap()).alias("gap_count"))
    )
    baseline_window = (
        Window.partitionBy(*item_key)
        .orderBy("report_date")
        .rowsBetween(-baseline_reports, -1)
    )
    smoothed_rate = (F.sum("gap_count").over(baseline_window) + 1) / (
        F.sum("cell_count").over(baseline_window) + 2
    )
    baseline_rate = F.col("baseline_rate")
    upper_limit = baseline_rate + sigmas * F.sqrt(
        baseline_rate * (1 - baseline_rate) / F.col("cell_count")
    )
    return (
        daily_df.withColumn("gap_rate", F.col("gap_count") / F.col("cell_count"))
        .withColumn("baseline_rate", smoothed_rate)
        .withColumn("upper_limit", upper_limit)
        .withColumn("is_signal", is_true(F.col("gap_rate") > F.col("upper_limit")))
    )


def gap_cooccurrence(feeds: UnitFeeds, rules: Rules, min_units: int = 2) -> DataFrame:
    """Find pairs of items that are open on the same units and compute their ``lift``.

    To avoid a self-join, items below the minimum support (``min_units``) are pruned, units are
    grouped by their set of open items, and each distinct itemset is exploded into pairs once.
    """
    item_key = ["family", "item_kind", "item_label"]
    gaps_df = materialize(
        find_serial_gaps(feeds, rules).select(*UNIT_KEY, rules.family(), *item_key[1:])
    )
    frequent_items_df = (
        gaps_df.groupBy(item_key)
        .agg(F.count_distinct(*UNIT_KEY).alias("open_units"))
        .filter(F.col("open_units") >= min_units)
    )
    itemsets_df = open_items(
        join_low_cardinality(gaps_df, materialize(frequent_items_df), item_key),
        "open_units",
    )
    pairs_df = (
        itemsets_df.filter(F.size("items") > 1)
        .groupBy(rules.family(), "items")
        .count()
        .select("*", F.posexplode("items").alias("place", "a"))
        .withColumn(
            "b", F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
        )
        .groupBy("family", "a", "b")
        .agg(F.sum("count").alias("both_count"))
        .filter(F.col("both_count") >= min_units)
    )
    unit_counts_df = (
        build_cohort(feeds.status, rules)
        .groupBy(rules.family())
        .agg(F.count("*").alias("units"))
    )
    observed = F.col("both_count").cast("double") * F.col("units")
    expected = F.col("a.open_units").cast("double") * F.col("b.open_units")
    return join_low_cardinality(
        pairs_df, materialize(unit_counts_df), ["family"]
    ).select(
        "family",
        F.col("a.item_kind").alias("kind_a"),
        F.col("a.item_label").alias("label_a"),
        F.col("b.item_kind").alias("kind_b"),
        F.col("b.item_label").alias("label_b"),
        "both_count",
        F.col("a.open_units").alias("count_a"),
        F.col("b.open_units").alias("count_b"),
        (observed / expected).alias("lift"),
    )
