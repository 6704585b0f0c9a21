"""Unit release status and compliance metrics. Cells are keyed by full serial, not unit label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.columns import rollup_level
from gateline.operators import cells, gate
from gateline.operators.cohort import UNIT_KEY, build_cohort
from gateline.operators.joins import union_all
from gateline.rules import Rules
from gateline.sources.schemas import ORDER, SERIAL, STATION
from gateline.sources.tables import UnitFeeds


def compute_release_status(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Compute the release status of each finished unit. A unit is clean if it has no gaps.

    Both sides of the join are pre-aggregated to one row per unit.
    """
    # Station rows with a null order do not count as cells, but their unit stays in the result.
    is_cell = F.col(ORDER).isNotNull()
    station_totals_df = (
        gate.get_audited_rows(feeds.status, rules)
        .groupBy(*UNIT_KEY, "gate_time", ORDER, STATION)
        .agg(
            F.count_if(gate.is_valid_signoff()).alias("done_count"),
            F.count_if("is_late").alias("late_count"),
        )
        .groupBy(*UNIT_KEY, "gate_time")
        .agg(
            F.count_if(is_cell).alias("station_cells"),
            F.count_if(is_cell & cells.is_gap()).alias("station_gaps"),
            F.sum("late_count").alias("late_count"),
        )
    )
    non_station_totals_df = (
        cells.aggregate_marks(cells.build_undated_marks(feeds, rules), SERIAL)
        .groupBy(SERIAL)
        .agg(
            F.count("*").alias("other_cells"),
            _count_gaps(cells.COMPONENT_KIND).alias("component_gaps"),
            _count_gaps(cells.CHECKLIST_KIND).alias("checklist_gaps"),
        )
    )
    gap_cols = ("station_gaps", "component_gaps", "checklist_gaps")
    units_df = station_totals_df.join(non_station_totals_df, SERIAL, "left").fillna(0)
    return units_df.select(
        *UNIT_KEY,
        rules.family(),
        "gate_time",
        (F.col("station_cells") + F.col("other_cells")).alias("cell_count"),
        *gap_cols,
        "late_count",
        (F.greatest(*gap_cols) == 0).alias("is_clean"),
    )


def compute_clean_rate_trend(
    feeds: UnitFeeds, rules: Rules, window_days: int = 7
) -> DataFrame:
    """Compute each family's clean unit rate, daily and rolling over ``window_days`` calendar days."""
    # Gaps are sparse, so derive the clean count by subtracting units with gaps from the cohort.
    faulty_df = (
        cells.find_serial_gaps(feeds, rules)
        .select(*UNIT_KEY, F.lit(True).alias("faulty"))
        .distinct()
    )
    unit_count = F.count_if(F.col("faulty").isNull())
    daily_df = (
        union_all([build_cohort(feeds.status, rules), faulty_df])
        .groupBy("report_date", rules.family())
        .agg(
            unit_count.alias("unit_count"),
            (unit_count - F.count("faulty")).alias("clean_count"),
        )
    )
    rolling_window = Window.partitionBy("family").orderBy(F.unix_date("report_date"))
    rolling_window = rolling_window.rangeBetween(1 - window_days, Window.currentRow)
    return daily_df.withColumns(
        {
            "clean_rate": F.col("clean_count") / F.col("unit_count"),
            "rolling_rate": F.sum("clean_count").over(rolling_window)
            / F.sum("unit_count").over(rolling_window),
        }
    )


def compliance_rollup(status_df: DataFrame, rules: Rules) -> DataFrame:
    """Count valid, late and unsigned report rows by plant, line and zone, with all subtotals."""
    rollup_cols = ("plant_code", "assembly_line_number", "zone_description")
    count_exprs = {
        "row_count": F.count("*"),
        "valid_count": F.count_if(gate.is_valid_signoff()),
        "late_count": F.count_if("is_late"),
        "unsigned_count": F.count_if(gate.is_unsigned()),
    }
    # A rollup replicates its input once per grouping level, so pre-aggregate by unit first.
    return (
        gate.get_audited_rows(status_df, rules)
        .groupBy(*rollup_cols, SERIAL)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .rollup(*rollup_cols)
        .agg(
            rollup_level(len(rollup_cols)),
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count_distinct(SERIAL).alias("unit_count"),
        )
        .select("detail_level", *rollup_cols, *count_exprs, "unit_count")
    )


def _count_gaps(item_kind: str) -> Column:
    return F.count_if(cells.is_gap() & (F.col("item_kind") == item_kind))
