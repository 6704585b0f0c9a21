"""Entry points that run the release status and trend queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gateline.plans.trends import flow, items, units
from gateline.sources.tables import Tables


def unit_release_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished unit's release status based on station, component and checklist gaps."""
    tables = Tables(spark, data_dir)
    return units.compute_release_status(tables.feeds, tables.rules)


def clean_unit_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and rolling seven-day share of units that leave the line with no gaps."""
    tables = Tables(spark, data_dir)
    return units.compute_clean_rate_trend(tables.feeds, tables.rules)


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, late and unsigned station rows by plant, line and zone, with subtotals."""
    tables = Tables(spark, data_dir)
    return units.compliance_rollup(tables.status, tables.rules)


def weekly_item_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly completion rates per item, with and without credit for missing records."""
    tables = Tables(spark, data_dir)
    return items.compute_weekly_completion(tables.feeds, tables.rules)


def gap_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by gap count to help prioritize improvement work."""
    tables = Tables(spark, data_dir)
    return items.gap_pareto(tables.feeds, tables.rules)


def low_completion_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tractor stations that stayed below 90% completion for consecutive reports."""
    tables = Tables(spark, data_dir)
    return items.low_completion_streaks(tables.status, tables.rules)


def station_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a station's gap rate exceeded its upper control limit."""
    tables = Tables(spark, data_dir)
    return items.station_control_chart(tables.status, tables.rules)


def gap_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that tend to be open on the same unit, suggesting a shared root cause."""
    tables = Tables(spark, data_dir)
    return items.gap_cooccurrence(tables.feeds, tables.rules)


def line_flow_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily throughput, work in progress and units awaiting completion per plant."""
    tables = Tables(spark, data_dir)
    return flow.compute_line_flow(tables.status, tables.rules)
