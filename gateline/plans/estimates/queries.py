"""Entry points that run the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gateline.plans.estimates import sketches
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def approx_units_and_signers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct finished units and signers per plant and week from stored daily sketches."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "sketches")
    daily_sketches = sketches.store_daily_sketches(tables.status, tables.rules, output)
    return sketches.estimate_distinct_counts(daily_sketches)


def approx_late_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay between the gate and late sign-offs, per station."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_late_delay_quantiles(tables.status, tables.rules)


def approx_frequent_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent component serials, to detect placeholder values."""
    return sketches.find_frequent_serials(Tables(spark, data_dir).components)
