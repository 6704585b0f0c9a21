"""HyperLogLog distinct counts, approximate quantiles and heavy hitters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import rollup_level
from gateline.functions.times import week_start
from gateline.operators import gate
from gateline.operators.cohort import with_parsed_timestamps
from gateline.plans.traceability.serials import recorded_serials
from gateline.rules import Rules
from gateline.sinks.partitions import overwrite_partitions
from gateline.sources.schemas import CLOCK_NUMBER, SERIAL, STATION
from gateline.sources.tables import read_or_empty

# 2**14 registers give a standard error of about 0.8 percent in at most 16 kB.
_HLL_LG_CONFIG_K = 14
# With this multiplier, a bucket of rare values reaches only about 1/8 of the frequency threshold.
_BUCKETS_PER_SHARE = 8


def store_daily_sketches(status: DataFrame, rules: Rules, output: str) -> DataFrame:
    """Write HLL sketches of units and signers per plant and day, and return all stored sketches.

    Only the date partitions present in ``status`` are overwritten in ``<output>/daily_sketches``.
    """
    sketches = (
        with_parsed_timestamps(status, rules)
        .filter(F.col("report_date").isNotNull())
        .groupBy("plant_code", "report_date")
        .agg(
            F.count("*").alias("row_count"),
            _build_hll_sketch(SERIAL).alias("units"),
            _build_hll_sketch(CLOCK_NUMBER).alias("signers"),
        )
    )
    path = f"{output}/daily_sketches"
    overwrite_partitions(sketches, path, ["report_date"])
    return read_or_empty(status.sparkSession, path, sketches.schema)


def estimate_distinct_counts(
    sketches: DataFrame,
    period_col: str = "week_start",
    period_fn: Callable[[str], Column] = week_start,
) -> DataFrame:
    """Merge daily sketches into estimates per plant and period, with plant and grand totals."""
    estimate_cols = {"unit_estimate": "units", "signer_estimate": "signers"}
    return (
        sketches.withColumn(period_col, period_fn("report_date"))
        .rollup("plant_code", period_col)
        .agg(
            rollup_level(2),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)
                for name, sketch in estimate_cols.items()
            ),
        )
        .select("detail_level", "plant_code", period_col, "row_count", *estimate_cols)
    )


def estimate_late_delay_quantiles(
    status: DataFrame, rules: Rules, accuracy: int = 10_000
) -> DataFrame:
    """Estimate post-gate delay quantiles per station, with relative rank error ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        gate.late_rows(status, rules)
        .withColumn("delay", gate.delay_seconds())
        .groupBy(STATION)
        .agg(
            F.count("*").alias("late_count"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def find_frequent_serials(
    components: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find component serials that make up at least ``1 / inverse_support`` of recorded values.

    The first pass counts values in a fixed number of hash buckets. A frequent value must fall in
    a frequent bucket, so the second pass counts only the values in those buckets (Fang et al.,
    "Computing Iceberg Queries Efficiently", 1998). This avoids shuffling the long tail of unique
    serials, and the resulting counts are exact.
    """
    serial_col = "component_serial"
    bucket = F.pmod(F.xxhash64(serial_col), _BUCKETS_PER_SHARE * inverse_support).alias(
        "bucket"
    )
    serials = recorded_serials(components).select(serial_col, bucket)
    bucket_sizes = dict(serials.groupBy("bucket").count().collect())
    total = sum(bucket_sizes.values())
    frequent_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size * inverse_support >= total
    ]
    return (
        serials.filter(F.col("bucket").isin(frequent_buckets))
        .groupBy(serial_col)
        .agg(
            F.count("*").alias("count_estimate"),
            F.lit(total).cast("long").alias("total_count"),
        )
        .filter(F.col("count_estimate") * inverse_support >= total)
    )


def _build_hll_sketch(col_name: str) -> Column:
    # HLL sketches ignore empty strings, which must be counted here, so hash the values first.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )
