"""Deterministic stratified sampling of units for re-inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.operators.cohort import build_cohort
from gateline.operators.ordering import with_running_total
from gateline.rules import Rules
from gateline.sources.schemas import SERIAL


def audit_sample(
    status: DataFrame, rules: Rules, sampling_interval: int = 20
) -> DataFrame:
    """Sample one in ``sampling_interval`` of each day's tractors and cabs, at least one of each.

    Units are ranked by the SHA-256 digest of ``<yyyy-MM-dd>|<serial>``, so a day's sample depends
    only on that day's cohort.
    """
    digest = F.sha2(F.concat_ws("|", F.col("report_date").cast("string"), SERIAL), 256)
    units = build_cohort(status, rules).select(
        "*", rules.family(), digest.alias("digest")
    )
    # Digests are uniformly distributed, so the first three hex digits give 4,096 even buckets.
    ranked = with_running_total(
        units,
        group=["report_date", "family"],
        order=F.col("digest"),
        block=F.substring("digest", 1, 3),
        weight=F.lit(1),
    )
    return ranked.filter(
        F.col("weight_before") * sampling_interval < F.col("weight_total")
    ).select(
        "report_date",
        "family",
        SERIAL,
        (F.col("weight_before") + 1).alias("draw_rank"),
        F.col("weight_total").alias("unit_count"),
    )
