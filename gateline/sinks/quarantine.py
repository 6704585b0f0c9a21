"""Write accepted and rejected rows in a single pass and a single commit.

Rows are written to the ``disposition=accepted`` and ``disposition=quarantined`` partitions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.sinks.drafts import replacing
from gateline.sources.tables import read_or_empty


class QuarantineSplit(NamedTuple):
    """The accepted and quarantined rows of a load."""

    accepted: DataFrame
    quarantined: DataFrame


def with_disposition(df: DataFrame, is_rejected: Column) -> DataFrame:
    return df.withColumn(
        "disposition", F.when(is_rejected, "quarantined").otherwise("accepted")
    )


def split_by_disposition(df: DataFrame) -> QuarantineSplit:
    return QuarantineSplit(
        *(
            df.filter(F.col("disposition") == name).drop("disposition")
            for name in QuarantineSplit._fields
        )
    )


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, path: str
) -> QuarantineSplit:
    """Write ``df`` to ``path`` and return the split. A failed write preserves the previous load."""
    tagged_df = with_disposition(df, is_rejected)
    with replacing(df.sparkSession, path) as staging_path:
        tagged_df.write.partitionBy("disposition").parquet(staging_path)
    return split_by_disposition(read_or_empty(df.sparkSession, path, tagged_df.schema))
