"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late the duplicates arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates of
    a hot key would go to one task. Each Arrow batch is deduplicated first to limit this skew.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
