"""Profile the loaded feeds and measure how much of their data reaches the report."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gateline.functions.columns import is_true, sum_if
from gateline.functions.text import is_blank, is_null_or_blank, stripped
from gateline.functions.times import DATE_ONLY, SLASHED, STANDARD, TimeFormat
from gateline.operators import gate
from gateline.operators.cohort import with_parsed_timestamps
from gateline.operators.joins import union_all
from gateline.rules import Rules
from gateline.sources.literals import literal_table
from gateline.sources.schemas import ORDER, SERIAL, STATION
from gateline.sources.tables import UnitFeeds

_TIME_COLUMNS = [
    "unit_set_date",
    "unit_end_of_line_date",
    "unit_complete_date",
    "validation_date",
]
# Bytes of string data that a scan task buffers before computing partial value counts.
_PACK_BYTES = 32 << 20
# Target number of input cells per aggregation task, which bounds the distinct values it holds.
_TASK_CELLS = 1 << 22


def column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank, padded and exact distinct counts and max length for each column.

    Each feed takes one row count and one scan of its values. Metrics are computed from value
    frequencies, so low-cardinality columns cost almost nothing after the scan. Each task holds a
    bounded number of values, regardless of feed or file size.
    """
    column_key = ["feed_name", "column_name"]
    partial_counts = union_all(
        _value_counts(rows).withColumn("feed_name", F.lit(name))
        for name, rows in feeds.items()
    )
    n_cells = sum(rows.count() * len(rows.columns) for rows in feeds.values())
    n_partitions = max(
        partial_counts.sparkSession.sparkContext.defaultParallelism,
        n_cells // _TASK_CELLS,
    )
    frequencies = (
        partial_counts.repartition(n_partitions, *column_key, "value")
        .groupBy(*column_key, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    # Add a zero-frequency row per column so that empty feeds still appear in the result.
    schema_rows = literal_table(
        frequencies.sparkSession,
        [
            (name, field.name, isinstance(field.dataType, StringType), 0)
            for name, rows in feeds.items()
            for field in rows.schema
        ],
        "feed_name string, column_name string, is_text boolean, frequency bigint",
    )
    value = F.col("value")
    is_padded = ~is_blank(value) & (stripped(value) != value)
    return (
        union_all([frequencies, schema_rows])
        .groupBy(column_key)
        .agg(
            F.sum("frequency").alias("row_count"),
            sum_if(value.isNull(), "frequency").alias("null_count"),
            sum_if(is_blank(value), "frequency").alias("blank_count"),
            sum_if(is_padded, "frequency").alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.when(F.bool_or("is_text"), F.max(F.length(value))).alias("max_length"),
        )
    )


def time_text_audit(
    status: DataFrame, formats: Sequence[TimeFormat] = (STANDARD, SLASHED, DATE_ONLY)
) -> DataFrame:
    """Count each timestamp column's values by format, with the range of those that parse."""
    unpivoted = _unpivot_columns(status, _TIME_COLUMNS)
    parsed_time = F.lit(None).cast("timestamp_ntz")
    format_labels = []
    # Try each format only on the values that earlier formats failed to parse.
    for time_format in formats:
        name = time_format.name
        unpivoted = unpivoted.withColumn(
            name, F.when(parsed_time.isNull(), time_format.read("value"))
        )
        parsed_time = F.coalesce(parsed_time, name)
        format_labels.append(F.when(F.col(name).isNotNull(), name))
    empty_label = F.when(F.col("value").isNull(), "missing").when(
        is_blank("value"), "blank"
    )
    detected_format = F.coalesce(*format_labels, empty_label.otherwise("unreadable"))
    return unpivoted.groupBy("column_name", detected_format.alias("text_form")).agg(
        F.count("*").alias("row_count"),
        F.min(parsed_time).alias("earliest_time"),
        F.max(parsed_time).alias("latest_time"),
    )


def status_row_funnel(status: DataFrame, rules: Rules) -> DataFrame:
    """Count status rows per plant by outcome: a valid sign-off, or the first exclusion reason."""
    exclusion_reason = (
        F.when(F.col(SERIAL).isNull(), "no_serial")
        .when(~F.col("is_monitored"), "unmonitored")
        .when(F.col("report_date").isNotNull(), None)
        .when(is_null_or_blank("unit_end_of_line_date"), "no_end_date")
        .otherwise("bad_end_date")
    )
    audit_outcome = (
        F.when(F.col(ORDER).isNull(), "no_order")
        .when(F.col("is_late"), "late")
        .when(gate.is_unsigned(), "unsigned")
        .otherwise("counted")
    )
    # Keep excluded rows out of the audit join, where their null join keys would cause skew.
    excluded = _flag_monitored(status, rules).withColumn("outcome", exclusion_reason)
    audited = gate.get_audited_rows(status, rules).withColumn("outcome", audit_outcome)
    return (
        union_all([excluded.dropna(subset="outcome"), audited])
        .groupBy("plant_code", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(SERIAL).alias("unit_count"),
        )
    )


def reconciliation(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Find serials that are missing from any of the three feeds or from every daily cohort."""
    is_reported = F.col("is_monitored") & F.col("report_date").isNotNull()
    count_cols = ("status_rows", "component_rows", "checklist_rows")
    serial_rows = union_all(
        [
            _flag_monitored(feeds.status, rules).select(
                SERIAL, F.lit(True).alias("status_rows"), is_reported.alias("reported")
            ),
            feeds.components.select(SERIAL, F.lit(True).alias("component_rows")),
            feeds.checklist.select(SERIAL, F.lit(True).alias("checklist_rows")),
        ]
    )
    return (
        serial_rows.filter(F.col(SERIAL).isNotNull())
        .groupBy(SERIAL)
        .agg(
            *(F.count(name).alias(name) for name in count_cols),
            is_true(F.bool_or("reported")).alias("in_cohort"),
        )
        .filter((F.least(*count_cols) == 0) | ~F.col("in_cohort"))
    )


def _value_counts(rows: DataFrame) -> DataFrame:
    """Compute the ``frequency`` of each ``column_name`` and string ``value`` per chunk of rows.

    A map-side ``groupBy`` would hold every distinct value in an input split, such as timestamps.
    """
    string_rows = rows.select(*(F.col(name).cast("string") for name in rows.columns))
    count_fn = partial(_count_values_per_chunk, pack_bytes=_PACK_BYTES)
    return string_rows.mapInArrow(
        count_fn, "column_name string, value string, frequency bigint"
    )


def _count_values_per_chunk(
    batches: Iterable[pa.RecordBatch], pack_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, pack_bytes):
        for name, column in zip(chunk.column_names, chunk.columns, strict=True):
            values, frequencies = column.value_counts().flatten()
            names = pa.repeat(pa.scalar(name, values.type), len(values))
            yield pa.record_batch(
                {"column_name": names, "value": values, "frequency": frequencies}
            )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], pack_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= pack_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` pairs, casting values to string."""
    string_rows = rows.select(*(F.col(name).cast("string") for name in columns))
    return string_rows.unpivot([], list(columns), "column_name", "value")


def _flag_monitored(status: DataFrame, rules: Rules) -> DataFrame:
    monitored_stations = rules.stations.withColumn("is_monitored", F.lit(True))
    return with_parsed_timestamps(
        status.join(monitored_stations, STATION, "left").fillna(
            {"is_monitored": False}
        ),
        rules,
    )
