"""Parser for headerless, pipe-delimited feed lines.

A double-quoted field may contain pipes and escaped (doubled) quotes; a quote inside an unquoted
field is a literal character. Lines are split with column expressions because Spark's CSV reader
silently repairs malformed quoting and supports only one null marker.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from gateline.functions.columns import is_true, evaluate_once
from gateline.functions.text import is_blank, extract_full_match

# Field values parsed as null. Matching is exact and applies to both quoted and unquoted fields.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^"|][^|]*+|)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*+\z"


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array of each line's unquoted values, or null if the quoting is malformed.

    Most lines contain no quotes and take a fast path that splits on the delimiter.
    """
    line = F.col("line_text")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("|"), line), F.lit(rf"\|({_FIELD_PATTERN})"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, r"\|")).when(
        line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )
    return lines_df.withColumn("fields", evaluate_once(fields))


def is_undecodable() -> Column:
    """Check whether the line contained bytes that are invalid in the file's encoding."""
    return F.col("line_text").contains("\N{REPLACEMENT CHARACTER}")


def rejection_reason(width: Column | int) -> Column:
    """Return the reason a split line cannot be loaded into ``width`` columns, or null if it can."""
    return (
        F.when(is_undecodable(), "bad_encoding")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") > width, "too_many_fields")
    )


def fault(schema: StructType) -> Column:
    """Return a split line's first validation error, including errors that loading tolerates."""
    cast_failures = [
        is_true(~is_blank(_text(index))) & _cast_field(index, struct_field).isNull()
        for index, struct_field in enumerate(schema)
        if isinstance(struct_field.dataType, IntegralType)
    ]
    return (
        rejection_reason(len(schema))
        .when(F.size("fields") < len(schema), "too_few_fields")
        .when(reduce(or_, cast_failures, F.lit(False)), "bad_integer")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a feed's non-blank lines into typed columns, padding short lines with nulls.

    Accepted lines populate the columns of ``schema``. Rejected lines instead have a ``reason`` and
    retain their ``line_text``.
    """
    split_df = split_lines(lines_df.filter(~is_blank("line_text")))
    validated_df = split_df.withColumn("reason", rejection_reason(len(schema)))
    is_accepted = F.col("reason").isNull()
    return validated_df.withColumn(
        "fields", F.when(is_accepted, F.col("fields"))
    ).select(
        "folder",
        *(
            _cast_field(index, struct_field).alias(struct_field.name)
            for index, struct_field in enumerate(schema)
        ),
        "reason",
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
    )


def quoted(text: Column) -> Column:
    """Format ``text`` as a delimited field, quoting and escaping it only when necessary."""
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike(r'[|"\r\n]'), quoted_text).otherwise(text)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _text(index: int) -> Column:
    field_sql = f"get(fields, {index})"
    return F.expr(f"CASE WHEN {field_sql} NOT IN {NULL_MARKERS} THEN {field_sql} END")


def _cast_field(index: int, struct_field: StructField) -> Column:
    if isinstance(struct_field.dataType, IntegralType):
        return extract_full_match(_text(index), r"[+-]?\d++").try_cast(
            struct_field.dataType
        )
    return _text(index)
