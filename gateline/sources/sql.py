"""DuckDB SQL for parsing feed lines, used in the jobs' reference queries."""

from pyspark.sql.types import StringType

from gateline.functions.sql import is_blank, strip_whitespace
from gateline.sources.delimited import NULL_MARKERS
from gateline.sources.schemas import FEEDS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^"|][^|]*|)'

SPLIT_LINES_CTES = rf"""
feed_files(file_name, width) AS (
    VALUES ('unit_status.txt', 16), ('req_comps.txt', 8),
           ('unit_checklist_summary.txt', 8), ('email_addresses.txt', 3)),
split_lines AS (
    SELECT *, {is_blank("line_text")} AS blank,
        CASE WHEN regexp_full_match(line_text || '|', '(?:{_FIELD_PATTERN}\|)+') THEN list_transform(
            regexp_extract_all(line_text || '|', '({_FIELD_PATTERN})\|', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields,
        fields IS NULL OR len(fields) > width AS rejected
    FROM feed_lines JOIN feed_files USING (file_name))"""


def text_field(position: int) -> str:
    return f"(CASE WHEN fields[{position}] NOT IN {NULL_MARKERS} THEN fields[{position}] END)"


def integer_field(position: int, sql_type: str) -> str:
    digits = strip_whitespace(text_field(position))
    return f"(CASE WHEN {digits} SIMILAR TO '[+-]?[0-9]+' THEN try_cast({digits} AS {sql_type}) END)"


def parsed_feed_sql(feed: str) -> str:
    """Build a query that selects one feed's accepted, typed rows from ``split_lines``."""
    columns = ", ".join(
        (
            f"{text_field(position)} AS {column.name}"
            if isinstance(column.dataType, StringType)
            else f"{integer_field(position, column.dataType.simpleString())} AS {column.name}"
        )
        for position, column in enumerate(FEEDS[feed], start=1)
    )
    return f"""
    SELECT folder, {columns} FROM split_lines
    WHERE file_name = '{feed}.txt' AND NOT blank AND NOT rejected"""
