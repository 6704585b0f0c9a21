"""DuckDB reference SQL for the feed data quality queries."""

from gateline.defaults import REPORT_DAY
from gateline.functions.sql import is_blank, parse_timestamp, strip_whitespace, tokenize
from gateline.operators.sql import STATION_CTES
from gateline.sources.schemas import FEEDS
from gateline.sources.sql import SPLIT_LINES_CTES, integer_field, text_field


def _is_invalid_integer(position: int, sql_type: str) -> str:
    return f"(NOT {is_blank(text_field(position))} AND {integer_field(position, sql_type)} IS NULL)"


FEED_LINE_FAULTS = f"""
WITH {SPLIT_LINES_CTES}
SELECT line_id, folder, file_name, line_text,
    CASE WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN CASE file_name
            WHEN 'unit_status.txt' THEN {_is_invalid_integer(3, "BIGINT")} OR {_is_invalid_integer(11, "INT")}
            WHEN 'req_comps.txt' THEN {_is_invalid_integer(3, "BIGINT")} OR {_is_invalid_integer(7, "INT")}
            WHEN 'unit_checklist_summary.txt'
                THEN {_is_invalid_integer(4, "INT")} OR {_is_invalid_integer(8, "INT")}
        END THEN 'bad_integer'
    END AS fault,
    CAST(len(fields) AS INT) AS field_count, rejected
FROM split_lines WHERE NOT blank AND fault IS NOT NULL"""

FEED_DELIVERY_CHECK = f"""
WITH {SPLIT_LINES_CTES},
counts AS (
    SELECT folder, file_name, count(line_id) AS line_count, count(*) FILTER (blank) AS blank_count,
        count(*) FILTER (rejected) AS rejected_count,
        count(*) FILTER (NOT blank AND NOT rejected) AS row_count
    FROM (SELECT DISTINCT folder FROM feed_lines) CROSS JOIN feed_files
    LEFT JOIN split_lines USING (folder, file_name) GROUP BY ALL)
SELECT folder, file_name,
    CASE WHEN line_count = 0 THEN 'missing' WHEN row_count = 0 THEN 'empty' ELSE 'loaded' END
        AS delivery_state,
    line_count, blank_count, rejected_count, row_count
FROM counts"""

FEED_COLUMN_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{feed}' AS feed_name, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count(v) AS null_count, count(*) FILTER ({is_blank("v")}) AS blank_count,
    count(*) FILTER ({strip_whitespace("v")} NOT IN ('', v)) AS padded_count,
    count(DISTINCT v) AS distinct_count, CAST(max(length(v)) FILTER (is_text) AS INT) AS max_length
FROM (SELECT CAST({name} AS VARCHAR) AS v, typeof({name}) = 'VARCHAR' AS is_text FROM {feed})"""
    for feed, schema in FEEDS.items()
    for name in schema.names
)

TIME_TEXT_AUDIT = f"""
WITH texts AS (
    SELECT column_name, v, {parse_timestamp("v")} AS standard,
        {parse_timestamp("v", "%m/%d/%Y %H:%M")} AS slashed, {parse_timestamp("v", "%Y-%m-%d")} AS day_only
    FROM unit_status UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        unit_set_date, unit_end_of_line_date, unit_complete_date, validation_date)))
SELECT column_name,
    CASE WHEN v IS NULL THEN 'missing' WHEN {is_blank("v")} THEN 'blank'
        WHEN standard IS NOT NULL THEN 'standard' WHEN slashed IS NOT NULL THEN 'slashed'
        WHEN day_only IS NOT NULL THEN 'day_only' ELSE 'unreadable' END AS text_form,
    count(*) AS row_count, min(coalesce(standard, slashed, day_only)) AS earliest_time,
    max(coalesce(standard, slashed, day_only)) AS latest_time
FROM texts GROUP BY ALL"""

STATUS_ROW_FUNNEL = f"""
WITH {STATION_CTES},
outcomes AS (
    SELECT plant_code, unit_serial_number,
        CASE WHEN unit_serial_number IS NULL THEN 'no_serial'
            WHEN (work_station_description IN (FROM monitored_stations)) IS NOT TRUE
                THEN 'unmonitored'
            WHEN {is_blank("unit_end_of_line_date")} IS NOT FALSE THEN 'no_end_date'
            WHEN {parse_timestamp("unit_end_of_line_date")} IS NULL THEN 'bad_end_date' END AS outcome
    FROM unit_status
    UNION ALL
    SELECT plant_code, unit_serial_number,
        CASE WHEN work_station_order IS NULL THEN 'no_order' WHEN is_late THEN 'late'
            WHEN employee_name IS NULL THEN 'unsigned' ELSE 'counted' END
    FROM audited)
SELECT plant_code, outcome, count(*) AS row_count, count(DISTINCT unit_serial_number) AS unit_count
FROM outcomes WHERE outcome IS NOT NULL GROUP BY ALL"""

FEED_RECONCILIATION = f"""
WITH {STATION_CTES},
serials AS (
    SELECT unit_serial_number AS serial FROM unit_status
    UNION SELECT unit_serial_number FROM req_comps
    UNION SELECT unit_serial_number FROM unit_checklist_summary),
counts AS (
    SELECT serial AS unit_serial_number,
        (SELECT count(*) FROM unit_status f WHERE f.unit_serial_number = serial) AS status_rows,
        (SELECT count(*) FROM req_comps f WHERE f.unit_serial_number = serial) AS component_rows,
        (SELECT count(*) FROM unit_checklist_summary f WHERE f.unit_serial_number = serial)
            AS checklist_rows,
        EXISTS (FROM cohort c WHERE c.unit_serial_number = serial) AS in_cohort
    FROM serials WHERE serial IS NOT NULL)
SELECT * FROM counts WHERE 0 IN (status_rows, component_rows, checklist_rows) OR NOT in_cohort"""

_RULE_NAME_CTES = """
listed AS (
    SELECT 'station' AS rule_kind, work_station_description AS rule_name FROM monitored_stations
    UNION ALL SELECT 'check', check_description FROM monitored_checks
    UNION ALL SELECT 'pin', component_descp FROM pinned_components),
used AS (
    SELECT 'station' AS rule_kind, work_station_description AS feed_text, unit_serial_number
    FROM unit_status
    UNION ALL SELECT 'check', check_description, unit_serial_number FROM unit_checklist_summary
    UNION ALL SELECT 'pin', component_descp, unit_serial_number FROM req_comps)"""

RULE_COVERAGE = f"""
WITH {_RULE_NAME_CTES}
SELECT listed.rule_kind, rule_name, count(feed_text) > 0 AS in_use, count(feed_text) AS row_count,
    count(DISTINCT unit_serial_number) FILTER (unit_serial_number LIKE 'Z%') AS tractor_count,
    count(DISTINCT unit_serial_number) FILTER (unit_serial_number NOT LIKE 'Z%') AS cab_count
FROM listed LEFT JOIN used ON used.rule_kind = listed.rule_kind AND feed_text = rule_name
GROUP BY ALL"""

# DuckDB's levenshtein counts bytes, so each pair is first re-encoded as single-byte characters.
NEAR_MISS_NAMES = f"""
WITH {_RULE_NAME_CTES},
texts AS (
    SELECT rule_kind, feed_text, count(*) AS row_count FROM used
    WHERE feed_text IS NOT NULL AND NOT EXISTS (
        FROM listed WHERE listed.rule_kind = used.rule_kind AND rule_name = feed_text)
    GROUP BY ALL),
pairs AS (
    SELECT *,
        regexp_extract_all(lower(array_to_string({tokenize("feed_text")}, ' ')), '.') AS typed,
        regexp_extract_all(lower(array_to_string({tokenize("rule_name")}, ' ')), '.') AS meant
    FROM texts JOIN listed USING (rule_kind)),
distances AS (
    SELECT *, CAST(levenshtein(
        array_to_string([chr(coalesce(list_position(meant, c), 0) + 1) FOR c IN typed], ''),
        array_to_string([chr(list_position(meant, c) + 1) FOR c IN meant], '')) AS INT)
        AS edit_distance
    FROM pairs)
SELECT rule_kind, feed_text, rule_name, edit_distance, row_count FROM distances
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY rule_kind, feed_text ORDER BY edit_distance, rule_name) = 1
"""

STATUS_ARCHIVE_BY_DAY = f"""
WITH archive AS (
    SELECT unit_serial_number, CAST({parse_timestamp("unit_end_of_line_date")} AS DATE) AS report_date,
        {parse_timestamp("validation_date")} AS validation_time
    FROM unit_status)
SELECT report_date,
    CASE report_date - DATE '{REPORT_DAY}'
        WHEN -1 THEN 'yesterday' WHEN 0 THEN 'today' WHEN 1 THEN 'tomorrow' END AS day_tag,
    count(*) AS row_count, count(DISTINCT unit_serial_number) AS unit_count,
    min(validation_time) AS first_validation, max(validation_time) AS last_validation
FROM archive GROUP BY report_date"""
