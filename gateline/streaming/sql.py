"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from gateline.functions.sql import is_blank, parse_timestamp
from gateline.operators.sql import FAMILY_EXPR, STATION_CTES
from gateline.plans.snapshots.sql import SNAPSHOT_CTES

STREAM_LATE_SIGNOFF_ALERTS = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, gate_time, count(*) AS late_count,
    max(delay) AS max_delay_seconds
FROM audited WHERE is_late GROUP BY ALL"""

STREAM_HOURLY_SIGNOFFS = f"""
WITH signoffs AS (
    SELECT DISTINCT unit_serial_number, work_station_description, employee_clock_number,
        {parse_timestamp("validation_date")} AS signed_at
    FROM unit_status NATURAL JOIN monitored_stations
    WHERE unit_serial_number IS NOT NULL AND employee_name IS NOT NULL AND signed_at IS NOT NULL)
SELECT date_trunc('hour', signed_at) AS hour_start, work_station_description,
    count(*) AS signoff_count
FROM signoffs GROUP BY ALL"""

STREAM_CHECKLIST_PROGRESS = f"""
WITH checks AS (
    SELECT unit_serial_number, {FAMILY_EXPR} AS family, check_description,
        count(*) FILTER (check_status = 1) > 0 AS passed
    FROM unit_checklist_summary NATURAL JOIN monitored_checks
    WHERE unit_serial_number IS NOT NULL AND (family = 'tractor' OR for_cab) GROUP BY ALL),
required AS (
    SELECT * FROM (SELECT DISTINCT unit_serial_number, family FROM checks)
    JOIN monitored_checks ON family = 'tractor' OR for_cab)
SELECT unit_serial_number, family, count(*) FILTER (passed) AS passed_checks,
    count(*) FILTER (NOT passed) AS open_checks, count(*) FILTER (passed IS NULL) AS unseen_checks
FROM required NATURAL LEFT JOIN checks GROUP BY ALL"""

STREAM_BLANK_COMPONENT_ALERTS = f"""
WITH {STATION_CTES}
SELECT DISTINCT report_date, unit_serial_number, family, component_descp
FROM cohort JOIN req_comps USING (unit_serial_number)
WHERE component_descp IS NOT NULL AND {is_blank("component_serial_number")}"""

STREAM_GATE_OVERDUE = f"""
WITH {STATION_CTES},
units AS (
    SELECT report_date, unit_serial_number, min(end_of_line_time) + INTERVAL 2 HOURS AS due_at,
        min(validation_time) FILTER (work_station_order = 182) AS first_gate_time
    FROM report_rows GROUP BY 1, 2)
SELECT * FROM units
WHERE due_at < (SELECT max(end_of_line_time) FROM report_rows)
    AND (first_gate_time IS NULL OR first_gate_time > due_at)"""

REFRESH_ON_ARRIVAL = f"""
WITH {SNAPSHOT_CTES},
sources AS (
    SELECT CAST(taken_at AS DATE) AS report_date, arg_max(snapshot_id, n) AS snapshot_id
    FROM timeline GROUP BY 1)
SELECT * FROM sources NATURAL JOIN compliance"""
