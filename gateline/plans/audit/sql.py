"""DuckDB reference SQL for the audit queries."""

from gateline.functions.sql import is_blank, parse_timestamp
from gateline.operators.sql import STATION_CTES

ABSENT_STATION_CELLS = f"""
WITH {STATION_CTES}
SELECT report_date, family, item_order, item_label, unit_label,
    count(done_count) OVER item AS present_units, count(*) OVER item AS unit_count
FROM station_grid
WINDOW item AS (PARTITION BY report_date, family, item_order, item_label)
QUALIFY done_count IS NULL"""

MISSING_COMPONENT_SERIALS = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, component_descp,
    count(*) FILTER (component_serial_number IS NULL) AS null_count,
    count(*) FILTER ({is_blank("component_serial_number")}) AS blank_count,
    null_count > 0 AS hidden_by_null
FROM req_comps JOIN cohort USING (unit_serial_number)
WHERE component_descp IS NOT NULL
GROUP BY 1, 2, 3 HAVING null_count + blank_count = count(*)"""

UNIT_LABEL_COLLISIONS = f"""
WITH {STATION_CTES}
SELECT report_date, family, unit_label, unit_serial_number,
    count(*) OVER (PARTITION BY report_date, family, unit_label) AS serial_count
FROM cohort QUALIFY serial_count > 1"""

UNITS_ON_SEVERAL_DAYS = f"""
WITH {STATION_CTES}
SELECT unit_serial_number, count(DISTINCT report_date) AS day_count,
    min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) FILTER (is_late) AS late_by_day,
    count(*) FILTER (work_station_order < 182 AND validation_time > last_gate) AS late_overall
FROM (SELECT *, max(gate_time) OVER (PARTITION BY unit_serial_number) AS last_gate FROM audited)
GROUP BY 1 HAVING day_count > 1"""

UNITS_MISSED_BY_SCHEDULE = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, family, min(end_of_line_time) AS end_of_line_time,
    count(*) AS row_count, count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (NOT is_late AND employee_name IS NULL) AS unsigned_count
FROM audited GROUP BY 1, 2, 3 HAVING CAST(min(end_of_line_time) AS TIME) > TIME '15:35:00'"""

REPEATED_SIGNOFFS = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, work_station_order, work_station_description,
    count(*) AS signoff_count, count(DISTINCT employee_name) AS name_count,
    min(validation_time) AS first_time, max(validation_time) AS last_time
FROM audited WHERE NOT is_late AND work_station_order IS NOT NULL AND employee_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

DOUBTFUL_SIGNOFFS = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, work_station_description, employee_clock_number,
    employee_name, validation_date, {is_blank("employee_name")} AS blank_name,
    {is_blank("employee_clock_number")} IS NOT FALSE AS no_clock,
    validation_time IS NULL AS no_time,
    (validation_time < {parse_timestamp("unit_set_date")}) IS TRUE AS before_start
FROM audited
WHERE NOT is_late AND work_station_order IS NOT NULL AND employee_name IS NOT NULL
    AND (blank_name OR no_clock OR no_time OR before_start)"""

LATE_RATE_BY_EMPLOYEE = f"""
WITH {STATION_CTES}
SELECT employee_clock_number, count(*) AS signoff_count, count(*) FILTER (is_late) AS late_count,
    late_count / signoff_count AS late_rate,
    count(DISTINCT unit_serial_number) FILTER (is_late) AS late_units,
    max(delay) FILTER (is_late) AS max_delay_seconds
FROM audited WHERE work_station_order < 182 AND delay IS NOT NULL GROUP BY 1"""

SIGNOFF_BURSTS = f"""
WITH signoffs AS (
    SELECT DISTINCT employee_clock_number, unit_serial_number, work_station_description,
        {parse_timestamp("validation_date")} AS signed_at
    FROM unit_status),
pauses AS (
    SELECT *, date_diff('second', lag(signed_at) OVER (
        PARTITION BY employee_clock_number ORDER BY signed_at), signed_at) AS pause
    FROM signoffs WHERE COLUMNS(*) IS NOT NULL),
chains AS (
    SELECT *, count(*) FILTER (pause > 60)
        OVER (PARTITION BY employee_clock_number ORDER BY signed_at) AS chain_number
    FROM pauses)
SELECT employee_clock_number, min(signed_at) AS burst_start, max(signed_at) AS burst_end,
    count(*) AS signoff_count, count(DISTINCT unit_serial_number) AS unit_count,
    count(DISTINCT work_station_description) AS station_count
FROM chains GROUP BY employee_clock_number, chain_number HAVING count(*) >= 5"""

SELF_INSPECTED_UNITS = f"""
WITH {STATION_CTES},
signed AS (
    SELECT report_date, unit_serial_number, employee_clock_number, work_station_order
    FROM report_rows WHERE employee_name IS NOT NULL AND NOT {is_blank("employee_clock_number")})
SELECT report_date, unit_serial_number, employee_clock_number, count(*) AS own_signoffs
FROM signed SEMI JOIN (FROM signed WHERE work_station_order = 182)
    USING (report_date, unit_serial_number, employee_clock_number)
WHERE work_station_order < 182 GROUP BY ALL"""

SKIPPED_STATIONS_ON_LINE = f"""
WITH on_line AS (
    FROM unit_status NATURAL JOIN monitored_stations
    ANTI JOIN (FROM unit_status WHERE NOT {is_blank("unit_end_of_line_date")})
        USING (unit_serial_number)),
progress AS (
    SELECT unit_serial_number,
        max(work_station_order) FILTER (employee_name IS NOT NULL) AS reached_order,
        count({parse_timestamp("validation_date")}) FILTER (work_station_order = 182) > 0 AS is_gated
    FROM on_line GROUP BY ALL)
SELECT unit_serial_number, work_station_order, work_station_description, reached_order,
    work_station_order < 182 AND is_gated AS would_be_late
FROM on_line JOIN progress USING (unit_serial_number)
WHERE work_station_order < reached_order GROUP BY ALL HAVING count(employee_name) = 0"""

_ORDER_TIMES_CTES = f"""{STATION_CTES},
order_times AS (
    SELECT report_date, unit_serial_number, family, work_station_order,
        max(validation_time) AS signed_at, max(validation_time) FILTER (NOT is_late) AS valid_at
    FROM audited WHERE work_station_order IS NOT NULL AND validation_time IS NOT NULL
    GROUP BY ALL)"""

OUT_OF_ORDER_SIGNOFFS = f"""
WITH {_ORDER_TIMES_CTES}
SELECT report_date, unit_serial_number, own.work_station_order, own.signed_at,
    count(*) AS overtaken_by,
    max(date_diff('second', other.signed_at, own.signed_at)) AS lag_seconds
FROM order_times own JOIN order_times other USING (report_date, unit_serial_number)
WHERE other.work_station_order > own.work_station_order AND other.signed_at < own.signed_at
GROUP BY ALL"""

GATE_CHOICE_COMPARISON = f"""
WITH {_ORDER_TIMES_CTES},
gates AS (
    SELECT report_date, unit_serial_number, g.family, g.work_station_order AS gate_order,
        count(*) FILTER (
            r.work_station_order < g.work_station_order AND r.validation_time > g.signed_at) AS late
    FROM order_times g JOIN report_rows r USING (report_date, unit_serial_number) GROUP BY ALL)
SELECT family, gate_order, count(*) AS gated_units, CAST(sum(late) AS BIGINT) AS late_count,
    count(*) FILTER (late > 0) AS late_units
FROM gates GROUP BY ALL"""

STATION_TRANSIT_TIMES = f"""
WITH {_ORDER_TIMES_CTES},
steps AS (
    SELECT family, work_station_order AS from_order, lead(work_station_order) OVER unit AS to_order,
        date_diff('second', valid_at, lead(valid_at) OVER unit) AS length
    FROM order_times WHERE valid_at IS NOT NULL
    WINDOW unit AS (PARTITION BY report_date, unit_serial_number ORDER BY work_station_order))
SELECT family, from_order, to_order, count(*) AS step_count,
    count(*) FILTER (length < 0) AS backward_count,
    list(length ORDER BY length)[(count(*) * 50 + 99) // 100] AS median_seconds,
    list(length ORDER BY length)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM steps WHERE to_order IS NOT NULL GROUP BY 1, 2, 3"""

AUDIT_SAMPLE = f"""
WITH {STATION_CTES}
SELECT report_date, family, unit_serial_number,
    row_number() OVER (
        PARTITION BY report_date, family
        ORDER BY sha256(strftime(report_date, '%Y-%m-%d') || '|' || unit_serial_number)
    ) AS draw_rank,
    count(*) OVER (PARTITION BY report_date, family) AS unit_count
FROM cohort QUALIFY draw_rank <= ceil(unit_count / 20)"""
