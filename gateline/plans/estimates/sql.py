"""DuckDB reference SQL for the exact values that the approximate queries estimate."""

from gateline.functions.sql import parse_timestamp
from gateline.operators.sql import STATION_CTES
from gateline.plans.traceability.sql import RECORDED_SERIALS_CTE

EXACT_UNITS_AND_SIGNERS = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('week', {parse_timestamp("unit_end_of_line_date")}) AS DATE) AS week_start
    FROM unit_status)
SELECT CAST(2 - grouping(plant_code) - grouping(week_start) AS INT) AS detail_level,
    plant_code, week_start, count(*) AS row_count, count(DISTINCT unit_serial_number) AS units,
    count(DISTINCT employee_clock_number) AS signers
FROM dated WHERE week_start IS NOT NULL GROUP BY ROLLUP (plant_code, week_start)"""

EXACT_LATE_DELAYS = f"""
WITH {STATION_CTES}
SELECT work_station_description, list(delay) AS delays FROM audited WHERE is_late GROUP BY ALL"""

EXACT_FREQUENT_SERIALS = f"""
WITH {RECORDED_SERIALS_CTE}
SELECT component_serial, count(*) AS count_estimate, (SELECT count(*) FROM recorded) AS total_count
FROM recorded GROUP BY component_serial
HAVING count(*) * 1000 >= (SELECT count(*) FROM recorded)"""
