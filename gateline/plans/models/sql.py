"""DuckDB reference SQL for the models' input cases and counts."""

from gateline.functions.sql import is_blank
from gateline.operators.sql import CELL_CTES, STATION_CTES

LATE_SIGNOFF_CASES = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, work_station_description, bool_or(is_late) AS is_late
FROM audited WHERE gate_time IS NOT NULL AND work_station_order < 182 GROUP BY ALL"""

CHECK_CASES = f"""
WITH {CELL_CTES}
SELECT report_date, unit_serial_number, item_label AS check_description,
    sum(done_count) = 0 AS is_failed
FROM serial_cells WHERE item_kind = 'checklist' GROUP BY ALL"""

CLUSTERED_OPEN_ITEMS = f"""
WITH {CELL_CTES}
SELECT report_date, unit_serial_number, item_kind || ' ' || item_label AS item FROM open_items
WHERE family = 'tractor'
QUALIFY count(*) OVER (PARTITION BY report_date, unit_serial_number) >= 3"""

SIGNER_COUNTS = f"""
WITH {STATION_CTES}
SELECT employee_clock_number, count(*) AS signoff_count, count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (validation_time IS NULL) AS untimed_count
FROM audited WHERE NOT {is_blank("employee_clock_number")} GROUP BY ALL"""
