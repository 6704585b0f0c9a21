"""DuckDB reference SQL for the expected results of the report queries."""

from gateline.defaults import REPORT_DAY
from gateline.operators.sql import CELL_CTES, STATION_CTES

DAILY_COHORT = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, family, unit_label, min(unit_sequence) AS unit_sequence,
    count(*) AS row_count, max(gate_time) AS gate_time,
    CASE WHEN count(gate_time) > 0 THEN 'timed'
        WHEN bool_or(work_station_order = 182) THEN 'untimed' ELSE 'absent' END AS gate_state
FROM audited GROUP BY 1, 2, 3, 4"""

VOIDED_STATUS_ROWS = f"""
WITH {STATION_CTES}
SELECT report_date, unit_serial_number, unit_sequence, work_station_order, work_station_description,
    if(is_late, NULL, employee_clock_number) AS employee_clock_number,
    if(is_late, NULL, employee_name) AS employee_name,
    if(is_late, NULL, validation_time) AS validation_time, gate_time, is_late
FROM audited"""

LATE_SIGNOFFS = f"""
WITH {STATION_CTES}
SELECT report_date,
    rank() OVER (PARTITION BY report_date ORDER BY unit_sequence NULLS LAST) AS sequence_rank,
    unit_serial_number, unit_sequence, unit_set_date, unit_end_of_line_date, unit_complete_date,
    zone_description, work_station_description, employee_clock_number, employee_name,
    validation_time, gate_time
FROM audited WHERE is_late"""

STATION_SIGNOFF_MATRIX = f"WITH {STATION_CTES} SELECT * FROM station_cells"

STATION_COMPLIANCE = f"WITH {STATION_CTES} SELECT * FROM compliance"

COMPONENT_MATRIX = f"""
WITH {CELL_CTES}
SELECT report_date, family, item_order, item_label, pinned, unit_label, done_count
FROM cells WHERE item_kind = 'component'"""

CHECKLIST_MATRIX = f"""
WITH {CELL_CTES}
SELECT report_date, family, item_order, item_label, unit_label, done_count
FROM cells WHERE item_kind = 'checklist'"""

CAB_CHECKLIST_DETAIL = f"""
WITH {STATION_CTES}
SELECT report_date, unit_label, checklist_id, checklist_item_id,
    coalesce(item_rank, item_order) AS item_order, workstation_id, workstation_name,
    check_description, check_status, CASE WHEN check_status = 1 THEN 'Yes' END AS test_status
FROM unit_checklist_summary JOIN cohort USING (unit_serial_number)
JOIN monitored_checks USING (check_description)
WHERE family = 'cab' AND for_cab"""

COMPLIANCE_GAPS = f"""
WITH {CELL_CTES}
SELECT report_date, family, item_kind, item_order, item_label, unit_label
FROM cells WHERE done_count = 0"""

DENSE_SHEET_CTES = f"""{CELL_CTES},
day_cells AS (FROM cells WHERE report_date = DATE '{REPORT_DAY}'),
filled AS (
    SELECT sheet, pinned, item_order, item_label, unit_label,
        coalesce(done_count, 1) AS cell_value, completion_pct
    FROM (SELECT DISTINCT sheet, pinned, item_order, item_label FROM day_cells)
    NATURAL JOIN (SELECT DISTINCT sheet, unit_label FROM day_cells)
    NATURAL LEFT JOIN day_cells
    NATURAL LEFT JOIN (
        SELECT 'Tractor' AS sheet, item_order, item_label, completion_pct FROM compliance
        WHERE report_date = DATE '{REPORT_DAY}' AND family = 'tractor'))"""

DAILY_REPORT_PUBLISH = f"""
WITH {DENSE_SHEET_CTES},
stored AS (
    SELECT sheet, count(DISTINCT (item_order, item_label)) AS row_count,
        count(DISTINCT unit_label) AS unit_count, count(*) FILTER (cell_value = 0) AS gap_count,
        CAST(sum(cell_value) AS BIGINT) AS cell_sum
    FROM filled GROUP BY sheet
    UNION ALL
    SELECT 'Late_SignOffs', count(*), count(DISTINCT unit_serial_number), NULL, NULL
    FROM audited WHERE is_late AND report_date = DATE '{REPORT_DAY}' HAVING count(*) > 0)
SELECT 'line_report_{REPORT_DAY}_15_35' AS run_name, sheet,
    list_position(['Tractor', 'Cab', 'Tractor_Req_Comps', 'Cab_Req_Comps', 'Cab_Checklist',
        'Tractor_Checklist', 'Late_SignOffs'], sheet) AS sheet_position,
    row_count, unit_count, gap_count, cell_sum
FROM stored"""

REPORT_BACKFILL = f"""
WITH {CELL_CTES}
SELECT report_date, sheet, count(DISTINCT (item_order, item_label)) AS row_count,
    count(DISTINCT unit_label) AS unit_count, count(*) AS cell_count,
    count(*) FILTER (done_count = 0) AS gap_count, CAST(sum(done_count) AS BIGINT) AS done_total
FROM cells GROUP BY ALL
UNION ALL
SELECT report_date, 'Late_SignOffs', count(*), count(DISTINCT unit_serial_number), NULL, NULL, NULL
FROM audited WHERE is_late GROUP BY report_date"""

WIDE_SHEET_EXPORT = f"""
WITH {DENSE_SHEET_CTES}
SELECT sheet,
    row_number() OVER (PARTITION BY sheet ORDER BY pinned, item_order, item_label) AS row_position,
    item_order, item_label, completion_pct,
    string_agg(cell_value, '|' ORDER BY unit_label) AS cell_text
FROM filled GROUP BY sheet, pinned, item_order, item_label, completion_pct
UNION ALL
SELECT sheet, 0, NULL, NULL, NULL, string_agg(DISTINCT unit_label, '|' ORDER BY unit_label)
FROM filled GROUP BY sheet"""
