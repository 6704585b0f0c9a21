"""DuckDB common table expressions (CTEs) for report rows, the gate audit and cells.

They are written for clarity, not for scale, and assume the default ``Rules``.
"""

from gateline.functions.sql import is_blank, parse_timestamp

FAMILY_EXPR = (
    "CASE WHEN starts_with(unit_serial_number, 'Z') THEN 'tractor' ELSE 'cab' END"
)


def build_station_ctes(
    status_table: str = "unit_status", scope_prefix: str = ""
) -> str:
    """Build the CTEs derived from the status feed.

    ``scope_prefix`` is an optional grouping column name followed by a comma.
    """
    return f"""
report_rows AS (
    SELECT *, {parse_timestamp("unit_end_of_line_date")} AS end_of_line_time,
        CAST(end_of_line_time AS DATE) AS report_date,
        {parse_timestamp("validation_date")} AS validation_time,
        {FAMILY_EXPR} AS family, substr(unit_serial_number, 6) AS unit_label
    FROM {status_table}
    WHERE unit_serial_number IS NOT NULL AND end_of_line_time IS NOT NULL
        AND work_station_description IN (FROM monitored_stations)),
audited AS (
    SELECT *, coalesce(work_station_order < 182 AND validation_time > gate_time, false) AS is_late,
        date_diff('second', gate_time, validation_time) AS delay
    FROM (
        SELECT *, max(validation_time) FILTER (work_station_order = 182)
            OVER (PARTITION BY {scope_prefix} report_date, unit_serial_number) AS gate_time
        FROM report_rows)),
cohort AS (
    SELECT DISTINCT {scope_prefix} report_date, unit_serial_number, family, unit_label FROM report_rows),
station_cells AS (
    SELECT {scope_prefix} report_date, family, work_station_order AS item_order,
        work_station_description AS item_label, unit_label,
        count(employee_name) FILTER (NOT is_late) AS done_count
    FROM audited WHERE work_station_order IS NOT NULL GROUP BY ALL),
station_grid AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (unit_label, done_count) FROM station_cells)
    NATURAL JOIN (SELECT DISTINCT {scope_prefix} report_date, family, unit_label FROM station_cells)
    NATURAL LEFT JOIN station_cells),
compliance AS (
    SELECT *, CASE WHEN family = 'tractor' THEN
        CAST(round_even(CAST(complete_count AS DOUBLE) / unit_count * 100, 0) AS INT)
        END AS completion_pct
    FROM (
        SELECT {scope_prefix} report_date, family, item_order, item_label, count(*) AS unit_count,
            count(*) FILTER (coalesce(done_count, 1) = 1) AS complete_count
        FROM station_grid GROUP BY ALL))"""


STATION_CTES = build_station_ctes()

CELL_CTES = f"""{STATION_CTES},
item_rows AS (
    SELECT report_date, unit_serial_number, family, unit_label, 'station' AS item_kind,
        false AS pinned, work_station_order AS item_order, work_station_description AS item_label,
        NOT is_late AND employee_name IS NOT NULL AS done
    FROM audited
    UNION ALL
    SELECT report_date, unit_serial_number, family, unit_label, 'component',
        pinned_order IS NOT NULL, coalesce(pinned_order, display_order), component_descp,
        {is_blank("component_serial_number")} IS NOT TRUE
    FROM req_comps JOIN cohort USING (unit_serial_number)
    LEFT JOIN pinned_components USING (component_descp)
    UNION ALL
    SELECT report_date, unit_serial_number, family, unit_label, 'checklist',
        false, coalesce(item_rank, item_order), check_description, check_status = 1
    FROM unit_checklist_summary JOIN cohort USING (unit_serial_number)
    JOIN monitored_checks USING (check_description)
    WHERE family = 'tractor' OR for_cab),
serial_cells AS (
    SELECT * EXCLUDE (done), count(*) FILTER (done) AS done_count FROM item_rows
    WHERE item_order IS NOT NULL AND item_label IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT * EXCLUDE (unit_serial_number, done_count),
        CASE family WHEN 'cab' THEN 'Cab' ELSE 'Tractor' END || CASE item_kind
            WHEN 'station' THEN '' WHEN 'component' THEN '_Req_Comps' ELSE '_Checklist'
        END AS sheet,
        CAST(sum(done_count) AS BIGINT) AS done_count
    FROM serial_cells GROUP BY ALL),
open_items AS (
    SELECT DISTINCT report_date, unit_serial_number, family, item_kind, item_label
    FROM serial_cells WHERE done_count = 0)"""
