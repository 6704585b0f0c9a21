"""DuckDB SQL reference implementations of the snapshot queries."""

from gateline.functions.sql import parse_timestamp
from gateline.operators.sql import build_station_ctes

_TIMELINE_CTE = """
timeline AS (
    SELECT snapshot_id, taken_at, row_number() OVER (ORDER BY taken_at, snapshot_id) AS n
    FROM snapshot_log WHERE arrived_at IS NOT NULL)"""

SNAPSHOT_CTES = (
    f"{_TIMELINE_CTE}, {build_station_ctes('status_snapshots', 'snapshot_id,')}"
)

_STATE_CTES = f"""{_TIMELINE_CTE},
states AS (
    SELECT n, snapshot_id, unit_serial_number, work_station_description, employee_name,
        {parse_timestamp("validation_date")} AS validation_time
    FROM status_snapshots JOIN timeline USING (snapshot_id)
    WHERE unit_serial_number IS NOT NULL AND work_station_description IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY n, unit_serial_number, work_station_description
        ORDER BY validation_time DESC NULLS LAST, employee_name DESC NULLS LAST) = 1)"""

SNAPSHOT_CHANGES = f"""
WITH {_STATE_CTES}
SELECT timeline.snapshot_id, unit_serial_number, work_station_description,
    CASE WHEN earlier.snapshot_id IS NULL THEN 'added' WHEN later.snapshot_id IS NULL THEN 'removed'
        WHEN earlier.employee_name IS NULL AND later.employee_name IS NOT NULL THEN 'signed'
        WHEN earlier.employee_name IS NOT NULL AND later.employee_name IS NULL THEN 'withdrawn'
        WHEN earlier.employee_name <> later.employee_name
            OR earlier.validation_time IS DISTINCT FROM later.validation_time THEN 'altered'
    END AS change_kind,
    earlier.employee_name AS old_employee_name, earlier.validation_time AS old_validation_time,
    later.employee_name AS new_employee_name, later.validation_time AS new_validation_time
FROM (SELECT * REPLACE (n + 1 AS n) FROM states) earlier
FULL JOIN states later USING (n, unit_serial_number, work_station_description)
JOIN timeline USING (n)
WHERE timeline.n > 1 AND change_kind IS NOT NULL"""

SIGNOFF_HISTORY = f"""
WITH {_STATE_CTES},
runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY unit_serial_number, work_station_description, employee_name, validation_time
        ORDER BY n) AS run
    FROM states),
versions AS (
    SELECT * EXCLUDE (n, snapshot_id), min(n) AS first_n, max(n) AS last_n FROM runs GROUP BY ALL)
SELECT unit_serial_number, work_station_description,
    CAST(row_number() OVER (
        PARTITION BY unit_serial_number, work_station_description ORDER BY first_n) AS INT)
        AS version_number,
    employee_name, validation_time, opening.taken_at AS valid_from, closing.taken_at AS valid_to
FROM versions JOIN timeline opening ON opening.n = first_n
LEFT JOIN timeline closing ON closing.n = last_n + 1"""

STATUS_SNAPSHOT_UPSERT = f"""
WITH {_STATE_CTES}
SELECT unit_serial_number, work_station_description, employee_name, validation_time,
    arg_min(snapshot_id, n) OVER held AS first_snapshot_id, snapshot_id AS last_snapshot_id,
    n = (SELECT max(n) FROM timeline) AS in_latest
FROM states
WINDOW held AS (PARTITION BY unit_serial_number, work_station_description)
QUALIFY n = max(n) OVER held"""

LATE_VERDICT_RETRACTIONS = f"""
WITH {SNAPSHOT_CTES},
verdicts AS (FROM audited JOIN timeline USING (snapshot_id))
SELECT DISTINCT later.snapshot_id, report_date, unit_serial_number, work_station_order,
    work_station_description, validation_time, earlier.gate_time AS old_gate_time,
    later.gate_time AS new_gate_time
FROM verdicts earlier JOIN verdicts later USING (
    report_date, unit_serial_number, work_station_order, work_station_description, validation_time)
WHERE later.n = earlier.n + 1 AND earlier.is_late AND NOT later.is_late"""

GAP_CLOSURE_TIMES = f"""
WITH {SNAPSHOT_CTES},
seen AS (FROM station_cells JOIN timeline USING (snapshot_id)),
gaps AS (
    SELECT report_date, family, item_order, item_label, unit_label, min(n) AS first_n,
        min(taken_at) AS opened_at, count(*) AS gap_snapshots
    FROM seen WHERE done_count = 0 GROUP BY ALL),
closed AS (
    SELECT gaps.*, min(taken_at) FILTER (n > first_n AND done_count > 0) AS closed_at
    FROM gaps NATURAL JOIN seen GROUP BY ALL)
SELECT report_date, family, item_order, item_label, unit_label, opened_at, closed_at,
    date_diff('second', opened_at, closed_at) AS open_seconds, gap_snapshots
FROM closed"""

LATE_AUDIT_RESTATEMENT = f"""
WITH {SNAPSHOT_CTES},
sources AS (
    SELECT report_date, arg_max(snapshot_id, n) AS snapshot_id
    FROM cohort JOIN timeline USING (snapshot_id) GROUP BY report_date)
SELECT report_date, snapshot_id, unit_serial_number, work_station_description,
    employee_clock_number, employee_name, validation_time, gate_time
FROM audited NATURAL JOIN sources WHERE is_late"""

_RUNS_CTE = """
runs AS (
    SELECT run_date, (
        SELECT snapshot_id FROM snapshot_log WHERE arrived_at <= run_date + TIME '15:35:00'
        ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1) AS source
    FROM (SELECT DISTINCT CAST(taken_at AS DATE) AS run_date FROM snapshot_log))"""

SCHEDULED_RUNS_WITH_RESTART = f"""
WITH {SNAPSHOT_CTES}, {_RUNS_CTE},
counts AS (
    SELECT *,
        (SELECT count(*) FROM cohort WHERE report_date = run_date AND snapshot_id = source)
            AS unit_count,
        (SELECT count(*) FROM audited
         WHERE report_date = run_date AND snapshot_id = source AND is_late) AS late_count,
        (SELECT count(*) FROM station_cells WHERE report_date = run_date AND snapshot_id = source)
            AS cell_count,
        (SELECT count(*) FROM station_cells
         WHERE report_date = run_date AND snapshot_id = source AND done_count = 0) AS gap_count
    FROM runs)
SELECT run_date, source AS snapshot_id, cell_count > 0 AS published,
    CASE WHEN published THEN strftime(run_date, 'line_report_%Y-%m-%d_15_35') END AS run_name,
    unit_count, late_count, cell_count, gap_count
FROM counts"""

REPORT_DRIFT_AFTER_RUN = f"""
WITH {SNAPSHOT_CTES}, {_RUNS_CTE},
last_seen AS (
    SELECT report_date, arg_max(snapshot_id, n) AS settled
    FROM cohort JOIN timeline USING (snapshot_id)
    WHERE CAST(taken_at AS DATE) <= report_date + 1 GROUP BY report_date)
SELECT report_date, item_order, item_label,
    max(unit_count) FILTER (snapshot_id = source) AS reported_units,
    max(completion_pct) FILTER (snapshot_id = source) AS reported_pct,
    max(unit_count) FILTER (snapshot_id = settled) AS settled_units,
    max(completion_pct) FILTER (snapshot_id = settled) AS settled_pct,
    settled_pct - reported_pct AS drift_pct
FROM compliance LEFT JOIN last_seen USING (report_date) JOIN runs ON run_date = report_date
WHERE family = 'tractor' AND snapshot_id IN (source, settled) GROUP BY 1, 2, 3"""
