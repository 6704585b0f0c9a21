"""DuckDB reference SQL for the checklist detail queries."""

from gateline.operators.sql import STATION_CTES

_ITEM_KEY = "unit_serial_number, checklist_id, checklist_item_id"
_HAS_ITEM_KEY = "unit_serial_number || checklist_id || checklist_item_id IS NOT NULL"

_RESULTS_CTES = f"""
tries AS (
    SELECT *, result_status IS NOT DISTINCT FROM 1 AS passed,
        row_number() OVER (
            PARTITION BY {_ITEM_KEY}, step_number
            ORDER BY recorded_at DESC NULLS LAST, result_id DESC) = 1 AS is_last
    FROM checklist_details WHERE {_HAS_ITEM_KEY}),
results AS (
    SELECT {_ITEM_KEY}, count(*) AS tries, count(*) FILTER (is_last) AS steps,
        count(*) FILTER (is_last AND NOT passed) AS unpassed, bool_and(passed) AS flawless
    FROM tries GROUP BY ALL)"""

CHECKLIST_DETAIL_RECONCILIATION = f"""
WITH {_RESULTS_CTES},
summaries AS (
    SELECT {_ITEM_KEY}, count(*) AS marks, count(*) FILTER (check_status = 1) > 0 AS summary_passed
    FROM unit_checklist_summary WHERE {_HAS_ITEM_KEY} GROUP BY ALL)
SELECT {_ITEM_KEY}, coalesce(marks, 0) AS summary_rows, coalesce(tries, 0) AS detail_rows,
    summary_passed, coalesce(steps, 0) AS step_count, coalesce(unpassed, 0) AS open_steps,
    CASE WHEN marks IS NULL THEN 'no_summary' WHEN tries IS NULL THEN 'no_details'
        WHEN summary_passed = (unpassed = 0) THEN 'agrees'
        WHEN summary_passed THEN 'unsupported_pass' ELSE 'unreported_pass' END AS verdict
FROM summaries FULL JOIN results USING ({_ITEM_KEY})"""

CHECK_FIRST_PASS_YIELD = f"""
WITH {STATION_CTES}, {_RESULTS_CTES}
SELECT report_date, family, check_description, count(*) AS case_count,
    count(*) FILTER (flawless) AS first_pass_count,
    count(*) FILTER (NOT flawless AND unpassed = 0) AS reworked_count,
    case_count - first_pass_count - reworked_count AS open_count,
    first_pass_count / case_count AS first_pass_yield
FROM (SELECT DISTINCT {_ITEM_KEY}, check_description FROM unit_checklist_summary)
JOIN results USING ({_ITEM_KEY}) JOIN monitored_checks USING (check_description)
JOIN cohort USING (unit_serial_number)
WHERE family = 'tractor' OR for_cab GROUP BY 1, 2, 3"""
