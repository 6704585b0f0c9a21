"""DuckDB reference SQL defining the expected results of the release status and trend queries."""

from gateline.functions.sql import parse_timestamp
from gateline.operators.sql import CELL_CTES, FAMILY_EXPR, STATION_CTES

UNIT_RELEASE_STATUS = f"""
WITH {CELL_CTES},
units AS (
    SELECT report_date, unit_serial_number, family, gate_time,
        count(*) FILTER (is_late) AS late_count
    FROM audited GROUP BY ALL)
SELECT report_date, unit_serial_number, family, gate_time, count(done_count) AS cell_count,
    count(*) FILTER (done_count = 0 AND item_kind = 'station') AS station_gaps,
    count(*) FILTER (done_count = 0 AND item_kind = 'component') AS component_gaps,
    count(*) FILTER (done_count = 0 AND item_kind = 'checklist') AS checklist_gaps,
    late_count, count(*) FILTER (done_count = 0) = 0 AS is_clean
FROM units NATURAL LEFT JOIN serial_cells GROUP BY ALL"""

CLEAN_UNIT_RATE_TREND = f"""
WITH days AS (
    SELECT report_date, family, count(*) AS unit_count, count(*) FILTER (is_clean) AS clean_count
    FROM ({UNIT_RELEASE_STATUS}) GROUP BY ALL)
SELECT *, clean_count / unit_count AS clean_rate,
    (SELECT sum(w.clean_count) / sum(w.unit_count) FROM days w
     WHERE w.family = d.family AND d.report_date - w.report_date BETWEEN 0 AND 6) AS rolling_rate
FROM days d"""

COMPLIANCE_ROLLUP = f"""
WITH {STATION_CTES}
SELECT CAST(3 - grouping(plant_code) - grouping(assembly_line_number)
        - grouping(zone_description) AS INT) AS detail_level,
    plant_code, assembly_line_number, zone_description, count(*) AS row_count,
    count(employee_name) FILTER (NOT is_late) AS valid_count,
    count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (NOT is_late AND employee_name IS NULL) AS unsigned_count,
    count(DISTINCT unit_serial_number) AS unit_count
FROM audited GROUP BY ROLLUP (plant_code, assembly_line_number, zone_description)
HAVING count(*) > 0"""

WEEKLY_ITEM_COMPLETION = f"""
WITH {CELL_CTES},
slots AS (
    SELECT report_date, family, item_kind, count(DISTINCT unit_label) AS units
    FROM cells GROUP BY ALL),
days AS (
    SELECT report_date, family, item_kind, item_order, item_label, units, count(*) AS existing,
        count(*) FILTER (done_count <> 1) AS faulted, count(*) FILTER (done_count > 0) AS done
    FROM cells NATURAL JOIN slots GROUP BY ALL),
weeks AS (
    SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start,
        family, item_kind, item_order, item_label,
        CAST(sum(existing) AS BIGINT) AS cell_count, CAST(sum(units) AS BIGINT) AS slot_count,
        sum(units - faulted) / sum(units) AS reported_rate, sum(done) / sum(existing) AS strict_rate
    FROM days GROUP BY ALL)
SELECT * FROM weeks NATURAL LEFT JOIN (
    SELECT week_start + 7 AS week_start, family, item_kind, item_order, item_label,
        strict_rate AS previous_strict_rate
    FROM weeks)"""

GAP_PARETO = f"""
WITH {CELL_CTES},
items AS (
    SELECT family, item_kind, item_label, count(*) FILTER (done_count = 0) AS gap_count,
        count(*) AS cell_count
    FROM cells GROUP BY ALL HAVING gap_count > 0)
SELECT *, row_number() OVER ranked AS gap_rank,
    gap_count / sum(gap_count) OVER (PARTITION BY family) AS gap_share,
    sum(gap_count) OVER ranked / sum(gap_count) OVER (PARTITION BY family) AS cumulative_share
FROM items
WINDOW ranked AS (PARTITION BY family ORDER BY gap_count DESC, item_kind, item_label)"""

LOW_COMPLETION_STREAKS = f"""
WITH {STATION_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item_order, item_label ORDER BY report_date DESC) AS n
    FROM compliance WHERE family = 'tractor'),
low AS (
    SELECT *, n - row_number() OVER (PARTITION BY item_order, item_label ORDER BY n) AS streak
    FROM numbered WHERE completion_pct < 90)
SELECT item_order, item_label, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) AS day_count, min(completion_pct) AS lowest_pct, min(n) = 1 AS is_ongoing
FROM low GROUP BY item_order, item_label, streak HAVING count(*) > 1"""

STATION_CONTROL_CHART = f"""
WITH {STATION_CTES},
days AS (
    SELECT report_date, family, item_order, item_label, count(*) AS cell_count,
        count(*) FILTER (done_count = 0) AS gap_count
    FROM station_cells GROUP BY ALL),
rates AS (
    SELECT *, gap_count / cell_count AS gap_rate,
        (sum(gap_count) OVER earlier + 1) / (sum(cell_count) OVER earlier + 2) AS baseline_rate
    FROM days
    WINDOW earlier AS (
        PARTITION BY family, item_order, item_label ORDER BY report_date
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT *, baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / cell_count) AS upper_limit,
    (gap_rate > upper_limit) IS TRUE AS is_signal
FROM rates"""

GAP_COOCCURRENCE = f"""
WITH {CELL_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY family, item_kind, item_label) AS n FROM open_items),
pairs AS (
    SELECT family, a.item_kind AS kind_a, a.item_label AS label_a, b.item_kind AS kind_b,
        b.item_label AS label_b, count(*) AS both_count, a.n AS count_a, b.n AS count_b
    FROM counted a JOIN counted b USING (report_date, unit_serial_number, family)
    WHERE [a.item_kind, a.item_label] < [b.item_kind, b.item_label]
    GROUP BY ALL HAVING count(*) > 1)
SELECT *, both_count * (SELECT count(*) FROM cohort WHERE cohort.family = pairs.family)
    / (count_a * count_b) AS lift
FROM pairs"""

LINE_FLOW_AND_BACKLOG = f"""
WITH units AS (
    SELECT min(plant_code) AS plant_code, {FAMILY_EXPR} AS family,
        CAST(min({parse_timestamp("unit_set_date")}) AS DATE) AS started,
        CAST(min({parse_timestamp("unit_end_of_line_date")}) AS DATE) AS gone,
        CAST(min({parse_timestamp("unit_complete_date")}) AS DATE) AS completed
    FROM unit_status WHERE unit_serial_number IS NOT NULL GROUP BY unit_serial_number),
days AS (
    SELECT DISTINCT plant_code, family, unnest([started, gone, completed]) AS flow_date FROM units)
SELECT days.*, count(*) FILTER (started = flow_date) AS started_count,
    count(*) FILTER (gone = flow_date) AS left_count,
    count(*) FILTER (completed = flow_date) AS completed_count,
    count(*) FILTER (started <= flow_date AND (gone <= flow_date) IS NOT TRUE) AS on_line_count,
    count(*) FILTER (gone <= flow_date AND (completed <= flow_date) IS NOT TRUE) AS awaiting_count
FROM days JOIN units
    ON days.plant_code IS NOT DISTINCT FROM units.plant_code AND days.family = units.family
WHERE flow_date IS NOT NULL GROUP BY 1, 2, 3"""
