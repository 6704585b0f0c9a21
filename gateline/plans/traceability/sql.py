"""DuckDB reference SQL defining the expected results of the traceability queries."""

from gateline.functions.sql import strip_whitespace
from gateline.operators.sql import STATION_CTES

RECORDED_SERIALS_CTE = f"""
recorded AS (
    SELECT unit_serial_number, component_code,
        {strip_whitespace("component_serial_number")} AS component_serial
    FROM req_comps WHERE component_serial <> '')"""

REUSED_COMPONENT_SERIALS = f"""
WITH {RECORDED_SERIALS_CTE}
SELECT component_code, component_serial, count(DISTINCT unit_serial_number) AS unit_count,
    count(*) AS row_count, min(unit_serial_number) AS first_unit,
    max(unit_serial_number) AS last_unit
FROM recorded WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING unit_count > 1"""

SHARED_SERIAL_CLUSTERS = f"""
WITH RECURSIVE {RECORDED_SERIALS_CTE},
links AS (
    SELECT DISTINCT x.unit_serial_number AS a, y.unit_serial_number AS b
    FROM recorded x JOIN recorded y USING (component_code, component_serial)
    WHERE length(component_serial) >= 10 AND a <> b),
connected(a, b) AS (
    FROM links UNION SELECT connected.a, links.b FROM connected JOIN links ON connected.b = links.a)
SELECT a AS unit_serial_number, min(b) AS cluster_serial, count(*) AS cluster_size
FROM connected GROUP BY a"""

_ASSEMBLY_CTES = f"""{STATION_CTES}, {RECORDED_SERIALS_CTE},
links AS (
    SELECT DISTINCT unit_serial_number AS whole, component_serial AS part FROM recorded
    WHERE whole <> part AND part IN (SELECT unit_serial_number FROM unit_status)),
paths(units) AS (
    SELECT [whole, part] FROM links
    UNION ALL
    SELECT list_append(units, part) FROM paths JOIN links ON whole = units[-1]
    WHERE NOT list_contains(units, part)),
shortest AS (
    SELECT units[1] AS unit_serial_number, units[-1] AS contained_serial,
        CAST(min(len(units)) - 1 AS INT) AS link_count
    FROM paths GROUP BY ALL)"""

ASSEMBLY_TRACE = f"""
WITH RECURSIVE {_ASSEMBLY_CTES}
SELECT *, (SELECT count(*) FROM audited a WHERE is_late AND a.unit_serial_number = contained_serial)
    AS late_count
FROM shortest"""

INHERITED_CAB_FAILURES = f"""
WITH {RECORDED_SERIALS_CTE},
results AS (
    SELECT unit_serial_number AS serial, check_description,
        if(count(*) FILTER (check_status = 1) > 0, 'passed', 'failed') AS result
    FROM unit_checklist_summary JOIN monitored_checks USING (check_description)
    WHERE for_cab GROUP BY ALL)
SELECT DISTINCT unit_serial_number AS tractor_serial, component_serial AS cab_serial,
    cab.check_description, coalesce(tractor.result, 'absent') AS tractor_result
FROM recorded JOIN results cab ON cab.serial = component_serial AND cab.result = 'failed'
LEFT JOIN results tractor
    ON tractor.serial = unit_serial_number AND tractor.check_description = cab.check_description
WHERE unit_serial_number LIKE 'Z%' AND component_serial NOT LIKE 'Z%'"""

COMPONENT_RECALL_SCOPE = f"""
WITH RECURSIVE {_ASSEMBLY_CTES},
lots AS (
    SELECT *, {strip_whitespace("first_serial")} AS low, {strip_whitespace("last_serial")} AS high
    FROM recalled_lots WHERE low <> ''),
holders AS (
    SELECT DISTINCT lot_id, recall_code, unit_serial_number AS holder_serial
    FROM lots JOIN recorded USING (component_code) WHERE component_serial BETWEEN low AND high),
reached AS (
    SELECT *, holder_serial AS unit_serial_number, 0 AS link_count FROM holders
    UNION ALL
    SELECT holders.*, unit_serial_number, link_count
    FROM holders JOIN shortest ON contained_serial = holder_serial),
finished AS (
    SELECT unit_serial_number, family, max(report_date) AS report_date FROM cohort GROUP BY ALL)
SELECT lot_id, recall_code, unit_serial_number, family, report_date, link_count, holder_serial
FROM reached JOIN finished USING (unit_serial_number)
QUALIFY row_number() OVER (
    PARTITION BY lot_id, unit_serial_number ORDER BY link_count, holder_serial) = 1"""
