"""DuckDB reference SQL for the mailing queries."""

from gateline.defaults import REPORT_DAY
from gateline.functions.sql import (
    fill_template,
    parse_timestamp,
    strip_whitespace,
    title_case,
    tokenize,
)
from gateline.operators.sql import CELL_CTES, STATION_CTES

RECIPIENT_LIST = """
SELECT split_part(email_address, '.', 1) AS first_name, email_address FROM email_addresses
WHERE report_code = 'UNITEOL' AND plant IS NOT NULL AND email_address IS NOT NULL"""

_FILES_CTE = """
files AS (
    SELECT *, coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
        string_split(file_path, '/')[-1] AS file_name,
        starts_with(file_name, 'line_report_') AS is_report
    FROM report_files)"""

LATEST_REPORT_FILE = f"""
WITH {_FILES_CTE}
SELECT folder, file_count, report_count, file_path, modified_at, size_bytes
FROM (
    SELECT folder, count(*) AS file_count, count(*) FILTER (is_report) AS report_count
    FROM files GROUP BY folder)
LEFT JOIN (
    SELECT * FROM files WHERE is_report
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path DESC) = 1
) USING (folder)"""

MAIL_TEMPLATE_FILL = f"""
WITH words AS (SELECT {tokenize("first_name")}[1] AS word FROM ({RECIPIENT_LIST})),
names AS (SELECT DISTINCT {title_case("word")} AS greeting_name FROM words WHERE word IS NOT NULL)
SELECT template_name, greeting_name, mail_subject,
    {fill_template("mail_body", "greeting_name")} AS mail_body
FROM names CROSS JOIN mail_templates"""

CONTACT_CTES = f"""
contact_lines AS (
    SELECT {tokenize("first_name || chr(9) || email_address")} AS words FROM ({RECIPIENT_LIST})),
contacts AS (
    SELECT words[2] AS recipient, {title_case("words[1]")} AS greeting_name
    FROM contact_lines WHERE len(words) >= 2)"""

REPORT_OUTBOX = f"""
WITH {CELL_CTES}, {_FILES_CTE}, {CONTACT_CTES}
SELECT recipient, greeting_name, mail_subject,
    {fill_template("mail_body", "greeting_name")} AS mail_body,
    (SELECT file_path FROM files WHERE is_report ORDER BY modified_at DESC, file_path DESC LIMIT 1)
        AS report_path,
    'unit_checklist_details.txt' AS details_file
FROM contacts CROSS JOIN mail_templates
WHERE template_name = 'daily' AND EXISTS (FROM cells WHERE report_date = DATE '{REPORT_DAY}')"""

SUBSCRIPTION_AUDIT = f"""
WITH mailboxes AS (
    SELECT lower({strip_whitespace("email_address")}) AS mailbox, count(*) AS entry_count,
        count(plant) FILTER (report_code = 'UNITEOL') AS listed_count
    FROM email_addresses WHERE upper({strip_whitespace("report_code")}) = 'UNITEOL' GROUP BY ALL)
SELECT *,
    CASE WHEN listed_count = 0 THEN 'never_listed'
        WHEN len({tokenize("mailbox")}) > 1 OR mailbox NOT LIKE '%@%.%' OR mailbox LIKE '%@%@%'
            OR list_contains(regexp_split_to_array(mailbox, '[@.]'), '') THEN 'malformed'
        WHEN listed_count > 1 THEN 'listed_repeatedly' END AS finding
FROM mailboxes WHERE mailbox <> '' AND finding IS NOT NULL"""

REPORT_ARCHIVE_GAPS = f"""
WITH {STATION_CTES}, {_FILES_CTE},
reported AS (
    SELECT folder, CAST({parse_timestamp("file_name[13:22]", "%Y-%m-%d")} AS DATE) AS named_day FROM files
    WHERE is_report AND size_bytes > 0 AND file_name[23:28] GLOB '_[0-9][0-9]_[0-9][0-9]'),
production AS (SELECT report_date, count(*) AS unit_count FROM cohort GROUP BY ALL)
SELECT folder, report_date, unit_count,
    max(named_day) FILTER (named_day <= report_date) AS last_report_date
FROM (SELECT DISTINCT folder FROM files) LEFT JOIN reported USING (folder)
CROSS JOIN production GROUP BY 1, 2, 3
HAVING last_report_date < report_date OR count(named_day) = 0"""
