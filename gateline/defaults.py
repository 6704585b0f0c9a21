"""Default job arguments. Each can be overridden through a parameter of the job that uses it."""

from datetime import date, time

REPORT_CODE = "UNITEOL"
REPORT_PREFIX = "line_report_"
RUN_TIME = time(15, 35)
MAIL_TEMPLATE = "daily"
CONTACT_FILE = "contacts.txt"
DETAILS_FILE = "unit_checklist_details.txt"

# Default dates for the named queries.
REPORT_DAY = date(2024, 3, 5)
FIRST_SCORED_DAY = date(2024, 2, 19)
