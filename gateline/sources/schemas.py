"""Table schemas. The feeds have no key constraints, and all of their columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIAL = "unit_serial_number"
STATION = "work_station_description"
ORDER = "work_station_order"
CLOCK_NUMBER = "employee_clock_number"
COMPONENT = "component_descp"
COMPONENT_SERIAL = "component_serial_number"
CHECK = "check_description"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the four feeds. Column order matches the delivered files.
UNIT_STATUS = _make_schema(
    plant_code=_TEXT,
    unit_serial_number=_TEXT,
    unit_sequence=_LONG,
    unit_set_date=_TEXT,
    unit_end_of_line_date=_TEXT,
    unit_complete_date=_TEXT,
    assembly_line_number=_TEXT,
    assembly_line_description=_TEXT,
    zone_number=_TEXT,
    zone_description=_TEXT,
    work_station_order=_INT,
    work_station_number=_TEXT,
    work_station_description=_TEXT,
    employee_clock_number=_TEXT,
    employee_name=_TEXT,
    validation_date=_TEXT,
)
REQ_COMPS = _make_schema(
    plant_code=_TEXT,
    unit_serial_number=_TEXT,
    source_seq=_LONG,
    assembly_line_number=_TEXT,
    component_code=_TEXT,
    component_descp=_TEXT,
    display_order=_INT,
    component_serial_number=_TEXT,
)
UNIT_CHECKLIST_SUMMARY = _make_schema(
    unit_serial_number=_TEXT,
    checklist_id=_TEXT,
    checklist_item_id=_TEXT,
    item_order=_INT,
    workstation_id=_TEXT,
    workstation_name=_TEXT,
    check_description=_TEXT,
    check_status=_INT,
)
EMAIL_ADDRESSES = _make_schema(plant=_TEXT, report_code=_TEXT, email_address=_TEXT)

FEEDS = {
    "unit_status": UNIT_STATUS,
    "req_comps": REQ_COMPS,
    "unit_checklist_summary": UNIT_CHECKLIST_SUMMARY,
    "email_addresses": EMAIL_ADDRESSES,
}

STATUS_SNAPSHOTS = StructType([StructField("snapshot_id", _LONG), *UNIT_STATUS])
SNAPSHOT_LOG = _make_schema(snapshot_id=_LONG, taken_at=_TIME, arrived_at=_TIME)
FEED_LINES = _make_schema(line_id=_LONG, folder=_TEXT, file_name=_TEXT, line_text=_TEXT)
REPORT_FILES = _make_schema(file_path=_TEXT, modified_at=_TIME, size_bytes=_LONG)
RECALLED_LOTS = _make_schema(
    lot_id=_LONG,
    recall_code=_TEXT,
    component_code=_TEXT,
    first_serial=_TEXT,
    last_serial=_TEXT,
)
CHECKLIST_DETAILS = _make_schema(
    result_id=_LONG,
    unit_serial_number=_TEXT,
    checklist_id=_TEXT,
    checklist_item_id=_TEXT,
    step_number=_INT,
    result_status=_INT,
    recorded_at=_TIME,
)

MONITORED_STATIONS = _make_schema(work_station_description=_TEXT)
MONITORED_CHECKS = _make_schema(
    check_description=_TEXT, for_cab=BooleanType(), item_rank=_INT
)
PINNED_COMPONENTS = _make_schema(component_descp=_TEXT, pinned_order=_INT)
MAIL_TEMPLATES = _make_schema(template_name=_TEXT, mail_subject=_TEXT, mail_body=_TEXT)

TABLES = {
    **FEEDS,
    "status_snapshots": STATUS_SNAPSHOTS,
    "snapshot_log": SNAPSHOT_LOG,
    "feed_lines": FEED_LINES,
    "report_files": REPORT_FILES,
    "recalled_lots": RECALLED_LOTS,
    "checklist_details": CHECKLIST_DETAILS,
    "monitored_stations": MONITORED_STATIONS,
    "monitored_checks": MONITORED_CHECKS,
    "pinned_components": PINNED_COMPONENTS,
    "mail_templates": MAIL_TEMPLATES,
}
