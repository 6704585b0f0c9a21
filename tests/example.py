"""One day of synthetic data, small enough to verify the expected results by hand."""

from tests.builders import check, component, signoff

STATUS = [
    signoff("ZAAAA001", "FRAME", "e1", "08:00", unit_sequence=2),
    signoff("ZAAAA001", "AXLE", "e2", "11:00", unit_sequence=2),  # late
    signoff("ZAAAA001", "PAINT", "e5", "13:00"),  # not monitored, so not audited
    signoff("ZAAAA001", "GATE", "e3", "10:00"),
    signoff("ZAAAA001", "WASH", "e4", "12:00"),  # downstream of the gate, so not late
    signoff("ZAAAA002", "FRAME", "e1", "08:00"),
    signoff("ZAAAA002", "FRAME", "e2", "08:05"),  # signed twice
    signoff("ZAAAA002", "AXLE", "e2", "10:00"),  # at the gate time, so not late
    signoff("ZAAAA002", "GATE", "e3", "10:00"),
    signoff("ZAAAA003", "FRAME"),  # unsigned
    signoff("ZAAAA003", "AXLE", "e2", "23:00"),  # no gate row, so not late
    signoff(
        "ZAAAA003", "WASH", "e4", validation_date="junk"
    ),  # invalid timestamp, still counted
    signoff("ZAAAA004", "FRAME", "e1", "08:00", day="2024-03-04"),
    signoff("ZAAAA005", "PAINT", "e5", "08:00"),  # excluded from the cohort
    signoff("ZAAAA006", "FRAME", "e1", "08:00", unit_end_of_line_date="junk"),
    signoff(None, "FRAME", "e1", "08:00"),
    signoff("CBBBB101", "FRAME", "e1", "09:30"),  # between two gate times, so not late
    signoff("CBBBB101", "AXLE", "e2", "10:30", unit_sequence=1),  # late
    signoff("CBBBB101", "GATE", "e3", "09:00"),
    signoff("CBBBB101", "GATE", "e3", "10:00"),
    signoff("CBBBB102", "FRAME", "  ", "08:00"),  # a blank name counts as signed
    signoff("CBBBB102", "GATE"),
]
COMPONENTS = [
    component("ZAAAA001", "ENGINE", 1, " E-1 "),
    component("ZAAAA002", "ENGINE", 1, "   "),  # blank is treated as missing
    component("ZAAAA003", "ENGINE", 1, None),  # null is not treated as missing
    component("ZAAAA001", "GPS", 2, "G-1"),  # pinned display order
    component("ZAAAA001", "TIRE", 1200, "T-1"),
    component("ZAAAA005", "ENGINE", 1, "E-5"),  # outside the cohort
    component("CBBBB101", "SEAT", 3, "S-1"),
    component(
        "CBBBB102", "SEAT", None, "S-2"
    ),  # null display order, so the cab gets no column
]
CHECKLIST = [
    check("ZAAAA001", "WIRING", 70, 1),
    check("ZAAAA001", "TORQUE", 10, 0),
    check("ZAAAA002", "TORQUE", 10, 1),
    check("ZAAAA002", "TORQUE", 11, 1),  # second item of the same check
    check("ZAAAA002", "FLUIDS", 40, 2),  # no configured rank; status 2 is not a pass
    check("ZAAAA002", "POLISH", 5, 1),  # not monitored
    check("CBBBB101", "WIRING", 70, 1),
    check("CBBBB101", "TORQUE", 10, 1),  # monitored for tractors only
    check("CBBBB102", "WIRING", 70, None),
]
ADDRESSES = [
    ("P1", "UNITEOL", "mary-ann.doe@example.com  "),
    ("P1", "UNITEOL", "ops@example.com"),
    (None, "UNITEOL", "no.plant@example.com"),
    ("P1", "OTHER", "sam.roe@example.com"),
    ("P1", "UNITEOL", None),
]
FEEDS = {
    "unit_status": STATUS,
    "req_comps": COMPONENTS,
    "unit_checklist_summary": CHECKLIST,
    "email_addresses": ADDRESSES,
}

# Expected contents of each sheet in the daily report.
EXPECTED_SHEETS = {
    "Tractor": [
        "item_order|item_label|%|001|002|003",
        "10|FRAME|33|1|2|0",
        "50|AXLE|67|0|1|1",
        "182|GATE|100|1|1|1",
        "200|WASH|100|1|1|1",
    ],
    "Cab": [
        "item_order|item_label|101|102",
        "10|FRAME|1|1",
        "50|AXLE|0|1",
        "182|GATE|2|0",
    ],
    "Tractor_Req_Comps": [
        "item_order|item_label|001|002|003",
        "1|ENGINE|1|0|1",
        "1200|TIRE|1|1|1",
        "999|GPS|1|1|1",
    ],
    "Cab_Req_Comps": ["item_order|item_label|101", "3|SEAT|1"],
    "Cab_Checklist": ["item_order|item_label|101|102", "1|WIRING|1|0"],
    "Tractor_Checklist": [
        "item_order|item_label|001|002",
        "1|WIRING|1|1",
        "3|TORQUE|0|2",
        "40|FLUIDS|1|0",
    ],
}
# One row per sheet, with fields in SUMMARY_COLUMNS order.
EXPECTED_SUMMARY = [
    (1, "Tractor", 4, 3, 2, 11),
    (2, "Cab", 3, 2, 2, 5),
    (3, "Tractor_Req_Comps", 3, 3, 1, 8),
    (4, "Cab_Req_Comps", 1, 1, 0, 1),
    (5, "Cab_Checklist", 1, 2, 1, 1),
    (6, "Tractor_Checklist", 3, 2, 2, 5),
    (7, "Late_SignOffs", 2, 2, None, None),
]
SUMMARY_COLUMNS = (
    "sheet_position",
    "sheet",
    "row_count",
    "unit_count",
    "gap_count",
    "cell_sum",
)
