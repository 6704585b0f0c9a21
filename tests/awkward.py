"""Small edge-case datasets for every table.

All data is synthetic, including the email addresses and malformed lines. Values are sampled from
short lists so that ties, duplicates and key collisions are common, and one hot serial number
accounts for a third of the rows.
"""

from datetime import datetime
from functools import cache
from random import Random

from pyspark.sql.types import StringType

from gateline.sources.schemas import FEEDS

HOT_SERIAL = "ZHOTS0001"
SERIALS = [
    *(f"ZAAAA{number:04}" for number in range(1, 9)),
    *(f"CBBBB{number:04}" for number in range(1, 6)),
    *("ZCCCC0002", "zAAAA0001", "ZAAAA0003 ", "ZAB", "ZABCD", "", 'ZAAAA"|7'),
    *("ZAAAA\uffee", "ZAAAA\U0001f69c", None),
]
STATIONS = [
    *[(10, "Frame"), (50, "Axle"), (120, "Contrôle"), (182, "Gate"), (200, 'Wash|38"')]
    * 4,
    *[
        (50, "Frame"),
        (None, "Axle"),
        (182, "Side gate"),
        (10, " FRAME\u00a0"),
        (50, "Axel"),
    ],
    *[
        (120, "Controle"),
        (-(2**31), "Axle"),
        (2**31 - 1, "Frame"),
        (10, None),
        (10, ""),
    ],
]
COMPONENTS = [
    "Engine",
    "Engine",
    "Seat",
    "Cab",
    "Receiver",
    "Tyre",
    "reciever",
    " ",
    None,
]
CHECKS = ["Wiring", "Wiring", "Seals", "Torque", "Fluids", "Polish", "wiring  ", None]
ITEM_IDS = ["1", "1", "2", "3", "1 ", None]
# 02:30 on 2024-03-10 falls in the DST gap of the test session's time zone.
DAYS = [
    "2024-02-26",
    "2024-03-03",
    "2024-03-04",
    *["2024-03-05"] * 3,
    "2024-03-06",
    "2024-03-10",
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "09:59:00",
    "10:00:00",
    "10:00:01",
    "10:01:01",
    "12:00:00",
]
TIMES_OF_DAY += ["15:35:00", "15:35:01", "23:59:59"]
INVALID_TIMESTAMPS = [
    *(
        None,
        None,
        "",
        " \t",
        "junk",
        "2024-02-30 10:00:00",
        "2024-03-05 24:00:00",
        "2024-03-05",
    ),
    *(
        "03/05/2024 10:00",
        "13/05/2024 10:00",
        "2024-3-5 10:00:00",
        "2024-03-05T10:00:00",
    ),
    *("2024-03-05 10:00:00.5", "2024-03-05 10:00:60", "٢٠٢٤-03-05 10:00:00"),
    *("1900-01-01 00:00:00", "9999-12-31 00:00:00"),
]
ADDRESSES = [
    *(
        "mary-ann.doe@example.com   ",
        "MARY-ANN.DOE@EXAMPLE.COM",
        "ops@example.com",
        "nodot",
    ),
    *(
        ".lead@example.com",
        " o'ba-LU2x.r@example.com",
        "éva maria.k@example.com",
        "$1\\.x@a.b",
    ),
    *("${PERSON_NAME}.y@example.com", "tab\tbed.z@example.com", "", " \u00a0", None),
]
FIELDS = [
    *(
        "x",
        "x",
        "é ",
        " ",
        "",
        "NA",
        "na",
        '"N/A"',
        '""',
        '"a|b"',
        '"say ""hi"""',
        '38" rim',
    ),
    *(
        "7",
        " +07\u00a0",
        '"-3"',
        "1.0",
        "2147483648",
        "9223372036854775808",
        "\x85",
        "\\",
    ),
]
MALFORMED_FIELDS = ['"open', '"a"b', '"', '"""']
SNAPSHOT_LOG = [
    (5, "2024-03-03 16:00", "2024-03-03 16:01"),
    (3, "2024-03-04 09:00", "2024-03-04 15:35"),
    (9, "2024-03-04 15:00", "2024-03-05 23:00"),
    (6, "2024-03-05 15:30", "2024-03-05 15:31"),
    (7, "2024-03-05 15:30", "2024-03-05 15:36"),
    (8, "2024-03-05 23:00", None),
    (2, "2024-03-06 09:00", "2024-03-06 09:01"),
    (40, "2024-03-06 20:00", "2024-03-06 20:01"),
    (1, "2024-03-10 02:30", "2024-03-10 02:31"),
]


@cache
def awkward_tables(seed: int = 1) -> dict[str, list]:
    draw = Random(seed)
    tables = {
        "unit_status": _generate_with_duplicates(draw, _status_row, 900)
        + _unmatched_rows("ZSTATUS"),
        "req_comps": _generate_with_duplicates(draw, _component_row, 200)
        + _unmatched_rows("ZCOMPONENTS"),
        "unit_checklist_summary": _generate_with_duplicates(draw, _check_row, 250)
        + _unmatched_rows("CCHECKS"),
        "email_addresses": _generate_with_duplicates(draw, _address_row, 50),
        "status_snapshots": _snapshot_rows(draw),
        "snapshot_log": [
            (
                snapshot_id,
                *(text and datetime.fromisoformat(text) for text in timestamps),
            )
            for snapshot_id, *timestamps in SNAPSHOT_LOG
        ],
        "feed_lines": _feed_lines(draw),
        "report_files": _report_files(draw),
        "monitored_stations": [
            (name,)
            for name in ("Frame", "Axle", "Contrôle", "Gate", 'Wash|38"', "Unused")
        ],
        "monitored_checks": [
            ("Wiring", True, 1),
            ("Seals", True, None),
            ("Torque", False, 1),
            ("Fluids", False, None),
            ("Unused", True, 9),
        ],
        "pinned_components": [("Receiver", 999), ("Unused", 998)],
        "mail_templates": [
            (
                "daily",
                "For $PERSON_NAME",
                "Dear ${PERSON_NAME},\n$$5 $PERSON_NAME! $PERSON_NAMES",
            ),
            (
                "odd",
                "",
                "$$$PERSON_NAME $${PERSON_NAME} {PERSON_NAME} ${OTHER} $PERSON_NAMEé $",
            ),
            ("empty", "Empty", ""),
        ],
    }
    for row in tables["unit_checklist_summary"]:
        row["checklist_item_id"] = draw.choice(ITEM_IDS)
    tables["checklist_details"] = [(2 * i, *_result_row(draw)) for i in range(300)]
    tables["recalled_lots"] = [(i, *_lot_row(draw)) for i in range(40)]
    tables["unit_status"] += [
        _status_row(draw)
        | {"unit_serial_number": f"ZOPEN{i % 6}", "unit_end_of_line_date": text}
        for i, text in enumerate(draw.choices([None, " "], k=50))
    ]
    return tables


def _generate_with_duplicates(draw: Random, row_factory, count: int) -> list:
    rows = [row_factory(draw) for _ in range(count)]
    return rows + draw.sample(rows, count // 10)


def _unmatched_rows(serial: str) -> list[dict]:
    """Return key-only rows for a unit unique to one feed and an unreported unit shared by all."""
    return [{"unit_serial_number": serial}, {"unit_serial_number": "ZNEVER"}]


def _random_serial(draw: Random) -> str | None:
    return HOT_SERIAL if draw.random() < 1 / 3 else draw.choice(SERIALS)


def _random_timestamp_text(draw: Random, day: str) -> str | None:
    if draw.random() < 0.15:
        return draw.choice(INVALID_TIMESTAMPS)
    padding = draw.choice(["", "", "", " ", "\u00a0\t"])
    return f"{padding}{day} {draw.choice(TIMES_OF_DAY)}{padding}"


def _status_row(draw: Random) -> dict:
    serial = _random_serial(draw)
    default_day = Random(str(serial)).choice(DAYS)
    day = (
        draw.choice(DAYS)
        if serial == HOT_SERIAL or draw.random() < 0.2
        else default_day
    )
    order, station = draw.choice(STATIONS)
    return {
        "plant_code": draw.choice(["P1", "P1", "P2", "", None]),
        "unit_serial_number": serial,
        "unit_sequence": draw.choice([1, 2, 2, 70_000, -5, 2**63 - 1, -(2**63), None]),
        "unit_set_date": _random_timestamp_text(
            draw, draw.choice([day, DAYS[0], DAYS[0]])
        ),
        "unit_end_of_line_date": (
            _random_timestamp_text(draw, day) if draw.random() < 0.9 else None
        ),
        "unit_complete_date": _random_timestamp_text(draw, day),
        "assembly_line_number": draw.choice(["01", "02", None]),
        "zone_description": draw.choice(["Driveline", "Final", None]),
        "work_station_order": order,
        "work_station_description": station,
        "employee_clock_number": draw.choice(
            ["001", "001", "002", "003", "", " ", None]
        ),
        "employee_name": draw.choice(
            ["Ana", "Ana", "ana", "Bö", "", " ", None, None, None]
        ),
        "validation_date": _random_timestamp_text(draw, day),
    }


def _component_row(draw: Random) -> dict:
    part = f"PART-{draw.randrange(25):05}"
    values = [part, part, part, f"\u2003{part} ", "NO TAG", "", " ", "\u00a0", None]
    component_serial = draw.choice(
        [HOT_SERIAL, *SERIALS] if draw.random() < 0.15 else values
    )
    return {
        "unit_serial_number": _random_serial(draw),
        "component_code": draw.choice(["Q1", "Q1", "Q1 ", None]),
        "component_descp": draw.choice(COMPONENTS),
        "display_order": draw.choice([1, 1, 1, 1200, None]),
        "component_serial_number": component_serial,
    }


def _check_row(draw: Random) -> dict:
    return {
        "unit_serial_number": _random_serial(draw),
        "checklist_id": draw.choice(["L1", None]),
        "item_order": draw.choice([1, 1, 70, None]),
        "check_description": draw.choice(CHECKS),
        "check_status": draw.choice([1, 1, 0, 2, None]),
    }


def _result_row(draw: Random) -> tuple:
    item_key = (
        _random_serial(draw),
        draw.choice(["L1", "L1", "L1", "l1", None]),
        draw.choice(ITEM_IDS),
    )
    recorded_at = draw.choice(
        [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3), None]
    )
    return (
        *item_key,
        draw.choice([1, 1, 2, None]),
        draw.choice([1, 1, 1, 0, None]),
        recorded_at,
    )


def _lot_row(draw: Random) -> tuple:
    lower, upper = sorted(f"PART-{draw.randrange(25):05}" for _ in range(2))
    edge_cases = [
        (upper, lower),
        (lower, lower),
        (f" {lower}", f"{upper}\u00a0"),
        (" ", upper),
        (lower, None),
    ]
    bounds = draw.choice([*[(lower, upper)] * 4, ("A", "\uffef"), *edge_cases])
    return (
        draw.choice(["R1", "R2", None]),
        draw.choice(["Q1", "Q1", "Q1", "q1", None]),
        *bounds,
    )


def _address_row(draw: Random) -> dict:
    return {
        "plant": draw.choice(["P1", "P2", "", None]),
        "report_code": draw.choice([*["UNITEOL"] * 5, "uniteol ", "OTHER", None]),
        "email_address": draw.choice(ADDRESSES),
    }


def _snapshot_rows(draw: Random) -> list[dict]:
    """Sample snapshots from a shared row pool. Snapshot 40 is empty, and 77 is not in the log."""
    pool = _generate_with_duplicates(draw, _status_row, 400)
    return [
        {"snapshot_id": snapshot_id, **row}
        for snapshot_id in (1, 2, 3, 5, 6, 7, 8, 9, 77)
        for row in draw.sample(pool, 20 if snapshot_id == 1 else 300)
    ]


def _feed_lines(draw: Random) -> list[tuple]:
    row_factories = (_status_row, _component_row, _check_row, _address_row)
    lines = [("bare", "other.txt", "x"), ("blank", "req_comps.txt", " ")]
    for (feed, schema), row_factory in zip(FEEDS.items(), row_factories, strict=True):
        for row in _generate_with_duplicates(draw, row_factory, 150):
            fields = [
                _format_field(row.get(column.name), column.dataType)
                for column in schema
            ]
            if draw.random() < 0.4:
                fields[draw.randrange(len(fields))] = draw.choice(
                    FIELDS + MALFORMED_FIELDS
                )
            field_count = draw.choice([*[len(fields)] * 12, 0, 1, len(fields) + 1])
            folder = draw.choice(["north", "north", "süd 100%+", ""])
            lines.append((folder, f"{feed}.txt", "|".join([*fields, ""][:field_count])))
    for name in ("", "ann", "o'ba-LU2x\t", " \u00a0ÉVA ", '"NA" '):
        lines += [
            ("north", "contacts.txt", name + address)
            for address in ADDRESSES
            if address
        ]
    details = [("north", "é|1"), ("north", "é|1"), ("north", ""), ("süd 100%+", "")]
    lines += [(folder, "unit_checklist_details.txt", text) for folder, text in details]
    return [(2 * i, *line) for i, line in enumerate(lines)]


def _format_field(value, data_type) -> str:
    text = (
        ""
        if value is None
        else str(value).encode("latin-1", "replace").decode("latin-1")
    )
    needs_quotes = isinstance(data_type, StringType) and ("|" in text or '"' in text)
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _report_files(draw: Random) -> list[tuple]:
    names = [f"line_report_{day}_15_35.xlsx" for day in sorted({*DAYS, "2024-02-30"})]
    names += ["line_report_", "LINE_REPORT_1", "lineXreport_1", "old_line_report_1"]
    paths = [
        folder + name
        for folder in ("", "/", "a/", "a/b/", "line_report_c/", "new\nline/")
        for name in draw.sample(names, 6)
    ]
    return [
        (path, datetime(2024, 3, draw.choice([4, 5])), draw.choice([0, 10, 10, 10]))
        for path in [*paths, "line_report_d/notes.txt"]
    ]
