"""Test feed, export and mailing audits on synthetic rows with hand-calculated results."""

from datetime import date

from tests.builders import DAY, at, check, component, signoff


def test_column_profile_does_not_count_blank_values_as_padded(query):
    rows = [
        (plant, None, None) for plant in (None, "", " ", " P", "P", "P", "p", "😀😀😀")
    ]
    profile = query("feed_column_profile", email_addresses=rows)
    assert len(profile) == 35
    assert ("email_addresses", "plant", 8, 1, 2, 1, 6, 3) in profile
    assert ("email_addresses", "report_code", 8, 8, 0, 0, 0, None) in profile
    assert ("req_comps", "display_order", 0, 0, 0, 0, 0, None) in profile


def test_timestamp_audit_requires_exact_format_and_valid_date(query):
    values = [None, " ", " 2024-02-29 23:59:59", "03/05/2024 10:00", "2024-03-05"]
    values += ["2024-02-30 10:00:00", "2024-03-05 24:00:00", "3/5/2024 10:00"]
    audit_rows = query(
        "time_text_audit", [{"validation_date": value} for value in values]
    )
    assert [row[1:] for row in audit_rows if row[0] == "validation_date"] == [
        ("blank", 1, None, None),
        ("day_only", 1, at("00:00"), at("00:00")),
        ("missing", 1, None, None),
        ("slashed", 1, at("10:00"), at("10:00")),
        ("standard", 1, *[at("23:59:59", "2024-02-29")] * 2),
        ("unreadable", 3, None, None),
    ]


def test_row_funnel_assigns_first_matching_outcome(query):
    rows = {
        "no_serial": signoff(None, "PAINT"),
        "unmonitored": signoff("Z1", "PAINT", unit_end_of_line_date=None),
        "no_end_date": signoff("Z1", "AXLE", unit_end_of_line_date=" "),
        "bad_end_date": signoff("Z1", "DECAL", unit_end_of_line_date="junk"),
        "no_order": signoff("Z1", "DECAL", None, "11:00"),
        "late": signoff("Z1", "AXLE", None, "10:00:01"),
        "unsigned": signoff("Z1", "AXLE", None, "10:00"),
        "counted": signoff("Z1", "GATE", " ", "10:00"),
    }
    expected = [
        ("P1", outcome, 1, int(outcome != "no_serial")) for outcome in sorted(rows)
    ]
    assert query("status_row_funnel", list(rows.values())) == expected


def test_reconciliation_treats_padded_serial_as_distinct(query):
    other_feeds = {
        "req_comps": [
            component(serial, "SEAT", 1, "S") for serial in ("Z1", "Z1 ", "Z2", "Z2")
        ],
        "unit_checklist_summary": [
            check(serial, "ANY", 1, 1) for serial in ("Z1", "Z2", None)
        ],
    }
    rows = [signoff("Z1", "FRAME"), signoff("Z2", "PAINT"), signoff("Z3", "FRAME")]
    assert query("feed_reconciliation", rows, **other_feeds) == [
        ("Z1 ", 0, 1, 0, False),
        ("Z2", 1, 2, 1, False),
        ("Z3", 1, 0, 0, True),
    ]


def test_rule_coverage_includes_unused_rules(query):
    rows = [signoff(serial, "FRAME") for serial in ("Z1", "Z1", "z1", None)]
    coverage = query("rule_coverage", [*rows, signoff("Z1", "axle")])
    assert [row for row in coverage if row[2]] == [("station", "FRAME", True, 4, 1, 1)]
    assert len(coverage) == 11 and ("pin", "GPS", False, 0, 0, 0) in coverage


def test_near_miss_names_match_up_to_edit_distance_two(query):
    names = ["FRAME", " frame", " frame", "FRAMExx", "FRAMExxx", "AXTE"]
    assert query("near_miss_names", [signoff("Z1", name) for name in names]) == [
        ("station", " frame", "FRAME", 0, 2),
        ("station", "AXTE", "AXLE", 1, 1),
        ("station", "FRAMExx", "FRAME", 2, 1),
    ]


def test_subscription_audit_reports_first_finding_per_address(query):
    rows = [
        ("P1", "UNITEOL", "fine@a.test"),
        ("P1", "OTHER", "other"),
        ("P1", "UNITEOL", "x@test"),
    ]
    rows += [("P1", "uniteol ", "lost@a.test"), (None, "UNITEOL", "lost@a.test")]
    rows += [("P1", "UNITEOL", "twice@a.test "), ("P2", "UNITEOL", "TWICE@a.test")]
    assert query("subscription_audit", email_addresses=rows) == [
        ("lost@a.test", 2, 0, "never_listed"),
        ("twice@a.test", 2, 2, "listed_repeatedly"),
        ("x@test", 1, 1, "malformed"),
    ]


def test_detects_gaps_in_stale_or_never_populated_archives(query):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 4)
    reports = [
        ("dead", first_day, 1),
        ("dead", second_day, 0),
        ("new", DAY, 1),
        ("none", DAY, 0),
    ]
    reports += [("odd", second_day, 1), ("odd", "9999-12-31", 1)]
    files = [
        (f"{folder}/line_report_{day}_15_35.xlsx", at("16:00"), size)
        for folder, day, size in reports
    ]
    rows = [signoff("Z1", "FRAME", day=day) for day in (first_day, second_day, DAY)]
    rows.append(signoff("Z2", "AXLE"))
    assert query("report_archive_gaps", rows, report_files=files) == [
        ("dead", second_day, 1, first_day),
        ("dead", DAY, 2, first_day),
        ("none", first_day, 1, None),
        ("none", second_day, 1, None),
        ("none", DAY, 2, None),
        ("odd", DAY, 2, second_day),
    ]


def make_snapshot_tables(*snapshots: tuple) -> dict[str, list]:
    """Build the snapshot tables from (snapshot_id, timestamp, is_complete, rows) tuples."""
    return {
        "snapshot_log": [
            (snapshot_id, ts, ts if is_complete else None)
            for snapshot_id, ts, is_complete, _ in snapshots
        ],
        "status_snapshots": [
            {"snapshot_id": snapshot_id, **row}
            for snapshot_id, *_, rows in snapshots
            for row in rows
        ],
    }


def test_snapshot_changes_compare_complete_snapshots_chronologically(query):
    before = {
        "same": None,
        "removed": "a",
        "signed": None,
        "withdrawn": "a",
        "altered": "a",
    }
    after = {
        "same": None,
        "added": None,
        "signed": "a",
        "withdrawn": None,
        "altered": "b",
    }
    old_rows, new_rows = (
        [signoff(key, "PAINT", state[key]) for key in state]
        for state in (before, after)
    )
    tables = make_snapshot_tables(
        (9, at("09:00"), True, old_rows),
        (5, at("10:00"), False, []),
        (1, at("11:00"), True, new_rows),
    )
    assert query("snapshot_changes", **tables) == [
        (
            1,
            change_type,
            "PAINT",
            change_type,
            before.get(change_type),
            None,
            after.get(change_type),
            None,
        )
        for change_type in ("added", "altered", "removed", "signed", "withdrawn")
    ]


def test_report_drift_uses_latest_snapshot_covering_report_date(query):
    def make_signoffs(signed_count: int) -> list[dict]:
        return [
            signoff(f"ZAAAA{n}", "FRAME", "a" if n < signed_count else None)
            for n in range(10)
        ]

    tables = make_snapshot_tables(
        (1, at("15:00"), True, make_signoffs(8)),
        (2, at("23:59", "2024-03-06"), True, make_signoffs(9)),
        (3, at("00:00", "2024-03-07"), True, make_signoffs(9)[-1:]),
    )
    assert query("report_drift_after_run", **tables) == [
        (DAY, 10, "FRAME", 10, 80, 10, 90, 10)
    ]
