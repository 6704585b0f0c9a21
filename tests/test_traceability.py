"""Tests for serials, assemblies, recalls and checklists, using synthetic rows and hand-computed results."""

from random import Random

from gateline.plans.traceability.recalls import match_lots_to_units
from tests.builders import DAY, at, check, component, signoff, table
from tests.comparison import sorted_rows


def make_installed_component(
    unit_serial: str | None, component_serial: str | None, code: str = "SEAT"
) -> dict:
    return component(unit_serial, code, 1, component_serial)


def test_recall_has_inclusive_bounds_and_traverses_unfinished_cabs(
    spark, query, output
):
    lots = [
        (1, "R", "SEAT", " S2", "S4"),
        (2, "R", "SEAT", "S4", "S2"),
        (3, "R", None, "A", "Z"),
    ]
    lots += [(4, "R", "SEAT", " ", "S9"), (5, None, "SEAT", "T", "T")]
    components = [
        make_installed_component("C1", "S2"),
        make_installed_component("C2", "S4 "),
        make_installed_component("Z2", "S40"),
        make_installed_component("Z2", "S3", "TIRE"),
    ]
    components += [
        make_installed_component("Z1", "C2", "CAB"),
        make_installed_component("Z1", "C1", "CAB"),
        make_installed_component("C2", "Z1", "CAB"),
    ]
    rows = [signoff(serial, "FRAME") for serial in ("Z1", "Z2", "C2")] + [
        signoff("C1", "PAINT")
    ]
    assert query(
        "component_recall_scope", rows, output, req_comps=components, recalled_lots=lots
    ) == [
        (1, "R", "C2", "cab", DAY, 0, "C2"),
        (1, "R", "Z1", "tractor", DAY, 1, "C1"),
    ]
    quarantined_df = spark.read.parquet(f"{output}/lots/disposition=quarantined")
    expected_reasons = [(2, "reversed_bounds"), (3, "no_code"), (4, "missing_bound")]
    assert sorted_rows(quarantined_df, "lot_id", "reason") == expected_reasons


def test_lot_ranges_of_any_width_match_units_across_bins(spark):
    rng = Random(1)
    seat_serials = {f"Z{n}": str(rng.randrange(500)) for n in range(1500)}
    lots = [
        (n, "R", "SEAT", *sorted(str(rng.randrange(500)) for _ in "ab"))
        for n in range(40)
    ]
    components_df = table(
        spark,
        "req_comps",
        [make_installed_component(*pair) for pair in seat_serials.items()],
    )
    assert sorted_rows(
        match_lots_to_units(table(spark, "recalled_lots", lots), components_df)
    ) == sorted(
        (n, "R", unit)
        for n, _, _, low, high in lots
        for unit in seat_serials
        if low <= seat_serials[unit] <= high
    )


def item(
    serial: str, item_id: str | None, status: int | None, name: str = "WIRING"
) -> dict:
    return check(serial, name, 1, status) | {
        "checklist_id": "L",
        "checklist_item_id": item_id,
    }


def tries(*rows: tuple) -> list[tuple]:
    """Build sequentially numbered checklist attempts from (serial, item, step, status, time) tuples."""
    return [
        (n, row[0], "L", *row[1:4], row[4] and at(row[4])) for n, row in enumerate(rows)
    ]


def test_latest_step_attempt_is_selected_by_timestamp_then_entry_order(
    spark, query, output
):
    summary = [
        item("Z", "a", 1),
        item("Z", "a", 0),
        item("Z", "b", None),
        item("Z", "c", 0),
    ]
    summary += [item("Z", "d", 1), item("Z", None, 1)]
    details = tries(
        *[
            ("Z", "a", 1, 1, "10:00"),
            ("Z", "a", 1, 0, "10:00"),
            ("Z", "a", None, 1, "10:00"),
        ],
        *[("Z", "b", 1, 1, "10:00"), ("Z", "b", 1, 0, "09:00"), ("Z", "b", 1, 0, None)],
        *[("Z", "c", 1, None, None), ("Z", "e", 1, 1, None), (None, "a", 1, 1, None)],
    )
    tables = {"unit_checklist_summary": summary, "checklist_details": details}
    assert [
        row[2:]
        for row in query("checklist_detail_reconciliation", [], output, **tables)
    ] == [
        ("a", 2, 3, True, 2, 1, "unsupported_pass"),
        ("b", 1, 3, False, 1, 0, "unreported_pass"),
        ("c", 1, 1, False, 1, 1, "agrees"),
        ("d", 1, 0, True, 0, 0, "no_details"),
        ("e", 0, 1, None, 1, 0, "no_summary"),
    ]
    for quarantine_dir in ("keyless_summary", "keyless_details"):
        assert spark.read.parquet(f"{output}/{quarantine_dir}").count() == 1


def test_pass_after_failure_counts_as_rework(query):
    summary = [item("Z", item_id, 0) for item_id in "aabcde"] + [
        item("C", "a", 1, "TORQUE")
    ]
    details = tries(
        *[
            ("Z", "a", 1, 1, "09:00"),
            ("Z", "a", 1, 1, "10:00"),
            ("C", "a", 1, 1, "10:00"),
        ],
        *[
            ("Z", "b", 1, 1, "10:00"),
            ("Z", "b", 1, 0, "09:00"),
            ("Z", "d", 1, None, None),
        ],
        *[("Z", "c", 1, 1, "10:00"), ("Z", "c", 2, 0, "09:00")],
    )
    tables = {"unit_checklist_summary": summary, "checklist_details": details}
    actual = query(
        "check_first_pass_yield", [signoff(unit, "FRAME") for unit in "ZZC"], **tables
    )
    assert actual == [(DAY, "tractor", "WIRING", 4, 1, 1, 2, 0.25)]
