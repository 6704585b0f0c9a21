"""Boundary tests for the audit queries, using small synthetic inputs and hand-computed results."""

import hashlib
from datetime import date

from tests.builders import DAY, at, component, signoff

DAY_BEFORE = date(2024, 3, 4)


def gate(serial: str, signed: str | None = "10:00", **others) -> dict:
    return signoff(serial, "GATE", "g", signed, **others)


def test_absent_cells_include_null_order_rows_but_not_unsigned_rows(query):
    rows = [
        signoff("ZAAAA1", "FRAME"),
        signoff("ZAAAA1", "AXLE"),
        signoff("ZAAAA2", "FRAME"),
    ]
    rows += [
        signoff("ZAAAA2", "AXLE", "a", work_station_order=None),
        signoff("CAAAA3", "WASH"),
    ]
    assert query("absent_station_cells", rows) == [
        (DAY, "tractor", 50, "AXLE", "2", 1, 2)
    ]


def test_component_is_missing_only_if_no_row_has_a_serial(query):
    serials = {"SEAT": [None, " ", " "], "TIRE": [""], "ENGINE": [None, "NO TAG"]}
    components = [
        component("Z1", name, None, serial)
        for name in serials
        for serial in serials[name]
    ]
    components.append(component("Z2", "SEAT", 1, ""))
    assert query("missing_component_serials", [gate("Z1")], req_comps=components) == [
        (DAY, "Z1", "SEAT", 1, 2, True),
        (DAY, "Z1", "TIRE", 0, 1, False),
    ]


def test_labels_collide_within_a_day_and_family_even_when_empty(query):
    rows = [
        *map(gate, ["Z1", "Z1", "ZAAAA", "ZAAAA7", "CAAAA7"]),
        gate("ZBBBB7", day=DAY_BEFORE),
    ]
    assert query("unit_label_collisions", rows) == [
        (DAY, "tractor", "", "Z1", 2),
        (DAY, "tractor", "", "ZAAAA", 2),
    ]


def test_late_signoff_is_on_time_relative_to_next_day_gate(query):
    rows = [gate("Z1", day=DAY_BEFORE), signoff("Z1", "AXLE", "a", "11:00", DAY_BEFORE)]
    rows += [gate("Z1"), signoff("Z1", "FRAME", "a", "10:00:01"), gate("Z2")]
    assert query("units_on_several_days", rows) == [("Z1", 2, DAY_BEFORE, DAY, 2, 1)]


def test_unit_completed_exactly_at_run_time_is_not_missed(query):
    at_run, after_run = ({"unit_end_of_line_date": f"{DAY} 15:35:0{n}"} for n in (0, 1))
    rows = [gate("Z1", **at_run), gate("Z1", **after_run), gate("C2", **after_run)]
    rows += [
        signoff("C2", "AXLE", None, "11:00", **after_run),
        signoff("C2", "FRAME", **after_run),
    ]
    assert query("units_missed_by_schedule", rows) == [
        (DAY, "C2", "cab", at("15:35:01"), 3, 1, 1)
    ]


def test_repeated_signoffs_exclude_late_signoffs(query):
    rows = [
        gate("Z1"),
        signoff("Z1", "AXLE", "a", "09:00"),
        signoff("Z1", "AXLE", "b", "10:00:01"),
    ]
    rows += [
        signoff("Z1", "FRAME", *args)
        for args in [("a", "09:00"), ("a", "10:00"), ("b",)]
    ]
    expected = (DAY, "Z1", 10, "FRAME", 3, 2, at("09:00"), at("10:00"))
    assert query("repeated_signoffs", rows) == [expected]


def test_signoff_exactly_at_start_time_is_not_flagged(query):
    start = {"unit_set_date": f"{DAY} 08:00:00"}
    rows = [
        gate("Z1"),
        signoff("Z1", "FRAME", "a", "08:00", **start),
        signoff("Z1", "AXLE", "a", "07:59:59", **start),
        signoff("Z1", "CABIN", " ", "11:00"),
        signoff("Z1", "WASH", " "),
    ]
    assert query("doubtful_signoffs", rows) == [
        (DAY, "Z1", "AXLE", "a", "a", f"{DAY} 07:59:59", False, False, False, True),
        (DAY, "Z1", "WASH", " ", " ", None, True, True, True, False),
    ]


def test_late_rates_exclude_units_without_gate_time(query):
    rows = [
        signoff("Z1", "AXLE", "a", time)
        for time in ("10:00", "10:00:01", "10:02", "10:02")
    ]
    rows += [
        gate("Z1"),
        signoff("Z2", "AXLE", "a", "23:00"),
        signoff("Z1", "FRAME", None, "09:00"),
    ]
    assert query("late_rate_by_employee", rows) == [
        ("a", 4, 3, 0.75, 1, 120),
        (None, 1, 0, 0.0, 0, None),
    ]


def test_burst_ends_only_when_gap_exceeds_60_seconds(query):
    times = ["10:00", "10:00", "10:01", "10:02"]
    rows = [
        signoff(f"Z{n}", "PAINT", "a", time)
        for n, time in enumerate([*times, "10:03:00"])
    ]
    rows += [
        signoff(f"Z{n}", "PAINT", "b", time)
        for n, time in enumerate([*times, "10:03:01"])
    ]
    assert query("signoff_bursts", rows * 2) == [
        ("a", at("10:00"), at("10:03"), 5, 5, 1)
    ]


def test_self_inspection_counts_only_upstream_signoffs(query):
    rows = [
        gate("Z1"),
        signoff("Z1", "FRAME", "g"),
        signoff("Z1", "AXLE", "g", "11:00"),
    ]
    rows += [gate("Z2"), signoff("Z2", "WASH", "g"), signoff("Z2", "AXLE", "a")]
    assert query("self_inspected_units", rows) == [(DAY, "Z1", "g", 2)]


def test_skipped_stations_are_evaluated_per_unit_using_gate_time(query):
    in_progress = {"unit_end_of_line_date": None}
    rows = [
        signoff(serial, "AXLE", **in_progress)
        for serial in ("Z1", "Z2", "Z3", "Z4", "Z5")
    ]
    rows += [gate("Z1", **in_progress), signoff("Z1", "WASH", **in_progress)]
    rows += [
        signoff("Z2", "GATE", **in_progress),
        signoff("Z2", "WASH", "w", "11:00", **in_progress),
    ]
    rows += [gate("Z3", validation_date="junk", **in_progress)]
    # Z4 and Z5 have left the line, although some of their rows have a null end-of-line date.
    rows += [gate("Z4", **in_progress), signoff("Z4", "FRAME", "a")]
    rows += [gate("Z5", **in_progress), signoff("Z5", "PAINT", "a")]
    assert query("skipped_stations_on_line", rows) == [
        ("Z1", 50, "AXLE", 182, True),
        ("Z2", 50, "AXLE", 200, False),
        ("Z2", 182, "GATE", 200, False),
        ("Z3", 50, "AXLE", 182, False),
    ]


def test_out_of_order_requires_strictly_earlier_downstream_signoff(query):
    times = [
        ("FRAME", "07:00"),
        ("FRAME", "10:00"),
        ("AXLE", "09:00"),
        ("CABIN", "09:59:59"),
    ]
    rows = [
        gate("Z1"),
        *(signoff("Z1", station, None, time) for station, time in times),
    ]
    assert query("out_of_order_signoffs", rows) == [
        (DAY, "Z1", 10, at("10:00"), 2, 3600)
    ]


def test_evaluates_each_station_order_as_candidate_gate(query):
    rows = [gate("Z1"), signoff("Z1", "AXLE", "a", "09:00"), gate("Z2")]
    rows += [
        signoff("Z1", "FRAME", "a", time)
        for time in ("09:00", "10:00", "10:00", "11:00")
    ]
    assert query("gate_choice_comparison", rows) == [
        ("tractor", 10, 1, 0, 0),
        ("tractor", 50, 1, 3, 1),
        ("tractor", 182, 2, 1, 1),
    ]


def test_transit_percentiles_are_not_interpolated(query):
    arrivals = ["07:59", "08:00", *(f"08:0{minute}" for minute in range(1, 9))]
    rows = [signoff(f"Z{n}", "FRAME", "a", "08:00") for n in range(11)]
    rows += [
        signoff(f"Z{n}", "AXLE", "a", time)
        for n, time in enumerate([*arrivals, "11:00"])
    ]
    assert query("station_transit_times", [*rows, gate("Z10")]) == [
        ("tractor", 10, 50, 10, 1, 180, 420),
        ("tractor", 10, 182, 1, 0, 7200, 7200),
    ]


def test_audit_sample_size_increases_to_two_at_21_units(query):
    def hash_serial(serial: str) -> str:
        return hashlib.sha256(f"2024-03-05|{serial}".encode()).hexdigest()

    cabs = sorted((f"C{n}" for n in range(20)), key=hash_serial)
    tractors = sorted((f"Z{n}" for n in range(21)), key=hash_serial)
    assert set(query("audit_sample", [*map(gate, cabs + tractors)])) == {
        (DAY, "cab", cabs[0], 1, 20),
        (DAY, "tractor", tractors[0], 1, 21),
        (DAY, "tractor", tractors[1], 2, 21),
    }
