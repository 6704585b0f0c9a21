"""Boundary tests for the trend queries, using synthetic rows and hand-computed results."""

from datetime import date

from tests.builders import DAY, at, check, component, signoff


def march_date(day: int) -> date:
    return date(2024, 3, day)


def make_frame_rows(day: int, num_signed: int, num_unsigned: int) -> list[dict]:
    """Build one FRAME status row per tractor for the given day."""
    signers = ["a"] * num_signed + [None] * num_unsigned
    return [
        signoff(f"ZAAAA{n}", "FRAME", signer, day=march_date(day))
        for n, signer in enumerate(signers)
    ]


def test_units_with_same_label_get_separate_release_statuses(query):
    rows = [
        signoff("ZAAAA1", "GATE", "g", "10:00"),
        signoff("ZAAAA1", "AXLE", "a", "11:00"),
    ]
    rows += [signoff("ZBBBB1", "AXLE", "a")] * 2
    extra_tables = {
        "req_comps": [
            component("ZAAAA1", "SEAT", 1, " "),
            component("ZBBBB1", "SEAT", 1, None),
        ],
        "unit_checklist_summary": [check("ZAAAA1", "WIRING", 1, 2)],
    }
    assert query("unit_release_status", rows, **extra_tables) == [
        (DAY, "ZAAAA1", "tractor", at("10:00"), 4, 1, 1, 1, 1, False),
        (DAY, "ZBBBB1", "tractor", None, 2, 0, 0, 0, 0, True),
    ]


def test_rolling_rate_uses_seven_day_window(query):
    assert query(
        "clean_unit_rate_trend",
        make_frame_rows(1, 0, 2) + make_frame_rows(7, 1, 1) + make_frame_rows(8, 2, 0),
    ) == [
        (march_date(1), "tractor", 2, 0, 0.0, 0.0),
        (march_date(7), "tractor", 2, 1, 0.5, 0.25),
        (march_date(8), "tractor", 2, 2, 1.0, 0.75),
    ]


def test_rollup_distinguishes_null_plant_from_subtotal(query):
    rows = [signoff("Z1", "GATE", "g", "10:00"), signoff("Z1", "AXLE", None, "11:00")]
    rows += [signoff("Z1", "FRAME", plant_code=None)]
    plant_totals = [
        ("P1", None, None, 2, 1, 1, 0, 1),
        (None, None, None, 1, 0, 0, 1, 1),
    ]
    assert query("compliance_rollup", rows) == [
        (0, None, None, None, 3, 1, 1, 1, 1),
        *((level, *row) for level in (1, 2, 3) for row in plant_totals),
    ]


def test_weeks_start_on_monday_and_compare_only_with_previous_week(query):
    unit_without_frame = signoff("ZAAAA9", "WASH", "w", day=march_date(4))
    rows = [
        *make_frame_rows(3, 1, 1),
        *make_frame_rows(4, 0, 3),
        unit_without_frame,
        *make_frame_rows(18, 1, 0) * 2,
    ]
    item_key = ("tractor", "station", 10, "FRAME")
    assert [row for row in query("weekly_item_completion", rows) if "FRAME" in row] == [
        (date(2024, 2, 26), *item_key, 2, 2, 0.5, 0.5, None),
        (march_date(4), *item_key, 3, 4, 0.25, 0.0, 0.5),
        (march_date(18), *item_key, 1, 1, 0.0, 1.0, None),
    ]


def test_tied_gap_counts_rank_by_kind_and_then_label(query):
    rows = [
        *make_frame_rows(5, 1, 2),
        signoff("ZAAAA0", "AXLE"),
        signoff("ZAAAA0", "WASH"),
    ]
    assert query(
        "gap_pareto", rows, req_comps=[component("ZAAAA0", "TIRE", 1, "")]
    ) == [
        ("tractor", "component", "TIRE", 1, 1, 2, 0.2, 0.6),
        ("tractor", "station", "AXLE", 1, 1, 3, 0.2, 0.8),
        ("tractor", "station", "FRAME", 2, 3, 1, 0.4, 0.4),
        ("tractor", "station", "WASH", 1, 1, 4, 0.2, 1.0),
    ]


def test_streak_ends_at_ninety_percent_and_spans_missing_report_dates(query):
    counts_by_day = {
        1: (8, 1),
        4: (0, 1),
        5: (9, 1),
        6: (0, 1),
        7: (1, 0),
        8: (1, 1),
        9: (8, 1),
    }
    rows = [
        row
        for day, counts in counts_by_day.items()
        for row in make_frame_rows(day, *counts)
    ]
    assert query("low_completion_streaks", rows) == [
        (10, "FRAME", march_date(1), march_date(4), 2, 0, False),
        (10, "FRAME", march_date(8), march_date(9), 2, 50, True),
    ]


def test_gap_rate_equal_to_control_limit_is_not_flagged(query):
    first, second = query(
        "station_control_chart", make_frame_rows(1, 1, 1) + make_frame_rows(2, 2, 14)
    )
    assert first[4:] == (2, 1, 0.5, None, None, False)
    assert second[4:] == (16, 14, 0.875, 0.5, 0.875, False)


def test_gap_cooccurrence_excludes_pairs_seen_on_only_one_unit(query):
    rows = [
        *make_frame_rows(5, 3, 3),
        signoff("ZAAAA3", "AXLE"),
        signoff("ZAAAA4", "AXLE"),
    ]
    assert query("gap_cooccurrence", [*rows, signoff("ZAAAA3", "WASH")]) == [
        ("tractor", "station", "AXLE", "station", "FRAME", 2, 2, 3, 2.0)
    ]


def test_backlog_excludes_intervals_between_out_of_order_events(query):
    def make_unit_row(serial: str, *days: int | None) -> dict:
        date_columns = ("unit_set_date", "unit_end_of_line_date", "unit_complete_date")
        timestamps = (day and f"{march_date(day)} 23:59:59" for day in days)
        return signoff(
            serial, "PAINT", **dict(zip(date_columns, timestamps, strict=True))
        )

    rows = [
        make_unit_row("Z1", 1, 2, 4),
        make_unit_row("Z1", 3, 3, None),
        make_unit_row("Z2", 4, 2, 2),
        make_unit_row("Z3", 2, None, 1),
    ]
    assert query("line_flow_and_backlog", rows) == [
        ("P1", "tractor", march_date(1), 1, 0, 1, 1, 0),
        ("P1", "tractor", march_date(2), 1, 2, 1, 1, 1),
        ("P1", "tractor", march_date(4), 1, 0, 1, 1, 0),
    ]
