"""Tests that compare approximate aggregations with exact results."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from gateline.plans.estimates import queries, sketches, sql
from tests.builders import at, component, signoff, table, write_tables
from tests.comparison import assert_results_equal, sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write enough units, each with a late sign-off, to force the sketches to approximate."""
    rng, rows = Random(5), []
    for i in range(60_000):
        serial, day = f"Z{i}", f"2024-03-{1 + i % 9:02}"
        signed_at = at("10:00", day) + timedelta(seconds=1 + int(rng.expovariate(1e-4)))
        rows.append(signoff(serial, "GATE", "g", "10:00", day))
        rows.append(signoff(serial, "AXLE", f"e{i // 4}", day=day))
        rows[-1]["validation_date"] = str(signed_at)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        unit_status=rows,
        monitored_stations=[("GATE",), ("AXLE",)],
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    actual = sorted_rows(queries.approx_units_and_signers(spark, folder))
    exact = sorted_rows(run_sql(folder, sql.EXACT_UNITS_AND_SIGNERS))
    assert [row[:4] for row in actual] == [row[:4] for row in exact]
    for actual_row, exact_row in zip(actual, exact, strict=True):
        assert actual_row[4:] == pytest.approx(exact_row[4:], rel=0.05)


def test_daily_sketches_merge_by_period_without_source_feed(spark, rules, output):
    for day, serials in [
        ("2024-03-01", "AB"),
        ("2024-03-20", "XYZ"),
        ("2024-03-20", "BC"),
    ]:
        status = table(
            spark, "unit_status", [signoff(s, "FRAME", day=day) for s in serials]
        )
        daily_sketches = sketches.store_daily_sketches(status, rules, output)
    monthly_df = sketches.estimate_distinct_counts(
        daily_sketches, "month", lambda day: F.trunc(day, "month")
    )
    assert (
        sorted_rows(monthly_df, "row_count", "unit_estimate", "signer_estimate")
        == [(4, 3, 0)] * 3
    )


def test_delay_quantiles_are_within_one_percent_rank_error(spark, folder):
    actual = sorted_rows(queries.approx_late_delay_quantiles(spark, folder))
    exact = dict(sorted_rows(run_sql(folder, sql.EXACT_LATE_DELAYS)))
    assert exact and [row[0] for row in actual] == list(exact)
    for station, count, *quantiles, max_delay in actual:
        delays = exact[station]
        assert (count, max_delay) == (len(delays), max(delays))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                sum(delay < estimate for delay in delays)
                <= (probability + 0.01) * count
            )
            assert sum(delay <= estimate for delay in delays) >= int(
                (probability - 0.01) * count
            )


def test_finds_frequent_serials_among_unique_values(spark):
    counts = Counter({"NO TAG": 5000, " NO TAG\u00a0": 7, "no tag": 30, "nearly": 29})
    counts.update(f"S-{i}" for i in range(30_000 - counts.total()))
    values = [*counts.elements(), *[None, "", " "] * 500]
    components_df = table(
        spark, "req_comps", [component(None, "SEAT", 1, value) for value in values]
    )
    actual = sorted_rows(sketches.find_frequent_serials(components_df))
    assert actual == [("NO TAG", 5007, 30_000), ("no tag", 30, 30_000)]


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_frequent_serials_are_counted_exactly(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(data_dir, sql.EXACT_FREQUENT_SERIALS)
    assert_results_equal(queries.approx_frequent_serials(spark, data_dir), exact)
