"""Test shuffles, partition sizes and edge cases for jobs partitioned by serial number."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.catalog import QUERIES
from gateline.operators import cells, gathering
from gateline.session import default_settings
from gateline.sources.schemas import SERIAL
from tests.builders import DAY, at, check, component, signoff
from tests.comparison import (
    assert_results_equal,
    sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.plans import get_physical_plan

AGGREGATING_QUERIES = [
    "check_first_pass_yield",
    "weekly_item_completion",
    "gap_pareto",
    "gap_cooccurrence",
    "component_matrix",
    "checklist_matrix",
    "compliance_gaps",
    "report_backfill",
]
NEXT_DAY = DAY.replace(day=DAY.day + 1)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=[gathering.TASK_ROWS, 4], ids=["gathered", "some_hot"])
def both_routes(request, monkeypatch):
    monkeypatch.setattr(gathering, "TASK_ROWS", request.param)


def get_shuffle_keys(df: DataFrame) -> list[set[str]]:
    """Return the partitioning columns of each hash shuffle in the physical plan."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(gathering, "TASK_ROWS", 1000)
    df = spark.range(n_rows).withColumn(
        SERIAL, F.floor(F.col("id") / 10).cast("string")
    )
    sizes = count_rows_per_partition(
        gathering.run_partitioned_by_serial(lambda subset_df: subset_df, df)
    )
    assert sum(sizes) == n_rows and max(sizes) <= 1500


def test_skewed_serial_stays_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(gathering, "TASK_ROWS", 1000)
    serial = F.when(F.col("id") % 5 == 0, "ZHOT").otherwise(F.col("id").cast("string"))
    df = spark.range(20_000, numPartitions=8).withColumn(SERIAL, serial)
    counts_df = gathering.run_partitioned_by_serial(
        lambda subset_df: subset_df.groupBy(SERIAL, F.spark_partition_id()).count(), df
    )
    sizes = [count for _, count in sorted_rows(counts_df, SERIAL, "count")]
    assert sum(sizes) == 20_000 and max(sizes) == 500


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_skew_handling_does_not_change_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(gathering, "TASK_ROWS", 50)
    assert_results_equal(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )


def test_first_pass_yield_never_shuffles_by_item(spark, sample_dir):
    shuffles = get_shuffle_keys(QUERIES["check_first_pass_yield"](spark, sample_dir))
    assert not [keys for keys in shuffles if "checklist_item_id" in keys]
    assert {SERIAL, "check_description"} not in shuffles
    assert shuffles.count({SERIAL}) == 2


def test_first_pass_yield_handles_null_duplicate_and_unmatched_rows(query, both_routes):
    # Synthetic rows. Item "a" is duplicated, has a second check, and is also in an unattempted checklist.
    items = [
        *[
            ("Z1", "L", "a", "WIRING"),
            ("Z1", "L", "a", "WIRING"),
            ("Z1", "L", "a", "SEALS"),
        ],
        *[
            ("Z1", "M", "a", "WIRING"),
            ("Z1", "L", "b", "WIRING"),
            ("Z1", "L", "c", None),
        ],
        *[
            ("Z1", "L", None, "WIRING"),
            (None, "L", "a", "WIRING"),
            ("", "L", "a", "WIRING"),
        ],
        ("Z2", "L", "a", "WIRING"),
    ]
    summary = [
        check(serial, name, 1, 1)
        | {"checklist_id": checklist, "checklist_item_id": item}
        for serial, checklist, item, name in items
    ]
    details = [
        *[(1, "Z1", "L", "a", None, 1, at("10:00")), (2, "Z1", "L", "a", None, 0, None)]
        * 2,
        *[(3, "Z1", "L", "b", 1, None, None), (4, "Z1", "L", "c", 1, 1, None)],
        *[(5, "Z1", "L", None, 1, 1, None), (6, None, "L", "a", 1, 1, None)],
        *[(7, "", "L", "a", 1, 1, None), (8, "Z2", "L", "a", 1, 1, None)],
    ]
    status = [signoff(serial, "FRAME") for serial in ("Z1", "Z1", "", None)]
    status.append(signoff("Z1", "FRAME", day=NEXT_DAY))
    tables = {"unit_checklist_summary": summary, "checklist_details": details}
    tractor_rows = [
        ("tractor", "SEALS", 1, 0, 1, 0, 0.0),
        ("tractor", "WIRING", 2, 0, 1, 1, 0.0),
    ]
    assert query("check_first_pass_yield", status, **tables) == [
        (DAY, "cab", "WIRING", 1, 1, 0, 0, 1.0),
        *((day, *row) for day in (DAY, NEXT_DAY) for row in tractor_rows),
    ]


def test_cells_by_report_date_have_bounded_partition_size(spark, rules, monkeypatch):
    monkeypatch.setattr(gathering, "TASK_ROWS", 500)
    serials_df = spark.range(20_000).select(F.col("id").cast("string").alias(SERIAL))
    columns = {
        name: F.lit(value) for name, value in check(None, "WIRING", 1, 1).items()
    }
    marks_df = cells.build_checklist_marks(
        serials_df.withColumns(columns | {SERIAL: F.col(SERIAL)}), rules
    )
    cells_df = cells.build_cells_by_report_date(
        marks_df, serials_df.withColumn("report_date", F.lit(DAY))
    )
    sizes = count_rows_per_partition(cells_df)
    assert sum(sizes) == 20_000 and max(sizes) <= 750


def test_weekly_completion_never_shuffles_by_serial_and_item(spark, sample_dir):
    shuffles = get_shuffle_keys(QUERIES["weekly_item_completion"](spark, sample_dir))
    assert not [keys for keys in shuffles if {SERIAL, "item_label"} <= keys]


def make_edge_case_feeds() -> dict[str, list[dict]]:
    """Build feeds with nulls and duplicates. ZAAAA1 has a label collision on the first of its two days."""
    status = [
        signoff(serial, "FRAME", "a") for serial in ("ZAAAA1", "ZBBBB1", "ZAAAA2", None)
    ]
    components = [
        *[component("ZAAAA1", "SEAT", 1, " ")] * 5,
        *[component("ZBBBB1", "SEAT", 1, None), component(None, "SEAT", 1, "")],
        *[component("ZAAAA2", None, 1, ""), component("ZAAAA2", "SEAT", None, "")],
        component("ZNONE3", "SEAT", 1, ""),
    ]
    return {
        "unit_status": [*status, signoff("ZAAAA1", "FRAME", "a", day=NEXT_DAY)],
        "req_comps": components,
        "unit_checklist_summary": [
            *[check("ZAAAA2", "WIRING", None, None), check(None, "WIRING", 1, 1)],
            *[check("ZBBBB1", "WIRING", 1, 1)] * 2,
        ],
    }


def test_weekly_completion_handles_null_duplicate_and_unmatched_rows(
    query, both_routes
):
    assert [
        row[2:] for row in query("weekly_item_completion", **make_edge_case_feeds())
    ] == [
        ("checklist", 1, "WIRING", 2, 2, 0.0, 0.5, None),
        ("component", 1, "SEAT", 2, 2, 0.5, 0.5, None),
        ("station", 10, "FRAME", 3, 3, 2 / 3, 1.0, None),
    ]


def test_gap_pareto_never_shuffles_by_serial_and_item(spark, sample_dir):
    shuffles = get_shuffle_keys(QUERIES["gap_pareto"](spark, sample_dir))
    assert not [keys for keys in shuffles if {SERIAL, "item_label"} <= keys]


def test_gap_pareto_scans_cohort_once_with_skewed_serial(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(gathering, "TASK_ROWS", 50)
    pareto_df = QUERIES["gap_pareto"](spark, awkward_dir)
    pareto_df.collect()
    final_plan = get_physical_plan(pareto_df).partition("== Initial Plan ==")[0]
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", final_plan)
    )
    assert (
        scanned_columns.count(
            f"{SERIAL},unit_end_of_line_date,work_station_description"
        )
        == 1
    )


def test_gap_pareto_handles_null_duplicate_and_unmatched_rows(query, both_routes):
    assert query("gap_pareto", **make_edge_case_feeds()) == [
        ("tractor", "checklist", "WIRING", 1, 2, 1, 0.5, 0.5),
        ("tractor", "component", "SEAT", 1, 2, 2, 0.5, 1.0),
    ]
