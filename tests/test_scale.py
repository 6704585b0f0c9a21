"""Tests for query plan properties that matter at cluster scale but do not show in small results."""

import re

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline import Tables
from gateline.catalog import QUERIES_BY_SUBJECT, QUERIES
from gateline.functions.times import timestamp_literal
from gateline.operators import cells, lookup
from gateline.operators.cohort import build_cohort, filter_by_report_date
from gateline.operators.gate import get_audited_rows
from gateline.plans.feeds import profile
from gateline.plans.report import matrices
from gateline.session import default_settings
from gateline.sources import tables as tables_module
from tests.awkward import HOT_SERIAL
from tests.builders import DAY, at, check, signoff, table
from tests.comparison import (
    assert_results_equal,
    sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.plans import get_physical_plan, get_parquet_scans

# Lower the thresholds so that a few megabytes trigger the same behavior as terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
MATRIX_QUERIES = [
    "station_signoff_matrix",
    "station_compliance",
    "component_matrix",
    "checklist_matrix",
]
LOOKUP_QUERIES = [
    "voided_status_rows",
    "late_signoffs",
    "signoff_bursts",
    "report_backfill",
    "cab_checklist_detail",
    "wide_sheet_export",
    "units_on_several_days",
    "gate_choice_comparison",
    "late_verdict_retractions",
    "stream_late_signoff_alerts",
]


@pytest.fixture
def huge(spark):
    with default_settings(spark, LARGE_SCALE_CONF):
        yield spark


@pytest.mark.parametrize(
    "name",
    [*MATRIX_QUERIES, *QUERIES_BY_SUBJECT["audit"], *QUERIES_BY_SUBJECT["trends"]],
)
def test_physical_plan_has_no_scalability_antipatterns(
    huge, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", 0)
    plan = get_physical_plan(QUERIES[name](huge, sample_dir))
    assert not re.findall("Cartesian|NestedLoop|Python|SinglePartition", plan)
    filters = re.findall(r"\+- Filter .*", plan)
    assert not [
        f for f in filters if "regexp_extract" in f or "sha2" in f
    ], "Work is repeated."
    rule_keys = r"work_station_description|check_description|component_descp"
    for join_keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan):
        assert re.fullmatch(
            rf"({rule_keys})#\d+", join_keys
        ), "Only rule lists are always broadcast."


def test_oversized_rule_table_is_not_broadcast(huge, sample_dir, monkeypatch):
    assert "Broadcast" in get_physical_plan(QUERIES["daily_cohort"](huge, sample_dir))
    monkeypatch.setattr(tables_module, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        QUERIES["daily_cohort"](huge, sample_dir)
    )


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, sample_dir, monkeypatch
):
    def find_lookup_broadcast_joins() -> list[str]:
        plan = get_physical_plan(QUERIES["voided_status_rows"](spark, sample_dir))
        return re.findall(r"BroadcastHashJoin \[report_date", plan)

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert find_lookup_broadcast_joins()
        monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", 100)
        assert not find_lookup_broadcast_joins()


def test_snapshot_log_is_broadcast_only_within_size_threshold(
    huge, sample_dir, monkeypatch
):
    assert "Broadcast" in get_physical_plan(
        QUERIES["snapshot_changes"](huge, sample_dir)
    )
    monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        QUERIES["snapshot_changes"](huge, sample_dir)
    )


def make_skewed_status(
    spark, signed_at: Column, num_rows: int, num_partitions: int = 8
) -> DataFrame:
    """Build noon gate rows for two units and ``num_rows`` upstream rows for one, across partitions."""
    gate_rows = [
        signoff("ZHOTS1", "GATE", "g", "12:00"),
        signoff("ZCOLD2", "GATE", "g", "12:00"),
    ]
    columns = {
        name: F.lit(value) for name, value in signoff("ZHOTS1", "AXLE", "a").items()
    }
    hot_key_df = spark.range(num_rows, numPartitions=num_partitions).withColumns(
        columns | {"validation_date": signed_at}
    )
    return hot_key_df.unionByName(
        table(spark, "unit_status", gate_rows), allowMissingColumns=True
    )


@pytest.mark.parametrize("most, tasks", [(lookup.MAX_MEASURED_BYTES, 8), (0, 64)])
def test_gate_audit_keeps_duplicate_rows_spread_across_partitions(
    huge, rules, monkeypatch, most, tasks
):
    monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", most)
    status_df = make_skewed_status(huge, F.lit(f"{DAY} 13:00:00"), 80_000, tasks)
    with default_settings(huge, {"spark.sql.adaptive.enabled": "false"}):
        audited_df = get_audited_rows(status_df, rules).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = dict(
            audited_df.groupBy("task").agg(F.count_if("is_late")).collect()
        )
    assert (
        sum(partition_counts.values()) == 80_000
        and max(partition_counts.values()) <= 30_000
    )


def test_single_key_join_is_salted_when_broadcast_is_disabled(huge, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", 0)
    with default_settings(huge, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.cross_join_small_table(
            huge.range(80_000, numPartitions=64), huge.range(2).toDF("other")
        )
        partition_counts = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        sum(partition_counts.values()) == 160_000
        and max(partition_counts.values()) <= 60_000
    )


def test_hot_key_uses_aqe_skew_join_when_broadcast_is_disabled(
    huge, rules, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", 0)
    signed_at = timestamp_literal(at("06:00")) + F.make_dt_interval(secs=F.col("id"))
    status_df = make_skewed_status(huge, signed_at.cast("string"), 60_000)
    matrix_df = matrices.station_signoff_matrix(status_df, rules).select(
        "item_label", "done_count"
    )
    assert sorted(matrix_df.collect()) == [
        ("AXLE", 6 * 3600 + 1),
        ("GATE", 1),
        ("GATE", 1),
    ]
    assert "Join(skew=true)" in get_physical_plan(matrix_df)


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_hot_key_isolation_preserves_results(huge, awkward_dir, name):
    assert lookup.find_hot_keys(
        Tables(huge, awkward_dir).status, "unit_serial_number"
    ) == [HOT_SERIAL]
    assert_results_equal(
        QUERIES[name](huge, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )


def test_hot_key_checks_are_aggregated_before_date_fanout(spark, rules):
    status_rows = [
        signoff("Z1", "FRAME", day=f"2024-03-{day:02}") for day in range(1, 31)
    ]
    checklist_df = table(
        spark, "unit_checklist_summary", [check("Z1", "WIRING", 1, 1)] * 1000
    )
    cohort_df = build_cohort(table(spark, "unit_status", status_rows), rules)
    daily_cells_df = cells.build_cells_by_report_date(
        cells.build_checklist_marks(checklist_df, rules), cohort_df
    )
    assert sorted_rows(daily_cells_df, "done_count") == [(1000,)] * 30


def test_each_feed_is_scanned_once_for_shared_and_unique_labels(huge, awkward_dir):
    matrix_df = QUERIES["checklist_matrix"](huge, awkward_dir)
    matrix_df.collect()
    executed_plan = get_physical_plan(matrix_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan parquet [unit_serial_number") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    status_df = filter_by_report_date(tables.status, tables.rules, DAY)
    scans = get_parquet_scans(matrices.station_compliance(status_df, tables.rules))
    status_scans = [
        scan for scan in scans if "unit_serial_number" in scan["ReadSchema"]
    ]
    assert [scan["ReadSchema"].count(":") for scan in status_scans] == [6, 5]
    for scan in status_scans:
        assert f"StringContains(unit_end_of_line_date,{DAY})" in scan["PushedFilters"]
    assert "EqualTo(work_station_order,182)" in status_scans[1]["PushedFilters"]


def test_column_profile_bounds_distinct_values_per_task(spark, monkeypatch):
    monkeypatch.setattr(profile, "_PACK_BYTES", 1)
    monkeypatch.setattr(profile, "_TASK_CELLS", 500)
    feed_df = spark.range(25_000, numPartitions=1).withColumn(
        "mark", F.when(F.col("id") > 9, " x")
    )
    profile_df = profile.column_profile({"feed": feed_df})
    post_shuffle, pre_shuffle = get_physical_plan(profile_df).rsplit("Exchange", 1)
    assert (
        "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle
    ), "A scan keeps its whole split."
    assert int(re.search(r", (\d+)\)", pre_shuffle)[1]) >= 100
    assert sorted_rows(profile_df) == [
        ("feed", "id", 25_000, 0, 0, 0, 25_000, None),
        ("feed", "mark", 25_000, 10, 0, 24_990, 1, 2),
    ]
