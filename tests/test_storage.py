"""Tests for sinks, the shared directory, and the concurrency, retry and session helpers."""

import time
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gateline import retry, workspace
from gateline.concurrency import run_concurrently
from gateline.session import default_settings
from gateline.sinks.drafts import drafting, replacing
from gateline.sinks.keyed import KeyedTable
from gateline.sinks.partitions import overwrite_day_partitions
from gateline.sources.literals import literal_table
from tests.builders import list_visible_files
from tests.comparison import sorted_rows
from tests.faults import SimulatedCrash, stopping_at


def test_keyed_table_upserts_match_dict_semantics(spark, output):
    schema = "key string, value int"
    table = KeyedTable(spark, output, schema, ["key"])
    expected = {}
    batches = {
        0: {"a": 1, None: 1, "b": 0},
        1: {"b": 2, "a": 0},
        2: {},
        4: {None: 4},
        5: {"a": 5},
    }
    for version, changes in batches.items():
        previous = expected
        expected = {key: value for key, value in (previous | changes).items() if value}
        changes_df = literal_table(spark, changes.items(), schema)
        table.upsert(changes_df, version, remove=F.col("value") == 0)
        assert dict(sorted_rows(table.read())) == expected
        assert dict(sorted_rows(table.read(before=version))) == previous

    table.upsert(literal_table(spark, [("replayed", 9)], schema), 5)
    assert sorted_rows(table.read()) == [("a", 5), ("b", 2), (None, 4)]
    assert {Path(f).parents[1].name for f in table.read().inputFiles()} == {"version=5"}


def test_keyed_table_files_contain_only_current_rows(spark, output):
    schema = "id int, n int"
    table = KeyedTable(spark, output, schema, ["id"], "id div 10")
    table.upsert(
        literal_table(spark, [(1, 1), (2, 1), (3, 1), (10, 1), (20, 1)], schema), 0
    )
    table.upsert(
        literal_table(spark, [(1, 2), (2, 0), (10, 0)], schema), 1, F.col("n") == 0
    )
    stored_df = spark.read.parquet(*table.read().inputFiles())
    assert (
        sorted_rows(stored_df) == sorted_rows(table.read()) == [(1, 2), (3, 1), (20, 1)]
    )
    table.upsert(literal_table(spark, [(11, 3)], schema), 2)
    assert sorted_rows(table.read(parts=[1])) == [(11, 3)]


def test_keyed_table_rejects_incompatible_layout(spark, output):
    spark.range(1).write.parquet(f"{output}/part=0/version=0")
    with pytest.raises(ValueError, match="another layout"):
        KeyedTable(spark, output, "id bigint", ["id"]).read()


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, output):
    table = KeyedTable(spark, output, "id bigint, n int", ["id"], "id div 100")

    def make_df(start: int, stop: int, value: int):
        return spark.range(start, stop).withColumn("n", F.lit(value))

    table.upsert(make_df(0, 1000, 0), 0)
    # Corrupt the other nine partitions so that any attempt to read them fails.
    original_files = {
        file: file.read_bytes() for file in Path(output).rglob("part=[0-8]/*.parquet")
    }
    assert len({file.parent for file in original_files}) == 9
    for file in original_files:
        file.write_bytes(b"unreadable")
    for version in (1, 2, 3):
        table.upsert(make_df(900 + version, 905, version), version)
    assert sorted_rows(table.rows_for(make_df(900, 904, 0))) == [
        (900, 0),
        (901, 1),
        (902, 2),
        (903, 3),
    ]
    assert set(Path(output).rglob("part=[0-8]/*.parquet")) == original_files.keys()

    for file, content in original_files.items():
        file.write_bytes(content)
    table.upsert(make_df(0, 100, 0), 4, remove=F.lit(True))
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (900, 9)


def test_interrupted_upsert_is_not_committed(spark, output):
    table = KeyedTable(spark, output, "id bigint", ["id"], "id")
    with stopping_at(KeyedTable, "_list"):
        table.upsert(spark.range(2), 0)
    assert table.read().isEmpty()
    table.upsert(spark.range(1, 3), 0)
    assert sorted_rows(table.read()) == [(1,), (2,)]


def test_output_is_replaced_only_after_staged_write_succeeds(spark, output):
    for num_rows in (1, 2):
        with replacing(spark, output) as staging_path:
            spark.range(num_rows).write.parquet(staging_path)
    with pytest.raises(SimulatedCrash), replacing(spark, output) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise SimulatedCrash
    assert spark.read.parquet(output).count() == 2


def test_partition_overwrite_affects_only_target_days(spark, output):
    def overwrite_days(values_by_day: dict[int, str], target_days: set[int]) -> None:
        rows = [(value, date(2024, 3, day)) for day, value in values_by_day.items()]
        df = literal_table(spark, rows, "value string, report_date date")
        overwrite_day_partitions(df, output, lambda day: day.day in target_days)

    overwrite_days({1: "kept", 2: "cleared", 3: "replaced"}, {1, 2, 3})
    overwrite_days({3: "new"}, {2, 3})
    assert sorted_rows(spark.read.parquet(output), "value") == [("kept",), ("new",)]
    overwrite_days({}, {1, 2, 3})
    assert list_visible_files(output) == []


def test_staged_write_is_published_atomically_and_only_once(spark, output):
    with pytest.raises(SimulatedCrash), drafting(spark, output, "run") as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise SimulatedCrash
    assert list_visible_files(output) == []
    for num_rows in (2, 3):
        with drafting(spark, output, "run") as staging_path:
            spark.range(num_rows).write.parquet(staging_path)
    assert list_visible_files(output) == ["run"]
    assert spark.read.parquet(f"{output}/run").count() == 2


class TestSharedFolder:
    @staticmethod
    def session(master: str, checkpoint_dir: str | None) -> Mock:
        spark_context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    def test_uses_configured_checkpoint_dir(self):
        spark = self.session("yarn", "hdfs:///shared/")
        assert workspace.new_scratch_path(spark, "gaps").startswith(
            "hdfs:///shared/gaps-"
        )

    def test_falls_back_to_local_dir_only_in_local_mode(self):
        assert Path(workspace.get_shared_dir(self.session("local[2]", None))).is_dir()
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_dir(self.session("yarn", None))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def slow_step() -> None:
        time.sleep(0.3)
        finished.append(spark.range(3).count())

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, Mock(side_effect=SimulatedCrash), slow_step)
    assert finished == [3]
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]


def test_retry_uses_exponential_backoff_until_attempts_are_exhausted(monkeypatch):
    delays = []
    step = Mock(side_effect=SimulatedCrash)
    monkeypatch.setattr(retry, "sleep", delays.append)
    with pytest.raises(SimulatedCrash):
        retry.RetryPolicy(attempts=5).run(step, "a test")
    assert (step.call_count, delays) == (5, [2, 4, 8, 10])
    assert (
        retry.RetryPolicy().run(Mock(side_effect=[SimulatedCrash, "done"]), "a test")
        == "done"
    )


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "77")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "0")
