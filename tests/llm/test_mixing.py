import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gateline.llm import mixing
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows

_DOCS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights 1, 2, 3, 1, 2 split 900 words. "b" is capped immediately, "a" after one redistribution.
    word_counts = {"Z": 300, "a": 70, "b": 10, "é": 320, None: 200}
    sources = [
        source for source, count in word_counts.items() for _ in range(count // 5)
    ]
    docs = literal_table(
        spark, [(i, s, "a b\tc\nd  e") for i, s in enumerate(sources)], _DOCS_SCHEMA
    )
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, (1, 2, 3))
    assert sorted_rows(weights) == [("Z", 1), ("a", 2), ("b", 3), ("é", 1), (None, 2)]
    plan = mixing.plan_mix(sizes, weights).collect()
    targets = {"Z": 165, "a": 210, "b": 30, "é": 165, None: 330}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == word_counts
    for source, epochs in {
        "Z": {0, 1},
        "a": {3},
        "b": {3},
        "é": {0, 1},
        None: {1, 2},
    }.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in source_rows) == targets[source]
        assert {row.copies for row in source_rows} == epochs


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs = literal_table(
        spark, [(i, "a", "w " * rng.randint(1, 20)) for i in range(3000)], _DOCS_SCHEMA
    )
    sizes = mixing.compute_document_sizes(docs)
    weights = literal_table(spark, [("a", 1.0)], "source string, weight double")
    quality = F.get(F.lit([4.0, None, 0.0]), (F.col("doc_id") % 3).cast("int"))
    plan, repartitioned_plan = (
        sorted_rows(
            mixing.plan_mix(df, weights, 0.1, quality=quality),
            "doc_id",
            "taken",
            "target",
        )
        for df in (sizes, sizes.repartition(5))
    )
    assert plan == repartitioned_plan
    assert abs(sum(taken for _, taken, _ in plan) - plan[0][2]) <= 10
    sample_counts = Counter(doc_id % 3 for doc_id, taken, _ in plan if taken)
    assert 2.5 < sample_counts[0] / sample_counts[1] < 5.5 and sample_counts[2] == 0


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, "b", "w " * 100_000),
        (3, "c", ""),
    ]
    docs = literal_table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{_DOCS_SCHEMA}, copies string, epoch string",
    )
    weights = literal_table(
        spark, [("a", 1.0), ("c", 1.0)], "source string, weight double"
    )
    plan = mixing.plan_mix(mixing.compute_document_sizes(docs), weights, max_epochs=2)
    assert sorted_rows(plan, "doc_id", "size", "target", "taken") == [
        (1, 2, 8, 4),
        (1, 2, 8, 4),
        (2, 100_000, 0, 0),
        (3, 0, 0, 0),
        (None, 0, 8, 0),
    ]
    row_counts = Counter(
        sorted_rows(mixing.apply_mix(docs, plan), "doc_id", "copies", "epoch")
    )
    assert row_counts == {
        (1, "x", 0): 2,
        (1, "x", 1): 2,
        (None, "x", 0): 1,
        (None, "x", 1): 1,
    }


def test_empty_input(spark):
    sizes = mixing.compute_document_sizes(literal_table(spark, [], _DOCS_SCHEMA))
    assert (
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, (1, 2))).collect()
        == []
    )
