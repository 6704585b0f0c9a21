import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gateline.llm.quality import STATISTICS, evaluate_quality, text_statistics
from gateline.llm.robust import with_robust_distance
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows
from tests.llm.corpus import collect_column, make_documents, random_text
from tests.plans import get_physical_plan

_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b ",
        "a b c ",
        "😀",
        "é#",
        "<|>",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    texts += [None, "a a a", "a a a a", " \n \n", f"{random_text(rng, 40_000)}\n" * 2]
    stats_df = text_statistics(make_documents(spark, texts).repartition(2), "doc_id")
    expected = [(i, *brute_force(text or "")) for i, text in enumerate(texts)]
    assert sorted_rows(stats_df, "doc_id", *STATISTICS) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(stats_df))


def test_robust_distance_resists_masking_with_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 4]])
    inliers = rng.multivariate_normal(np.zeros(3), covariance, 1600)
    # The outliers are within range on every axis but violate the correlation between x and y.
    outliers = rng.multivariate_normal([2, -2, 0], covariance, 400)
    groups = {
        "mixed": np.vstack([inliers, outliers]),
        "pure": inliers + 50,
        "tiny": inliers[:11],
    }
    rows = [
        (name, *vector)
        for name, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    schema = "doc_id long, g string, x double, y double, z double"
    df = literal_table(spark, [(i, *row) for i, row in enumerate(rows)], schema)
    features = [(F.col(axis), 0.02) for axis in "xyz"]
    distances = collect_column(
        with_robust_distance(df, ["g"], features, F.lit(True)), "distance"
    )
    assert max(distances[:1600]) < 4.5 < np.quantile(distances[1600:2000], 0.01)
    expected = np.sqrt(
        np.einsum("ij,jk,ik->i", inliers, np.linalg.inv(covariance), inliers)
    )
    assert distances[2000:3600] == pytest.approx(expected, rel=0.15, abs=0.2)
    assert distances[3600:] == [None] * 11


def test_evaluates_quality_per_group(spark):
    rng = random.Random(2)

    def make_tabular_text() -> str:
        return random_text(rng, rng.randint(60, 300)).replace(" ", " | ")

    valid_rows = [
        (random_text(rng, rng.randint(50, 900)), None, "a") for _ in range(60)
    ]
    valid_rows += [(make_tabular_text(), "a", None) for _ in range(30)] + [
        (make_tabular_text(), "rare", "a")
    ]
    passage = f"{random_text(rng, 25)} "
    valid_rows += [
        (random_text(rng, 50), "rare", "a"),
        (passage * 2 + random_text(rng, 50), "rare", "a"),
    ]
    outliers = [(make_tabular_text(), None, "a")] * 100 + [
        (random_text(rng, 300).replace("a ", "a" * 30), None, "a")
    ]
    outliers.append((make_tabular_text(), None, "rare"))
    base_failures = [
        (text, "rare", "a")
        for text in (None, "", random_text(rng, 49), passage * 2 + random_text(rng, 49))
    ]
    rows = [
        (i, *row, "x", "y")
        for i, row in enumerate(valid_rows + outliers + base_failures)
    ]
    rows += [(None, None, None, None, None, None)] * 2
    result_df = evaluate_quality(
        literal_table(spark, rows, f"{_DOCS_SCHEMA}, words string, kept string")
    )
    expected = (
        [(False, True)] * len(valid_rows)
        + [(False, False)] * len(outliers)
        + [(True, False)] * 6
    )
    assert [
        row[1:] for row in sorted_rows(result_df, "doc_id", "base_failed", "kept")
    ] == expected


def test_empty_input(spark):
    assert evaluate_quality(literal_table(spark, [], _DOCS_SCHEMA)).collect() == []
