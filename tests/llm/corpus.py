"""Synthetic text helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession

from gateline.sources.literals import literal_table

_SYLLABLES = "ba ke mi ro tu sha len dor vin qué zö ar ul".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return literal_table(spark, enumerate(texts), "doc_id long, text string")


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    """Collect a column's values into a list, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[column].to_pylist()
