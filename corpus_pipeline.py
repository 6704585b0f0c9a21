"""Build a training mix from raw documents in five stages, materializing each stage's output.

Each stage takes the session, the previous stage's output and the data directory, from which it
reads ``labels`` or ``benchmark`` if needed. All stages but the last preserve their input columns,
regardless of column names.

Texts are never truncated. Null and empty texts have no lines, never count as duplicates or as
contaminated, and have zero size in the mix. A null source is treated as its own source, and null
ids rank last within a duplicate group. Duplicate rows are treated identically until the
near-duplicate stage keeps one. Empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.llm import queries
from gateline.llm.decontamination import drop_contaminated
from gateline.llm.jaccard import drop_near_duplicates
from gateline.llm.lines import drop_boilerplate_lines
from gateline.llm.mixing import apply_mix
from gateline.llm.queries import read_table
from gateline.llm.scratch import TempTableStore, store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    scored_df = queries.train_toxicity_model(*training_dfs).score(
        _pack_rows(docs), "row.text"
    )
    return scored_df.filter(F.col("score") < queries.TOXIC_FROM).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines repeated across many documents of a source, and recompute ``n_chars``."""
    row_without_text = F.col("row").withField("text", F.lit(""))
    pages_df = _pack_rows(docs).select(
        "row.source", "row.text", row_without_text.alias("row")
    )
    cleaned_df = drop_boilerplate_lines(pages_df, spare_copies=True, site="source")
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; one row per document ``epoch``."""
    return apply_mix(
        docs, queries.build_mix_plan(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table and write it to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with TempTableStore(spark, "corpus") as temp_store:
        for _, stage in STAGES[:-1]:
            docs = temp_store.store(stage(spark, docs, sf_dir))
        name, last_stage = STAGES[-1]
        return store(last_stage(spark, docs, sf_dir), name)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so columns added by an operator cannot overwrite its fields."""
    return docs.select(F.struct("*").alias("row"))
