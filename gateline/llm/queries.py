"""Queries that run the corpus operators with production settings on a data folder's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.llm import mixing
from gateline.llm.decontamination import find_contamination
from gateline.llm.extraction import extract_all_text, extract_main_text
from gateline.llm.jaccard import jaccard_components
from gateline.llm.lines import drop_boilerplate_lines
from gateline.llm.quality import evaluate_quality
from gateline.llm.repeats import remove_duplicate_substrings
from gateline.llm.scratch import store
from gateline.llm.toxicity import ToxicityModel, fit_toxicity
from gateline.llm.urls import UrlRule, filter_urls, extract_host, find_seeds_by_keyword

TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
# Sampling weights for documents labelled good or poor. Unlabelled documents have weight 1.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.25
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Hostname keywords of gambling, pharmacy and adult spam sites, used to seed distrust propagation.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the deterministic 25% test split, whose labels are never used to train a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents that are not held out."""
    train_labels = labels.select("doc_id", "toxic").filter(~is_held_out()).distinct()
    return fit_toxicity(
        docs.select("doc_id", "text").join(train_labels.hint("shuffle_hash"), "doc_id")
    )


def build_mix_plan(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix that upweights good documents, using each one's lowest label."""
    quality_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    quality_weight = F.when(F.col("quality") == 1, GOOD_WEIGHT).when(
        F.col("quality") == 0, POOR_WEIGHT
    )
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes.join(quality_labels, "doc_id", "left"), weights, quality=quality_weight
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    plan = build_mix_plan(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result per document."""
    cleaned_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_components(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, folder, "documents")
    scored_df = train_toxicity_model(docs, read_table(spark, folder, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, based on URL rules or its host's link-graph score."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, URL_RULES, find_seeds_by_keyword(pages, SPAM_WORDS))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and flag outliers within each language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that match benchmark 10-grams, and summarize the matched items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content and drop lines repeated on many pages of the same host.

    Line frequencies are counted over the full page, including menus, adverts and footers.
    """
    pages = extract_all_text(read_table(spark, folder, "pages")).withColumn(
        "host", extract_host("url")
    )
    pages = store(pages.select("page_id", "host", "text", "surroundings"), "page-texts")
    full_pages = pages.withColumn("text", F.concat_ws("\n", "text", "surroundings"))
    return drop_boilerplate_lines(pages.drop("surroundings"), counted_in=full_pages)
