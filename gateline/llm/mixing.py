"""Mix data sources to target weights using full epochs followed by weighted sampling.

Each source's remaining fractional epoch is sampled as in Efraimidis and Spirakis, "Weighted random
sampling with a reservoir" (2006): each document gets an exponential key divided by its quality,
and the documents with the smallest keys are selected until the word budget is met.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import sum_if
from gateline.llm.columns import (
    join_decisions,
    fingerprint,
    group_key,
    unused_column_name,
    word_count,
)
from gateline.llm.scratch import store
from gateline.operators.lookup import join_low_cardinality
from gateline.operators.ordering import with_range_buckets, with_running_total


def compute_document_sizes(
    docs: DataFrame,
    *,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized so texts are read once.

    A null or empty text has size 0, and long texts are not truncated. Ids may be null or duplicated:
    the ``row`` fingerprint is the join key back to ``docs``. Other columns are ignored.
    """
    sizes = docs.select(
        fingerprint(doc_id, source, text), doc_id, source, word_count(text)
    )
    return store(sizes.toDF("row", "doc_id", "source", "size"), "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in sort order, nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumn("is_null", F.col("source").isNull())
    )
    sort_cols = ["is_null", "source"]
    sources = with_range_buckets(sources, sort_cols).withColumn("all", F.lit(0))
    ranked = with_running_total(
        sources, ["all"], F.struct(*sort_cols), F.col("block"), F.lit(1)
    )
    cycle_index = (F.col("weight_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count.

    A ``share`` of the total word count is allocated to the sources by weight. Each is capped at
    ``max_epochs`` times its size; the excess is redistributed by weight, or discarded once all
    sources are capped. A source without a positive weight gets a target of 0, and multiple weights
    for the same source are summed.
    """
    group = group_key("source").alias("group")
    totals = sizes.groupBy(group).agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(group).agg(F.sum("weight").alias("weight"))
    sources = totals.join(weights, "group", "left")
    sources = store(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        remaining_words_expr = share * F.sum("source_size") - sum_if(
            is_capped, max_words
        )
        stats = sources.agg(
            remaining_words_expr, sum_if(~is_capped, weight), F.count_if(is_capped)
        )
        remaining_words, uncapped_weight, n_capped = stats.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(max_words, weight * words_per_weight)
            return sources.select("group", "source_size", target.alias("target"))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    *,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row from ``compute_document_sizes`` the mix includes.

    Returns its four columns plus ``source_size`` and ``target`` (see ``compute_source_targets``),
    ``copies``, and ``taken``, the number of words included. Documents are never split, so a source
    misses its target by at most half of one document.

    A null source is treated as its own source. A null ``quality`` defaults to 1, and rows with a
    non-positive quality are sampled last. Sampling keys depend only on the row and ``seed``, so
    reruns are deterministic. Duplicate rows are all returned and are sampled consecutively. Empty
    input gives empty output.
    """
    quality = (
        F.lit(1.0)
        if quality is None
        else F.coalesce(quality.cast("double"), F.lit(1.0))
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("row", F.lit(seed)), 12) + 0.5) / 2.0**52
    is_positive = F.nanvl(quality, F.lit(0.0)) > 0
    sampling_key = F.when(is_positive, -F.log(uniform) / quality).otherwise(
        float("inf")
    )
    base_cols = ["row", "doc_id", "source", "size"]
    keyed = sizes.select(
        *base_cols, group_key("source").alias("group"), sampling_key.alias("key")
    )
    # Range buckets spread a large source over many tasks; only the bucket totals are combined.
    ranked = with_running_total(
        with_range_buckets(keyed, ["group", "key", "row"]),
        ["group"],
        F.struct("key", "row"),
        F.col("block"),
        F.col("size"),
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("weight_before") + F.col("size") / 2 < remaining_words
    copies = full_epochs + is_sampled.cast("long")
    targets = compute_source_targets(sizes, weights, share, max_epochs)
    plan = join_low_cardinality(ranked, targets, ["group"]).withColumn("copies", copies)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(*base_cols, "source_size", "target", "copies", sampled_words)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Build the mixed corpus by repeating each row as planned, with a zero-based ``epoch``.

    Duplicate rows are indistinguishable, so each gets the rounded mean of their copy counts. An
    existing ``epoch`` column is overwritten and all others are preserved.
    """
    copies_col = unused_column_name(docs, "copies")
    copy_counts = plan.groupBy("row").agg(F.round(F.avg("copies")).cast("int"))
    sampled = join_decisions(
        docs, fingerprint(doc_id, source, text), copy_counts, copies_col
    ).filter(F.col(copies_col) > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
    ).drop(copies_col)
