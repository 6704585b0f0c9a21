"""Clustering of tractors by recurring combinations of open items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.operators.cells import open_items, find_serial_gaps
from gateline.operators.clustering import refine_clusters
from gateline.operators.cohort import UNIT_KEY
from gateline.operators.joins import join_skewed
from gateline.rules import Rules
from gateline.sources.tables import UnitFeeds
from gateline.workspace import materialize


def gap_pattern_clusters(
    feeds: UnitFeeds, rules: Rules, num_clusters: int = 5, min_open_items: int = 3
) -> DataFrame:
    """Cluster tractors with at least ``min_open_items`` open items by their set of open items.

    Clusters are seeded from the most frequent open items: each tractor is assigned to the first
    seed item it has, or to the last cluster if it has none. The assignments are then refined by
    k-means over the distinct item sets.
    """
    tractor_feeds = UnitFeeds(*(feed.filter(rules.is_tractor()) for feed in feeds))
    units_df = materialize(
        open_items(find_serial_gaps(tractor_feeds, rules))
        .filter(F.size("items") >= min_open_items)
        .withColumn("set_id", F.sha2(F.to_json("items"), 256))
    )
    top_items = (
        units_df.select(F.inline("items"))
        .groupBy("item_kind", "item_label")
        .count()
        .orderBy(F.desc("count"), "item_kind", "item_label")
        .take(num_clusters - 1)
    )
    seed_assignments = (
        F.when(F.array_contains("items", _item_struct(kind, label)), cluster_id)
        for cluster_id, (kind, label, _) in enumerate(top_items)
    )
    patterns_df = (
        units_df.groupBy("set_id", "items")
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "cluster_id", F.coalesce(*seed_assignments, F.lit(num_clusters - 1))
        )
    )
    return join_skewed(units_df, refine_clusters(patterns_df), ["set_id"]).select(
        *UNIT_KEY, F.size("items").cast("long").alias("open_count"), "cluster_id"
    )


def _item_struct(kind: str, label: str) -> Column:
    return F.struct(F.lit(kind).alias("item_kind"), F.lit(label).alias("item_label"))
