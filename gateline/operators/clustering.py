"""K-means clustering of item sets, treating each set as a binary vector.

MLlib's k-means cannot start from given cluster assignments, and its floating-point sums depend on
partitioning. Here all sums are integers, so results are deterministic. Centroids stay in a
DataFrame, so there is no limit on distinct items; only per-cluster totals are collected.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import sum_if
from gateline.operators.lookup import join_low_cardinality
from gateline.workspace import materialize

# A set is reassigned only if its squared distance drops by more than this, which prevents cycles.
_MIN_GAIN = 1e-12


def refine_clusters(sets: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Run k-means until at most a ``tolerance`` fraction of the total weight would be reassigned.

    ``sets`` has ``set_id``, a non-empty array of distinct ``items``, an integer ``weight`` and the
    initial ``cluster_id``. The within-cluster sum of squares never increases between iterations.
    """
    sets = materialize(sets)
    cluster_sizes = Counter(dict(sets.groupBy("cluster_id").sum("weight").collect()))
    while cluster_sizes:
        assignments = materialize(_with_nearest_cluster(sets, cluster_sizes))
        transitions = (
            assignments.groupBy("cluster_id", "nearest").sum("weight").collect()
        )
        if (
            sum(weight for old_id, new_id, weight in transitions if old_id != new_id)
            <= tolerance * cluster_sizes.total()
        ):
            break
        sets = assignments.withColumn("cluster_id", F.col("nearest"))
        cluster_sizes = Counter()
        for _, new_id, weight in transitions:
            cluster_sizes[new_id] += weight
    return sets.select("set_id", "cluster_id")


def _with_nearest_cluster(
    sets: DataFrame, cluster_sizes: Mapping[int, int]
) -> DataFrame:
    """Add a ``nearest`` column with the ID of the cluster whose centroid is closest to each set."""
    key_cols = ("set_id", "weight", "cluster_id")
    exploded_items = sets.select(*key_cols, F.explode("items").alias("item"))
    # Each centroid is its cluster's column of weighted item counts divided by the cluster size.
    count_cols = {cluster_id: f"in_{cluster_id}" for cluster_id in cluster_sizes}
    item_counts = exploded_items.groupBy("item").agg(
        *(
            sum_if(F.col("cluster_id") == k, "weight").alias(name)
            for k, name in count_cols.items()
        )
    )
    item_counts = materialize(item_counts)
    squared_norms = (
        F.sum(F.col(c).cast("decimal(18)") * F.col(c)).alias(c)
        for c in count_cols.values()
    )

    def build_candidate(cluster_id: int) -> Column:
        # Squared distance is |set| - 2 set.centroid + |centroid|^2; |set| is constant, so omit it.
        name = count_cols[cluster_id]
        size = float(cluster_sizes[cluster_id])
        distance = (
            F.col("squares")[name].cast("double") / size**2 - 2 * F.col(name) / size
        )
        reassignment_penalty = F.when(F.col("cluster_id") == cluster_id, 0.0).otherwise(
            _MIN_GAIN
        )
        return F.struct(
            (distance + reassignment_penalty).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )

    nearest = F.array_min(F.array(*map(build_candidate, cluster_sizes)))["cluster"]
    return (
        join_low_cardinality(exploded_items, item_counts, ["item"])
        .groupBy(*key_cols)
        .agg(
            F.collect_list("item").alias("items"),
            *(F.sum(c).alias(c) for c in count_cols.values()),
        )
        .withColumn("squares", item_counts.agg(F.struct(*squared_norms)).scalar())
        .select(*key_cols, "items", nearest.alias("nearest"))
    )
