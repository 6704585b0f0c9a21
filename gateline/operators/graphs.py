"""Graph algorithms implemented as iterative joins, supporting long paths and high-degree nodes.

The number of iterations is logarithmic in the length of the longest chain. Each iteration is
checkpointed, so query plans stay short and losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.operators.joins import join_skewed
from gateline.operators.lookup import may_broadcast
from gateline.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges (``a``, ``b``). Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component
    is a star centered on its smallest node. Neither step increases the edge count, and a node's
    neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        F.col("root").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.withColumnRenamed("root", "neighbour").unionByName(reversed_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return join_skewed(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_skewed(edges, min_neighbours, ["node"])
        .select(child_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("hangs"),
        )
        .filter(F.col("hangs") & (F.col("degree") > 1))
        .isEmpty()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Once all paths of up to ``depth`` hops are known, any longer path starts with one of exactly
    ``depth`` hops. This frontier is extended by known paths of up to half that length: single edges
    at first, which is cheapest around high-degree nodes, then growing strides along deep chains.
    Once the frontier is small enough it is broadcast, and finished sources are not shuffled again.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    known_paths = new_paths = materialize(
        edges.filter(is_not_self_loop)
        .select("source", "target")
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    depth = 1
    while not (frontier := new_paths.filter(F.col("hops") == depth)).isEmpty():
        stride = (depth + 1) // 2
        prefixes = frontier.select("source", F.col("target").alias("via"))
        existing_paths = known_paths
        if may_broadcast(prefixes):
            prefixes = F.broadcast(prefixes)
            existing_paths = known_paths.join(prefixes, "source", "left_semi")
        suffixes = known_paths.filter(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = join_skewed(prefixes, suffixes, ["via"]).select(
            "source", "target", (F.col("hops") + depth).alias("hops")
        )
        new_paths = materialize(
            existing_paths.unionByName(extended_paths.filter(is_not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
            .filter(F.col("hops") > depth)
        )
        known_paths = known_paths.unionByName(new_paths)
        depth += stride
    return known_paths
