"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. *Prefix filtering.* Each text emits the prefix blocks of its sketch. A text that shares too few
   of them with the corpus cannot match. Only the remaining sets are stored, after deduplication.
2. *Pigeonhole join.* Each set is indexed under just enough of its rarest blocks to guarantee that
   every matching pair shares a bucket.
3. *Verification.* Pairs that pass the size and Hamming bounds are compared shingle by shingle.

Finding connected components does not require every matching pair. Each set is first compared with
one pivot, which connects most of a near-duplicate cluster in a linear number of comparisons.

The remaining sets would be compared with the whole cluster in each of their buckets. To avoid that,
they are grouped with it into a *family*, whose sets are indexed by their *edits*: the shingles in
which they differ from the family's majority-vote centroid. Two sets differ by exactly the edits
that they do not share. The set nearest to the centroid is compared first in each bucket. Only pairs
that are still in different components and pass all bounds are then enumerated: by edit within a
family, and by block between families.

Shingles and sets are identified by 64-bit hashes, so results are exact barring hash collisions.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.llm import arrays
from gateline.llm.columns import join_decisions, fingerprint, unused_column_name
from gateline.llm.scratch import TempTableStore, store
from gateline.llm.sketches import DIGEST_WORDS, SizeBands, digest, compute_shingle_sets
from gateline.operators.graphs import connected_components
from gateline.operators.joins import join_skewed

# A bucket's remaining pairs are partitioned into tiles of about this many sets per side.
_TILE = 4096
# Pivot rounds repeat while the average number of remaining pairs per posting exceeds this.
_FEW_PAIRS = 16
# Bytes of text whose block keys are batched together for prefix filtering.
_PACK_BYTES = 8 << 20
# Approximate number of candidate shingles per file in tables written after prefix filtering.
_FILE_SHINGLES = 1 << 20
# Approximate number of edges each task contracts before components are merged across tasks.
_TASK_LINKS = 1 << 18


class SimilarityGraph(NamedTuple):
    """All matching pairs in a corpus, excluding pairs with identical shingle sets.

    Attributes:
        members: Each row's id, ``n_shingles`` and ``set_id``. Rows with equal shingle sets have
            the same ``set_id``; it may be null for a row with no duplicate or match.
        pairs: One row per matching pair of distinct sets, with ``set_a`` < ``set_b`` and their
            ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    ``width``-word n-grams, or the whole text if it is shorter. Two rows match if their sets'
    Jaccard similarity is at least ``threshold``. A null or blank text matches nothing. Duplicate
    rows match like any identical texts and are all returned. A row with a null id can match, but
    never supplies the component id. Texts are not truncated. Other columns are ignored, and empty
    input gives empty output.
    """
    components = _assign_component_ids(docs, threshold, width, text, doc_id)
    return components.select(F.col("id").alias(doc_id), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``jaccard_components``.

    Rows without words are never treated as duplicates. All columns are preserved.
    """
    components = _assign_component_ids(docs, threshold, width, text, doc_id).filter(
        F.col("keeper").isNotNull()
    )
    decisions = (
        components.groupBy("row", (F.col("row") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    decisions = store(decisions.select("row", "stays"), "near-duplicates")
    keep_col = unused_column_name(docs, "stays")
    flagged = join_decisions(docs, fingerprint(doc_id, text), decisions, keep_col)
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if not decisions.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(F.col(keep_col)).dropDuplicates([doc_id, text])
        )
    return deduplicated.drop(keep_col)


def build_similarity_graph(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> SimilarityGraph:
    """Find all matching pairs of distinct sets, using the rules of ``jaccard_components``.

    Unlike the components, the pairs grow quadratically with the size of a near-duplicate cluster.
    """
    with TempTableStore(docs.sparkSession, "jaccard") as temp_store:
        join = _SimilarityJoin(docs, threshold, width, text, doc_id, temp_store)
        postings = join.bounded(join.postings.withColumn("root", F.col("node")))
        pairs = join.verified(join.remaining_pairs(postings)).toDF(
            "set_a", "set_b", "jaccard"
        )
        members = join.rows.select("id", "n_shingles", "node").toDF(
            doc_id, "n_shingles", "set_id"
        )
        return SimilarityGraph(
            store(members, "jaccard-members"), store(pairs, "jaccard-pairs")
        )


def _assign_component_ids(
    docs: DataFrame, threshold: float, width: int, text: str, doc_id: str
) -> DataFrame:
    """Label each ``row`` with its ``component_id`` and that id's row fingerprint, ``keeper``.

    ``keeper`` is null for rows that the prefix filter ruled out.
    """
    with TempTableStore(docs.sparkSession, "jaccard") as temp_store:
        join = _SimilarityJoin(docs, threshold, width, text, doc_id, temp_store)
        rows = join.rows.drop("shingles")
        members = temp_store.store(
            _with_component_root(rows.filter(F.col("node").isNotNull()), join.roots())
        )
        min_member = F.min(F.struct(F.col("id").isNull(), "id", "row"))
        representatives = members.groupBy("root").agg(
            min_member["id"].alias("component_id"), min_member["row"].alias("keeper")
        )
        singletons = rows.filter(F.col("node").isNull()).withColumn(
            "component_id", F.col("id")
        )
        clustered = join_skewed(members, representatives, ["root"])
        components = clustered.unionByName(singletons, allowMissingColumns=True)
        return store(components.drop("node", "root"), "jaccard-components")


class _SimilarityJoin:
    """Intermediate tables of a self-join. A ``node`` is a distinct set, ``root`` its component."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        text: str,
        doc_id: str,
        temp_store: TempTableStore,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and the width at least 1."
            )
        self.scratch = temp_store
        self.bands = SizeBands(Fraction(threshold).limit_denominator(10**6))
        self.part, self.whole = self.bands.threshold.as_integer_ratio()
        texts = docs.select(fingerprint(doc_id, text), doc_id, text).toDF(
            "row", "id", "text"
        )
        unique_counts = temp_store.store(self._lone_blocks(texts, width))
        self.rows = temp_store.store(self._screened(texts, unique_counts, width))
        candidates = self.rows.filter(F.col("node").isNotNull())
        (n_shingles,) = candidates.agg(F.sum("n_shingles")).first()
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.n_files = max(2 * parallelism, (n_shingles or 0) // _FILE_SHINGLES)
        self.sets = self._store(
            candidates.select("node", "shingles").dropDuplicates(["node"])
        )
        self.postings = self._store(self._postings())

    def _store(self, rows: DataFrame) -> DataFrame:
        """Materialize a table with a file count based on the candidates, not the corpus size."""
        return self.scratch.store(rows.coalesce(self.n_files))

    def _lone_blocks(self, texts: DataFrame, width: int) -> DataFrame:
        """Count the prefix blocks unique to each row, separately for its even and odd band."""
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        emit_keys = partial(
            _emit_prefix_keys, bands=self.bands, width=width, n_ranges=n_partitions
        )
        is_odd = F.col("key").bitwiseAND(1) == 1
        return (
            texts.select(F.col("row.high").alias("owner"), "text")
            .mapInArrow(emit_keys, "range int, keys array<long>, owners array<long>")
            .repartitionById(n_partitions, "range")
            .select(
                "range", F.inline(F.arrays_zip("keys", "owners")).alias("key", "owner")
            )
            .groupBy("range", "key")
            .agg(F.min("owner").alias("owner"), F.count("*").alias("n"))
            .filter(F.col("n") == 1)
            .groupBy("owner")
            .agg(F.array(F.count_if(~is_odd), F.count_if(is_odd)).alias("lone"))
        )

    def _screened(
        self, texts: DataFrame, unique_counts: DataFrame, width: int
    ) -> DataFrame:
        """Return each row with its set size, plus the set itself if it passes the prefix filter."""
        schema = (
            f"{texts.select('row', 'id').schema.toDDL()},"
            "n_shingles long, node long, shingles array<long>"
        )
        prefilter = partial(_prefilter_candidates, bands=self.bands, width=width)
        return join_decisions(
            texts, F.col("row.high"), unique_counts, "lone"
        ).mapInArrow(prefilter, schema)

    def _postings(self) -> DataFrame:
        """Build the inverted index: post each set under the shared keys among its rarest blocks.

        ``oddness`` is the fraction of a set's blocks that are unique to it. It is lowest at the
        centre of a cluster.
        """
        blocks = self._store(
            self.sets.mapInArrow(
                partial(_emit_all_block_keys, bands=self.bands),
                "node long, band long, spare long, keys array<long>",
            )
        ).select(
            "node", "band", "spare", F.size("keys").alias("n_keys"), F.explode("keys")
        )
        blocks = blocks.withColumnRenamed("col", "key")
        shared_keys = blocks.groupBy("key").count().filter(F.col("count") > 1)
        sketch_window = Window.partitionBy("node", "band")
        frequency_rank = F.row_number().over(
            sketch_window.orderBy(F.desc("count"), "key")
        )
        unique_ratio = 1 - F.count("*").over(sketch_window) / F.col("n_keys")
        return (
            join_skewed(blocks, shared_keys, ["key"])
            .withColumns({"commonness": frequency_rank, "oddness": unique_ratio})
            .filter(F.col("commonness") > F.col("spare"))
            .select("key", "node", "oddness")
        )

    def roots(self) -> DataFrame:
        """Compute the component ``root`` of every ``node`` that has a match."""
        postings = self.postings.withColumn("root", F.col("node"))
        roots = None
        priority = F.col("oddness")
        prev_n_pairs = float("inf")
        for iteration in count():
            roots = self._merged(
                roots, self.verified(_generate_pivot_pairs(postings, priority))
            )
            postings = _filter_multi_component_buckets(
                _with_component_root(postings.select("key", "node"), roots)
            )
            postings = self._store(_with_family(self._store(postings)))
            n_postings, n_pairs = _count_postings_and_pairs(postings)
            if not n_postings:
                return roots
            if n_pairs <= _FEW_PAIRS * n_postings or n_pairs > 0.75 * prev_n_pairs:
                break
            priority = F.xxhash64("root", F.lit(iteration))
            prev_n_pairs = n_pairs
        edit_postings = self._store(self._edit_postings(postings))
        roots = self._merged(
            roots, self.verified(_generate_max_slack_pairs(edit_postings))
        )
        remaining = _with_component_root(edit_postings.drop("root"), roots)
        if n_pairs:
            cross_family = _filter_unresolved_keys(
                postings.select("key", "node", F.col("family").alias("root"))
            )
            remaining = remaining.unionByName(self.bounded(self._store(cross_family)))
        return self._merged(roots, self.verified(self.remaining_pairs(remaining)))

    def _merged(self, roots: DataFrame | None, matches: DataFrame) -> DataFrame:
        edges = self._store(matches.select("a", "b"))
        if roots is not None:
            if edges.isEmpty():
                return roots
            edges = edges.union(roots.select("node", "root"))
        star_edges = edges.repartition(edges.count() // _TASK_LINKS + 1).mapInArrow(
            _compute_local_components, edges.schema
        )
        return self._store(connected_components(star_edges))

    def _edit_postings(self, postings: DataFrame) -> DataFrame:
        """Index each family's sets by their edits, with the same columns as ``bounded``.

        ``slack`` is what remains of a set's share of the allowed difference if it shares no edit.
        A pair only needs to be found under its rarest shared edit, so ``reach`` is the slack if
        this edit and all more frequent ones cancel out. Pairs that share no edit are found in a
        bucket keyed by the family itself.
        """
        members = postings.select("node", "root", "family").distinct()
        sets = self._store(self.sets.join(members, "node"))
        edits = F.concat(
            F.array_except("shingles", "centre"), F.array_except("centre", "shingles")
        )
        sets = join_skewed(sets, _compute_centroids(sets), ["family"])
        sets = self._store(
            sets.select(*_set_summary_columns(), "root", "family", edits.alias("edits"))
        )
        edit_keys = sets.withColumn(
            "edit", F.explode(F.array_append("edits", F.col("family")))
        )
        edit_keys = edit_keys.select(
            F.xxhash64("family", "edit").alias("key"), "node", "root"
        )
        shared_keys = (
            edit_keys.groupBy("key")
            .agg(F.count("*").alias("n"), _has_multiple_components())
            .filter("mixed")
        )
        # No edit occurs in more than half of the sets, so the family's own bucket ranks first.
        frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "key")
        n_sharable = F.row_number().over(frequency_window).cast("long") - 1
        n_edits = F.size("edits").cast("long")
        edit_cost = self.whole + self.part
        allowed_diff = F.col("size") * (self.whole - self.part)
        return (
            join_skewed(edit_keys, shared_keys.drop("mixed"), ["key"])
            .select("key", "node", "root", n_sharable.alias("sharable"))
            .join(
                sets.select("node", "size", "digest", n_edits.alias("n_edits")), "node"
            )
            .filter((F.col("n_edits") - F.col("sharable")) * self.part <= allowed_diff)
            .withColumn("slack", allowed_diff - F.col("n_edits") * edit_cost)
            .withColumn("reach", F.col("slack") + 2 * edit_cost * F.col("sharable"))
            .drop("n_edits", "sharable")
        )

    def bounded(self, postings: DataFrame) -> DataFrame:
        """Join block postings to their sets' bounds. A shared block adds nothing to the slack."""
        postings = postings.select("key", "node", "root")
        return postings.join(self._bounds(postings), "node").withColumn(
            "reach", F.col("slack")
        )

    def remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs that share a bucket and pass all bounds."""
        postings = self._store(postings)
        max_bounds = postings.groupBy("key").agg(
            F.struct(*_max_bound_aggregates()).alias("best")
        )
        candidates = join_skewed(postings, max_bounds, ["key"]).filter(
            _is_candidate_match(F.col("best"))
        )
        candidates = self._store(candidates.drop("best"))
        left, right = _tiles(self._store(_with_other_component_stats(candidates)))
        a, b = F.col("a"), F.col("b")
        hamming = sum(
            F.bit_count(a["digest"][i].bitwiseXOR(b["digest"][i]))
            for i in range(DIGEST_WORDS)
        )
        min_diff = F.greatest(hamming, F.abs(a["size"] - b["size"]))
        allowed_diff = (a["size"] + b["size"]) * (self.whole - self.part)
        return (
            left.join(right, ["key", "row_tile", "column_tile"])
            .filter(b["in_largest"] | (a["root"] < b["root"]))
            .filter(_passes_overlap_bound(a, b))
            .filter(min_diff * (self.whole + self.part) <= allowed_diff)
            .select(F.least(a["node"], b["node"]), F.greatest(a["node"], b["node"]))
            .toDF("a", "b")
            .distinct()
        )

    def _bounds(self, postings: DataFrame) -> DataFrame:
        """Compute the ``size``, ``digest`` and ``slack`` of each set in ``postings``.

        Shingles found in no other component count against every remaining pair. The slack is the
        set's share of the allowed difference minus those, and a match requires the two slacks to
        sum to at least 0. This prunes texts that only quote the same passage without comparing them.
        """
        sets = self.sets.join(postings.select("node", "root").distinct(), "node")
        sets = self._store(sets)
        shingles = sets.select("node", "root", F.explode("shingles").alias("key"))
        shared_counts = (
            _filter_unresolved_keys(shingles)
            .groupBy("node")
            .agg(F.count("*").alias("common"))
        )
        n_unshared = F.col("size") - F.col("common")
        slack = F.col("size") * (self.whole - self.part) - n_unshared * (
            self.whole + self.part
        )
        return (
            sets.select(*_set_summary_columns())
            .join(shared_counts, "node")
            .select("node", "size", "digest", slack.alias("slack"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs (``a``, ``b``) that meet the threshold, with their exact ``jaccard``."""
        for side in "ab":
            pairs = join_skewed(pairs, self.sets.toDF(side, f"of_{side}"), [side])
        total_size = (F.size("of_a") + F.size("of_b")).cast("long")
        overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
        matches = pairs.filter(
            overlap * (self.whole + self.part) >= total_size * self.part
        )
        return matches.select(
            "a", "b", (overlap / (total_size - overlap)).alias("jaccard")
        )


def _generate_pivot_pairs(postings: DataFrame, priority: Column) -> DataFrame:
    """Pair each set with the top-ranked pivot from another component among its buckets."""
    pivots = postings.groupBy("key").agg(
        F.min(F.struct(priority, "node", "root")).alias("pivot")
    )
    return (
        join_skewed(postings, pivots, ["key"])
        .filter(F.col("root") != F.col("pivot.root"))
        .groupBy(F.col("node").alias("a"))
        .agg(F.min("pivot")["node"].alias("b"))
    )


def _generate_max_slack_pairs(edit_postings: DataFrame) -> DataFrame:
    """Generate at most one pair per posting, with the set that has the most slack in its bucket."""
    pivots = edit_postings.groupBy("key").agg(
        F.max(F.struct("slack", "reach", "node", "root")).alias("to")
    )
    return (
        join_skewed(edit_postings, pivots, ["key"])
        .filter((F.col("root") != F.col("to.root")) & _is_candidate_match(F.col("to")))
        .select(F.col("node").alias("a"), F.col("to.node").alias("b"))
        .distinct()
    )


def _set_summary_columns() -> list[Column]:
    """Return the summary columns used in place of the full set until verification."""
    size = F.size("shingles").cast("long")
    return [
        F.col("node"),
        size.alias("size"),
        _digest_shingles(F.col("shingles")).alias("digest"),
    ]


def _passes_overlap_bound(a: Column, b: Column) -> Column:
    """Check that each of two postings can overlap enough with the other to match."""
    return (a["slack"] + b["reach"] >= 0) & (a["reach"] + b["slack"] >= 0)


def _is_candidate_match(other: Column) -> Column:
    return _passes_overlap_bound(F.struct("slack", "reach"), other)


def _max_bound_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("slack", "reach")]


def _has_multiple_components() -> Column:
    return (F.min("root") < F.max("root")).alias("mixed")


def _with_component_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return join_skewed(rows, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _filter_unresolved_keys(rows: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component."""
    keys = rows.groupBy("key").agg(_has_multiple_components()).filter("mixed")
    return join_skewed(rows, keys.select("key"), ["key"], "left_semi")


def _filter_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings in multi-component buckets, adding each bucket's ``largest`` component."""
    buckets = (
        postings.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            _has_multiple_components(),
        )
    )
    return join_skewed(postings, buckets.filter("mixed").drop("mixed"), ["key"])


def _with_family(postings: DataFrame) -> DataFrame:
    """Set each component's ``family`` to the largest component in its buckets, possibly itself.

    The grouping affects only how many pairs are compared, not which matches are found.
    """
    families = postings.groupBy("root").agg(F.max("largest")["root"].alias("family"))
    return join_skewed(postings.drop("largest"), families, ["root"])


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Collect, per family, the shingles that occur in a majority of its sets.

    A centroid is always smaller than twice the family's mean set size.
    """
    family_sizes = sets.groupBy("family").agg(F.count("*").alias("members"))
    shingles = sets.select("family", F.explode("shingles").alias("shingle"))
    majority_shingle = F.when(2 * F.col("count") > F.col("members"), F.col("shingle"))
    return (
        join_skewed(
            shingles.groupBy("family", "shingle").count(), family_sizes, ["family"]
        )
        .groupBy("family")
        .agg(F.collect_list(majority_shingle).alias("centre"))
    )


def _count_postings_and_pairs(postings: DataFrame) -> tuple[float | None, float | None]:
    """Count the postings and the cross-family pairs that they generate."""
    n = F.col("count").cast("double")
    buckets = (
        postings.groupBy("key", "family")
        .count()
        .groupBy("key")
        .agg(
            F.sum(n).alias("postings"),
            ((F.sum(n) ** 2 - F.sum(n * n)) / 2).alias("pairs"),
        )
    )
    return buckets.agg(F.sum("postings"), F.sum("pairs")).first()


def _with_other_component_stats(postings: DataFrame) -> DataFrame:
    """Add each bucket's ``largest`` component and, as ``rivals``, stats on its other postings.

    The stats are the number of those postings and their maximum bounds.
    """
    components = postings.groupBy("key", "root").agg(
        F.count("*").alias("n"), *_max_bound_aggregates()
    )
    largest = components.groupBy("key").agg(
        F.max(F.struct("n", "root")).alias("largest")
    )
    buckets = (
        join_skewed(components, largest, ["key"])
        .filter(F.col("root") != F.col("largest.root"))
        .groupBy("key", "largest")
        .agg(F.struct(F.sum("n").alias("n"), *_max_bound_aggregates()).alias("rivals"))
    )
    return join_skewed(postings, buckets, ["key"])


def _tiles(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the left and right sides of each bucket's self-join, partitioned into tiles.

    A bucket's largest component appears only on the right side.
    """
    postings = postings.withColumns(
        {
            "in_largest": F.col("root") == F.col("largest.root"),
            "row_tiles": F.ceil(F.col("rivals.n") / _TILE),
            "column_tiles": F.ceil((F.col("rivals.n") + F.col("largest.n")) / _TILE),
        }
    )
    member = F.struct("node", "root", "size", "slack", "reach", "digest", "in_largest")

    def build_join_side(
        rows: DataFrame, alias: str, tile_col: str, other: str
    ) -> DataFrame:
        return rows.select(
            "key",
            F.pmod("node", f"{tile_col}s").alias(tile_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
            member.alias(alias),
        )

    return (
        build_join_side(
            postings.filter(~F.col("in_largest")), "a", "row_tile", "column_tile"
        ),
        build_join_side(
            postings.filter(_is_candidate_match(F.col("rivals"))),
            "b",
            "column_tile",
            "row_tile",
        ),
    )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable in this partition, to save merge passes."""
    edge_batches = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(0), edges.min(0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    yield pa.record_batch({"a": nodes, "b": nodes[parents]})


def _emit_prefix_keys(
    batches: Iterable[pa.RecordBatch], bands: SizeBands, width: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Emit prefix keys and their owners as one pair of arrays per hash partition (``range``).

    Arrays shuffle far faster than individual rows. Each chunk emits a key at most twice, which is
    enough to mark it as shared and limits the skew from hot keys.
    """
    chunks = (
        b[rows]
        for b in batches
        for rows in arrays.iter_batch_slices(b["text"], _PACK_BYTES)
    )
    for chunk in chunks:
        prefixes = [
            (owner, bands.leading_keys(sketch, len(shingles)))
            for batch, sets in _iter_shingled_batches([chunk], width)
            for owner, shingles in zip(batch["owner"].to_pylist(), sets, strict=True)
            for sketch in bands.sketches(shingles)
        ]
        if not prefixes:
            continue
        owners, keys = zip(*prefixes, strict=True)
        owners, keys = np.repeat(
            owners, [len(prefix) for prefix in keys]
        ), np.concatenate(keys)
        sort_order = np.argsort(keys)
        sorted_keys = keys[sort_order]
        indices = np.delete(
            sort_order, np.flatnonzero(sorted_keys[2:] == sorted_keys[:-2])
        )
        # Keep each owner's keys contiguous within a partition so that the owners compress well.
        packed = np.sort(
            (arrays.mixed(keys[indices]) % n_ranges).view(np.int64) << 32 | indices
        )
        indices = packed & 0xFFFFFFFF
        partition_ids = packed >> 32
        offsets = np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "range": partition_ids[offsets[:-1]].astype(np.int32),
                "keys": pa.ListArray.from_arrays(offsets, keys[indices].view(np.int64)),
                "owners": pa.ListArray.from_arrays(offsets, owners[indices]),
            }
        )


def _prefilter_candidates(
    batches: Iterable[pa.RecordBatch], bands: SizeBands, width: int
) -> Iterator[pa.RecordBatch]:
    for batch, sets in _iter_shingled_batches(batches, width):
        candidate_sets = []
        for shingles, unique_counts in zip(
            sets, batch["lone"].to_pylist(), strict=True
        ):
            is_candidate = any(
                bands.may_link(
                    sketch,
                    len(shingles),
                    unique_counts[sketch.band % 2] if unique_counts else 0,
                )
                for sketch in bands.sketches(shingles)
            )
            candidate_sets.append(shingles if is_candidate else shingles[:0])
        nodes = np.array(
            [xxhash.xxh3_64_intdigest(shingles) for shingles in candidate_sets],
            np.uint64,
        )
        is_pruned = np.array([not len(shingles) for shingles in candidate_sets])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "node": pa.array(nodes.view(np.int64), mask=is_pruned),
                "shingles": _to_arrow_lists(candidate_sets),
            }
        )


def _emit_all_block_keys(
    batches: Iterable[pa.RecordBatch], bands: SizeBands
) -> Iterator[pa.RecordBatch]:
    """Emit each sketch's keys and how many can be skipped without missing a match (``spare``)."""
    for batch in batches:
        row_indices = []
        band_ids = []
        spare_counts = []
        keys = []
        for row_index, shingles in enumerate(_to_numpy_arrays(batch["shingles"])):
            for sketch in bands.sketches(shingles):
                row_indices.append(row_index)
                band_ids.append(sketch.band)
                spare_counts.append(len(sketch.keys) - sketch.tolerance - 1)
                # With too few blocks, matching sets may differ in all of them. They must still
                # share a shingle, so index the shingles too.
                keys.append(
                    sketch.keys
                    if spare_counts[-1] >= 0
                    else np.append(sketch.keys, shingles)
                )
        nodes = batch["node"].take(row_indices)
        yield pa.record_batch(
            {
                "node": nodes,
                "band": band_ids,
                "spare": spare_counts,
                "keys": _to_arrow_lists(keys),
            }
        )


def _digest_shingles(shingles: Column) -> Column:
    @F.arrow_udf("array<long>")
    def compute_digests(sets: pa.Array) -> pa.Array:
        return _to_arrow_lists(
            [digest(shingles) for shingles in _to_numpy_arrays(sets)]
        )

    return compute_digests(shingles)


def _iter_shingled_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    for batch in batches:
        for rows in arrays.iter_batch_slices(batch["text"]):
            yield batch[rows], compute_shingle_sets(batch["text"][rows], width)


def _to_arrow_lists(values) -> pa.Array:
    offsets = arrays.lengths_to_offsets([len(array) for array in values]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(values).view(np.int64))


def _to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    offsets = list_array.offsets.to_numpy()
    return np.split(
        list_array.flatten().to_numpy().view(np.uint64), offsets[1:-1] - offsets[0]
    )
