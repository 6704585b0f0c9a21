"""URL filtering by allow/block rules, falling back to trust scores from the host link graph.

Trust is personalised PageRank seeded from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen,
2004). Distrust is the same algorithm seeded from blocked hosts on the reversed graph, since a host
controls its own outbound links (Krishnan and Raj, 2006). Implemented entirely in Spark SQL.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.llm.columns import null_to_empty
from gateline.llm.scratch import TempTableStore, store
from gateline.operators.joins import join_skewed
from gateline.operators.lookup import join_low_cardinality
from gateline.workspace import materialize

_SCORE_TYPES = ("trust", "distrust")
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_ANCHOR_TAG_PATTERN = r"(?i)<a\s[^<>]*+"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]++)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?[\w ]*\b(?:nofollow|ugc|sponsored)\b"""


class UrlRule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    *,
    max_distrust: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the host's ``trust``
    and ``distrust``, and the ``verdict``. Ties between rules are broken by the longer host, then
    in favour of ``block``. If no rule matches, a page is blocked when its host's distrust is at
    least ``max_distrust`` and exceeds its trust.

    A host's seed scores are the fractions of its pages that rules allow and block, smoothed by
    adding two to the denominator so that a single blocked page does not block the whole site.
    Scores for known hosts can be added through ``seeds`` (``host``, ``trust``, ``distrust``).

    A null or malformed URL has an empty host, which is excluded from the graph and allowed.
    Null or empty HTML has no links, and long HTML is not truncated. Duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    rule_matches = (
        parsed_urls.withColumn("match", _match_longest_rule(rules))
        .select("*", "match.*")
        .drop("match")
    )

    def smoothed_fraction(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / (F.count("*") + 2)

    seed_scores = (
        rule_matches.groupBy("host")
        .agg(smoothed_fraction("allow"), smoothed_fraction("block"))
        .toDF("host", *_SCORE_TYPES)
    )
    if seeds is not None:
        normalized_seeds = seeds.select(
            _ascii_lower(F.col("host")).alias("host"), "trust", "distrust"
        )
        seed_scores = seed_scores.unionByName(
            normalized_seeds.filter(F.col("host") != "")
        )
    scores = propagate_trust_scores(
        extract_host_links(pages), seed_scores, damping, tolerance
    )
    is_distrusted = (F.col("distrust") >= max_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block"), F.lit("allow"))
    return join_low_cardinality(rule_matches, scores, ["host"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def find_seeds_by_keyword(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return distrust seeds for hosts whose name has a token in the lowercase ``keywords``."""
    hosts = pages.select(extract_host("url").alias("host")).distinct()
    has_keyword = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    return hosts.filter(has_keyword).withColumns(
        {"trust": F.lit(0.0), "distrust": F.lit(1.0)}
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct links from a ``source`` host to a different ``target`` host.

    Links marked ``nofollow``, ``ugc`` or ``sponsored`` are excluded.
    """
    anchors = F.regexp_extract_all("html", F.lit(_ANCHOR_TAG_PATTERN), 0)
    target = _ascii_lower(F.regexp_extract("anchor", _HREF_HOST_PATTERN, 1))
    return (
        pages.select(
            extract_host("url").alias("source"), F.explode(anchors).alias("anchor")
        )
        .filter(
            F.col("anchor").contains("//") & ~F.col("anchor").rlike(_NOFOLLOW_PATTERN)
        )
        .select("source", target.alias("target"))
        .filter(
            (F.least("source", "target") != "") & (F.col("source") != F.col("target"))
        )
        .distinct()
    )


def propagate_trust_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` that is a seed or reachable from one.

    A score is the host's seed value plus ``damping`` times its neighbours' contributions, with
    each neighbour splitting its score evenly. This is personalised PageRank, scaled so that seeds
    keep their own value and thresholds are independent of graph size. Each iteration propagates
    every host's residual (``pending``) until the total for each score type is below ``tolerance``.
    The total error per score type is then less than ``tolerance * damping / (1 - damping)``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("The damping must be in [0, 1) and the tolerance positive.")
    zero = F.lit(0.0)
    state = seeds.select(
        "host",
        *(
            F.coalesce(score_type, zero).alias(score_type)
            for score_type in _SCORE_TYPES
        ),
    )
    state = state.unpivot("host", list(_SCORE_TYPES), "kind", "pending").withColumn(
        "settled", zero
    )
    with TempTableStore(links.sparkSession, "trust") as temp_tables:
        edges = temp_tables.store(_build_propagation_edges(temp_tables.store(links)))
        while True:
            state = materialize(
                state.groupBy("kind", "host").agg(
                    F.sum("pending").alias("pending"), F.sum("settled").alias("settled")
                )
            )
            active_hosts = state.filter(F.col("pending") != 0)
            residual_totals = (
                active_hosts.groupBy("kind").agg(F.sum(F.abs("pending"))).collect()
            )
            if all(total < tolerance for _, total in residual_totals):
                break
            contributions = join_skewed(edges, active_hosts, ["kind", "host"]).select(
                "kind", "next", damping * F.col("pending") / F.col("degree"), zero
            )
            settled_scores = state.select(
                "kind", "host", zero, F.col("settled") + F.col("pending")
            )
            state = settled_scores.union(contributions).toDF(
                "kind", "host", "pending", "settled"
            )
        # Round away floating-point differences caused by nondeterministic summation order.
        score = F.round(F.sum(F.col("pending") + F.col("settled")), 9)
        scores = state.groupBy("host").pivot("kind", list(_SCORE_TYPES)).agg(score)
        return store(scores.fillna(0.0), "host-scores")


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build the directed edges for each score ``kind``, with the source ``host``'s out-degree."""
    forward_edges = links.select(F.lit("trust"), "source", "target")
    reverse_edges = links.select(F.lit("distrust"), "target", "source")
    edges = forward_edges.union(reverse_edges).toDF("kind", "host", "next")
    out_degrees = edges.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    return join_skewed(edges, out_degrees, ["kind", "host"])


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block.")
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    )
    matches = (
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
