"""Exact and fuzzy matching of configured rule names against the names in the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import evaluate_once
from gateline.functions.text import normalized
from gateline.operators.joins import union_all
from gateline.operators.lookup import join_low_cardinality
from gateline.rules import Rules
from gateline.sources.schemas import CHECK, COMPONENT, SERIAL, STATION
from gateline.sources.tables import UnitFeeds


def rule_coverage(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Count the feed rows and units that exactly match each configured station, check and pin."""
    matches = union_all(
        feed.join(lookup, name_col, "left_semi").select(
            F.lit(kind).alias("rule_kind"), F.col(name_col).alias("rule_name"), SERIAL
        )
        for kind, name_col, lookup, feed in _rule_sources(feeds, rules)
    )
    unit_counts = matches.groupBy("rule_kind", "rule_name", SERIAL).count()
    zero_counts = _configured_rule_names(feeds, rules).withColumn("count", F.lit(0))
    return (
        union_all([unit_counts, zero_counts])
        .groupBy("rule_kind", "rule_name")
        .agg(
            (F.sum("count") > 0).alias("in_use"),
            F.sum("count").alias("row_count"),
            F.count_if(rules.is_tractor()).alias("tractor_count"),
            F.count_if(~rules.is_tractor()).alias("cab_count"),
        )
    )


def near_miss_names(feeds: UnitFeeds, rules: Rules, max_distance: int = 2) -> DataFrame:
    """Find unmatched feed names within ``max_distance`` edits of a configured name.

    Case and spacing are ignored. Length is used as a blocking key, because names whose lengths
    differ by more than ``max_distance`` cannot match.
    """
    unmatched = union_all(
        feed.groupBy(name_col)
        .agg(F.count("*").alias("row_count"))
        .join(lookup, name_col, "left_anti")
        .select(
            F.lit(kind).alias("rule_kind"),
            F.col(name_col).alias("feed_text"),
            "row_count",
        )
        for kind, name_col, lookup, feed in _rule_sources(feeds, rules)
    )
    unmatched = unmatched.withColumn("typed", evaluate_once(normalized("feed_text")))
    name_length = F.length("meant")
    candidates = (
        _configured_rule_names(feeds, rules)
        .withColumn("meant", normalized("rule_name"))
        .withColumn(
            "size",
            F.explode(
                F.sequence(name_length - max_distance, name_length + max_distance)
            ),
        )
    )
    unmatched = unmatched.withColumn("size", F.length("typed"))
    return (
        join_low_cardinality(unmatched, candidates, ["rule_kind", "size"])
        .withColumn("edit_distance", F.levenshtein("typed", "meant"))
        .filter(F.col("edit_distance") <= max_distance)
        .groupBy("rule_kind", "feed_text", "row_count")
        .agg(F.min(F.struct("edit_distance", "rule_name")).alias("best"))
        .select(
            "rule_kind",
            "feed_text",
            "best.rule_name",
            "best.edit_distance",
            "row_count",
        )
    )


def _rule_sources(
    feeds: UnitFeeds, rules: Rules
) -> list[tuple[str, str, DataFrame, DataFrame]]:
    """Return a ``(kind, name column, lookup table, feed)`` tuple for each kind of rule."""
    return [
        ("station", STATION, rules.stations, feeds.status),
        ("check", CHECK, rules.checks, feeds.checklist),
        ("pin", COMPONENT, rules.pins, feeds.components),
    ]


def _configured_rule_names(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    return union_all(
        lookup.select(
            F.lit(kind).alias("rule_kind"), F.col(name_col).alias("rule_name")
        )
        for kind, name_col, lookup, _ in _rule_sources(feeds, rules)
    )
