"""Skew-tolerant joins between raw feed rows and a lookup table aggregated from them.

A small lookup table is broadcast. Otherwise the feed is split: rows with hot keys are joined to a
broadcast of just the matching lookup entries, so they are never shuffled, and the rest use a
shuffle join. If even those entries are too large to broadcast, the hot keys are salted instead.
Hot keys are detected by row count, because adaptive query execution measures skew in compressed
bytes and misses keys whose rows are mostly duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import is_true
from gateline.operators.joins import join_salted, join_skewed
from gateline.sources.schemas import SERIAL
from gateline.workspace import materialize

# Broadcast limit for tables whose size is measured rather than estimated from compressed files.
MAX_MEASURED_BYTES = 64 << 20

# Hot keys affect only query plans, never results, so they are cached for the feed's lifetime.
_HOT_KEYS: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True, eq=False)
class LookupTable:
    """A lookup ``table`` and the strategy for joining it to a feed's rows.

    Attributes:
        is_small: Whether the entire table can be broadcast.
        is_hot: Predicate matching the hot keys; None if there are none or the table is small.
        hot_is_small: Whether the entries for the hot keys can be broadcast.
        is_hashed: Whether to use a shuffle hash join instead of a sort-merge join.
    """

    table: DataFrame
    is_small: bool
    is_hot: Column | None = None
    hot_is_small: bool = False
    is_hashed: bool = False

    @classmethod
    def for_feed(cls, feed: DataFrame, table: DataFrame, key: str = SERIAL) -> Self:
        """Build a lookup for ``feed``. No Spark job runs if ``table`` is estimated to be small."""
        if _is_estimated_broadcastable(table):
            return cls(table, is_small=True)
        return cls.of_stored(feed, materialize(table), key)

    @classmethod
    def of_stored(cls, feed: DataFrame, table: DataFrame, key: str = SERIAL) -> Self:
        """Build a lookup by measuring the size of ``table``, which must be cheap to re-read."""
        if _get_broadcast_threshold(table) > 0 and _is_broadcastable(table):
            return cls(table, is_small=True)
        hot_keys = find_hot_keys(feed, key)
        if not hot_keys:
            return cls(table, is_small=False)
        is_hot = F.col(key).isin(hot_keys)
        return cls(
            table,
            is_small=False,
            is_hot=is_hot,
            hot_is_small=_is_broadcastable(table.filter(is_hot)),
        )

    def hashed(self) -> Self:
        """Return a copy that uses a shuffle hash join, to avoid sorting wide rows such as text."""
        return replace(self, is_hashed=True)

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Inner or left join ``rows`` to the table. ``on`` must include the lookup key."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        table = self.table.hint("shuffle_hash") if self.is_hashed else self.table
        if self.is_hot is None:
            return join_skewed(rows, table, on, how)
        if not self.hot_is_small:
            return join_salted(rows, table, on, self.is_hot, how)
        hot_entries = F.broadcast(self.table.filter(self.is_hot))
        broadcast_joined = rows.filter(self.is_hot).join(hot_entries, list(on), how)
        shuffle_joined = join_skewed(rows.filter(~is_true(self.is_hot)), table, on, how)
        return shuffle_joined.unionByName(broadcast_joined)


def join_low_cardinality(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join on a key with too few distinct values to partition evenly, such as a sheet.

    ``table`` must be cheap to re-read. It is broadcast if it is small. Otherwise, keys with more
    of ``rows`` than the average shuffle partition are salted.
    """
    if may_broadcast(table):
        return rows.join(F.broadcast(table), list(on))
    key = F.xxhash64(*on)
    return join_salted(
        rows, table, on, key.isin(find_hot_keys(rows.select(key.alias("key")), "key"))
    )


def cross_join_small_table(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small table that is cheap to read, such as the templates."""
    constant_key = {"_each": F.lit(0)}
    joined = join_low_cardinality(
        rows.withColumns(constant_key), table.withColumns(constant_key), ["_each"]
    )
    return joined.drop("_each")


def may_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated or measured size is small enough to broadcast."""
    return _is_estimated_broadcastable(table) or _is_broadcastable(table)


def find_hot_keys(feed: DataFrame, key: str, row_threshold: int = 0) -> list:
    """Return the keys with more rows than the average shuffle partition.

    There are always fewer such keys than partitions. Keys with at most ``row_threshold`` rows are
    excluded.
    """
    num_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cache = _HOT_KEYS.setdefault(feed, {})
    if (key, num_partitions) not in cache:
        counts = feed.filter(F.col(key).isNotNull()).groupBy(key).count()
        hot_key_counts = counts.filter(
            F.col("count") > counts.agg(F.sum("count") / num_partitions).scalar()
        )
        cache[key, num_partitions] = hot_key_counts.collect()
    return [
        value
        for value, num_rows in cache[key, num_partitions]
        if num_rows > row_threshold
    ]


def _is_broadcastable(table: DataFrame) -> bool:
    """Check whether the table can be broadcast, based on the size of its rows cast to strings."""
    (size_bytes,) = table.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    return (size_bytes or 0) <= MAX_MEASURED_BYTES


def _is_estimated_broadcastable(table: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the auto-broadcast threshold."""
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(table: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where it is switched off."""
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()
