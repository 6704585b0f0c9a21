"""Exact substring deduplication using suffix arrays over size-bounded shards.

The corpus is too large to index in one task, so its sliding windows are partitioned such that
identical windows land in the same shard:

1. Each window is keyed by an *anchor* (minimizer), the minimum hash among its half-length
   substrings. A window whose anchor occurs only once in the corpus cannot be a duplicate.
2. The remaining windows are routed to their anchor's shard. Anchors that are adjacent in some
   text share a shard, so a duplicated passage is shuffled as a single segment.
3. Each task indexes its shards one block at a time, and ``bwt`` finds duplicates in the raw bytes.
4. A skewed anchor, with too much text for one shard, is salted across several. One copy of each
   distinct window in those shards is reprocessed with longer anchors, until no anchor is salted.

Hashes are only used for routing. Anchor collisions add work but do not affect the result.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.llm import arrays
from gateline.llm.bwt import find_duplicate_windows
from gateline.llm.columns import (
    join_decisions,
    fingerprint,
    null_to_empty,
    unused_column_name,
    expand_struct,
)
from gateline.llm.scratch import TempTableStore, store
from gateline.operators.joins import join_skewed, union_all

# Scan for anchors in chunks of 2^16 bytes, or larger if a window exceeds half that size.
_SCAN_BITS = 16
# Maximum number of windows per row. Only self-repeating text reaches this limit.
_MAX_RUN_LENGTH = 1 << 12
# An anchor is salted when it alone would fill more than this fraction of a shard.
_ANCHOR_FRACTION = 1 / 8
# Each additional pass divides the number of candidate anchors per window by this factor.
_NARROWING_FACTOR = 16

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Adds ``removed``, the maximal removed ranges as half-open byte spans, and ``kept_bytes``, the
    remaining text. A span may split a multi-byte character, so ``kept_bytes`` is binary. Existing
    columns with these names are replaced and all others pass through.

    All occurrences are removed, including the first. Occurrences may overlap or be in the same
    document, but never cross document boundaries. Null text is treated as empty. A duplicate row
    counts as another occurrence of its text. Ids may be null or non-unique, texts may be any
    length, and the input may be empty.

    Args:
        shard_bytes: Approximate number of bytes indexed at once. A task needs roughly 100 times
            this much memory.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    spark = docs.sparkSession
    doc_key = fingerprint(doc_id, text)
    content = null_to_empty(text).cast("binary")
    segments = docs.select(
        doc_key.alias("doc"),
        F.lit(0).cast("long").alias("start"),
        content.alias("data"),
    )
    segments = segments.filter(F.length("data") >= min_bytes)
    n_candidates, span_dfs = min_bytes // 2 + 1, []
    with TempTableStore(spark, "repeats") as temp_tables:
        for iteration in count():
            segments = segments.withColumn(
                "piece", F.xxhash64("doc", "start", F.lit(iteration))
            )
            group_windows = partial(
                _group_windows_by_anchor, length=min_bytes, choices=n_candidates
            )
            runs = temp_tables.store(
                segments.select("piece", "data").mapInArrow(
                    group_windows,
                    "anchor long, piece long, first long, stop long, places long",
                )
            )
            routes = temp_tables.store(
                _assign_runs_to_shards(runs, min_bytes, shard_bytes)
            )
            result_df = temp_tables.store(
                _find_duplicate_spans(segments, routes, min_bytes, shard_bytes)
            )
            span_dfs.append(result_df.filter(F.col("data").isNull()))
            segments = result_df.filter(F.col("data").isNotNull()).drop("stop")
            if segments.isEmpty():
                break
            n_candidates = max(n_candidates // _NARROWING_FACTOR, 1)
        spans = (
            union_all(span_dfs)
            .groupBy("doc")
            .agg(F.collect_set(F.struct("start", "stop")))
        )
        spans = store(spans.toDF("doc", "spans"), "repeated-spans")
    spans_col = unused_column_name(docs, "spans")
    return expand_struct(
        join_decisions(docs, doc_key, spans, spans_col),
        _remove_byte_spans(content, F.col(spans_col)),
    ).drop(spans_col)


def _assign_runs_to_shards(runs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each segment's runs of candidate duplicate windows, with their target shards."""
    # Pack a run's position into one long: the segment hash, then 24 bits for the offset.
    position = F.shiftleft(F.shiftright("piece", 25), 24) + F.col("first")
    # Even with tiny shards, each part of a salted anchor must be large enough to shrink when
    # deduplicated.
    max_part_bytes = max(shard_bytes * _ANCHOR_FRACTION, 8 * length)
    log2_parts = F.greatest(F.ceil(F.log2(F.col("bytes") / max_part_bytes)), F.lit(0))
    position_window = Window.partitionBy("home", "parts").orderBy("place", "anchor")
    cumulative_bytes = F.sum(F.col("bytes") / F.col("parts")).over(position_window)
    anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum("places").alias("places"),
            F.sum(F.col("stop") - F.col("first") + length).alias("bytes"),
            F.min(position).alias("place"),
        )
        .filter(F.col("places") > 1)
        .withColumns(
            {
                "home": F.shiftright("place", 24),
                "parts": F.pow(2, log2_parts).cast("long"),
            }
        )
        .select(
            "anchor",
            "parts",
            F.xxhash64("home", "parts", F.floor(cumulative_bytes / shard_bytes)).alias(
                "stretch"
            ),
        )
    )
    salt = F.pmod(
        F.xxhash64("piece", F.floor(F.col("first") / _MAX_RUN_LENGTH)), F.col("parts")
    )
    route = F.struct(
        F.xxhash64("stretch", salt).alias("shard"),
        (F.col("parts") > 1).alias("spread"),
        "first",
        "stop",
    )
    routed_df = join_skewed(runs.drop("places"), anchors, ["anchor"])
    return routed_df.groupBy("piece").agg(F.collect_set(route).alias("routes"))


def _find_duplicate_spans(
    segments: DataFrame, routes: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return spans duplicated within a shard, plus segments (non-null ``data``) to reprocess."""
    # Two copies of a duplicate row are enough to detect it; keeping more would skew its shards.
    copy_number = F.row_number().over(
        Window.partitionBy("piece", F.length("data")).orderBy("start")
    )
    return (
        segments.join(routes.hint("shuffle_hash"), "piece")
        .withColumn("copy", copy_number)
        .filter(F.col("copy") <= 2)
        .mapInArrow(
            partial(_extract_shard_segments, length=length),
            "shard long, spread boolean, doc struct<high long, low long>, start long, data binary",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "doc", "start")
        .mapInArrow(
            partial(_search_shards, length=length, block_bytes=shard_bytes // 2),
            "doc struct<high long, low long>, start long, stop long, data binary",
        )
    )


def _group_windows_by_anchor(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor, with its count as ``places``."""
    scanner = _AnchorScanner(length, choices)
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(
            batch["data"], min(choices << 16, 4 << 20)
        ):
            data, offsets = arrays.flatten_to_bytes(batch["data"][row_slice])
            anchors, positions, starts, stops = scanner.runs(data)
            row_idx = np.searchsorted(offsets, positions, "right") - 1
            starts = np.maximum(starts, offsets[row_idx]) - offsets[row_idx]
            stops = (
                np.minimum(stops, offsets[row_idx + 1] - length + 1) - offsets[row_idx]
            )
            anchors, row_idx, starts, stops = (
                a[starts < stops] for a in (anchors, row_idx, starts, stops)
            )
            is_boundary = (np.diff(anchors) != 0) | (np.diff(row_idx) != 0)
            is_boundary |= np.diff(starts // _MAX_RUN_LENGTH) != 0
            group_starts = np.flatnonzero(np.append(True, is_boundary))
            group_ends = np.append(group_starts[1:], len(anchors))
            yield pa.record_batch(
                {
                    "anchor": anchors[group_starts].view(np.int64),
                    "piece": batch["piece"][row_slice].take(row_idx[group_starts]),
                    "first": starts[group_starts],
                    "stop": stops[group_ends - 1],
                    "places": group_ends - group_starts,
                }
            )


class _AnchorScanner:
    """Winnowing (Schleimer, Wilkerson and Aiken, 2003) over a polynomial rolling hash."""

    def __init__(self, length: int, choices: int):
        self.length, self.choices = length, choices
        self.size = 1 << max(_SCAN_BITS, (2 * length).bit_length())
        inverse = np.uint64(pow(int(arrays.MULTIPLIER), -1, 1 << 64))
        self.powers = (
            np.cumprod(np.full(self.size, arrays.MULTIPLIER)) * arrays.MULTIPLIER
        )
        self.inverse_powers = np.cumprod(np.full(self.size, inverse))
        self.positions = np.arange(self.size, dtype=np.uint64)

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash and position, and the range of windows that select it."""
        n_windows = len(data) - self.length + 1
        offsets = range(0, n_windows, self.size - self.length + 1)
        chunk_results = (
            self._choose(data[offset : offset + self.size], offset)
            for offset in offsets
        )
        anchors, positions, starts = map(
            np.concatenate, zip(*chunk_results, strict=True)
        )
        is_new = np.diff(positions, prepend=-1) != 0
        return (
            anchors[is_new],
            positions[is_new],
            starts[is_new],
            np.append(starts[is_new][1:], n_windows),
        )

    def _choose(self, data: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        width = self.length - self.choices + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes *= self.inverse_powers[: len(hashes)]
        # Pack the position into the low bits so the minimum also gives the argmin, with ties
        # resolved to the leftmost position.
        position_mask = np.uint64(self.size - 1)
        minima = hashes & ~position_mask | self.positions[: len(hashes)]
        n_covered = 1
        while n_covered < self.choices:
            step = min(n_covered, self.choices - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        positions = (minima[starts] & position_mask).astype(np.int64)
        return hashes[positions], positions + offset, starts + offset


def _extract_shard_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each range of consecutive windows routed to the same shard."""
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(batch["data"]):
            shard_segments = []
            for segment in batch[row_slice].to_pylist():
                runs_by_shard = defaultdict(list)
                for route in segment["routes"]:
                    runs_by_shard[route["shard"], route["spread"]].append(
                        (route["first"], route["stop"])
                    )
                shard_segments += (
                    {
                        "shard": shard,
                        "spread": is_salted,
                        "doc": segment["doc"],
                        "start": segment["start"] + start,
                        "data": segment["data"][start : stop + length - 1],
                    }
                    for (shard, is_salted), runs in runs_by_shard.items()
                    for start, stop in arrays.merge_spans(runs)
                )
            yield pa.RecordBatch.from_pylist(shard_segments)


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search sorted segments for duplicates in blocks, never splitting a shard across blocks."""
    block, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(batch["data"]):
            for segment in batch[row_slice].to_pylist():
                if (
                    buffered_bytes > block_bytes
                    and segment["shard"] != block[-1]["shard"]
                ):
                    yield _search_block(block, length)
                    block, buffered_bytes = [], 0
                block.append(segment)
                buffered_bytes += len(segment["data"])
    if block:
        yield _search_block(block, length)


def _search_block(block: list[dict], length: int) -> pa.RecordBatch:
    contents = [segment["data"] for segment in block]
    sizes = np.array([len(data) + 1 for data in contents])
    offsets = arrays.lengths_to_offsets(sizes)
    is_duplicate, is_representative = find_duplicate_windows(contents, length)
    duplicate_runs = arrays.find_true_runs(is_duplicate)
    pending_runs = arrays.find_true_runs(
        is_representative & np.repeat([segment["spread"] for segment in block], sizes)
    )
    starts, stops = map(np.concatenate, zip(duplicate_runs, pending_runs, strict=True))
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    starts, stops = starts - offsets[row_idx], stops - offsets[row_idx] + length - 1
    n_duplicate_runs = len(duplicate_runs[0])
    pending_data = [
        contents[row_idx[i]][starts[i] : stops[i]]
        for i in range(n_duplicate_runs, len(row_idx))
    ]
    segment_starts = np.array([segment["start"] for segment in block])[row_idx]
    return pa.record_batch(
        {
            "doc": pa.array([segment["doc"] for segment in block]).take(row_idx),
            "start": segment_starts + starts,
            "stop": segment_starts + stops,
            "data": pa.array([None] * n_duplicate_runs + pending_data, pa.binary()),
        }
    )


def _remove_byte_spans(content: Column, spans: Column) -> Column:
    @F.arrow_udf("removed array<struct<start long, stop long>>, kept_bytes binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        merged_spans = [
            arrays.merge_spans((span["start"], span["stop"]) for span in spans or ())
            for spans in span_lists.to_pylist()
        ]
        kept_bytes = (
            arrays.remove_spans(data.as_py(), spans)
            for data, spans in zip(contents, merged_spans, strict=True)
        )
        columns = [
            pa.array(merged_spans, _SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["removed", "kept_bytes"])

    return remove_spans_udf(content, spans)
