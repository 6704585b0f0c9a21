"""Detect and remove benchmark contamination in training text.

The benchmark's word n-gram hashes are broadcast as a sorted index. Each task hashes the n-grams of
its documents, looks them up, and compares the actual words to rule out hash collisions. Documents
are never shuffled. A benchmark too large for one broadcast is processed one slice at a time.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.llm import arrays
from gateline.llm.columns import unused_column_name, expand_struct
from gateline.llm.scratch import store

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
# Number of leading hash bits in the prefilter, which rejects most n-grams before the binary search.
_FILTER_BITS = 22

_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, hit_spans array<array<long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    text: str = "text",
    slice_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An item's
    n-grams are its sequences of ``window`` consecutive words, or all of its words if it is
    shorter. A document word is a *hit* if it falls within any matching n-gram.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted strings) and ``hit_spans`` (start
    and stop UTF-8 byte offsets of each run of hits). Existing columns with these names are
    replaced and all others pass through. Rows are evaluated independently, so duplicates get the
    same result. Null or empty text has no words, and long text is never truncated. Items with no
    words match nothing, items with a null ID match but are omitted from ``item_ids``, and items
    that share an ID are listed once. Either DataFrame may be empty.

    Args:
        slice_bytes: Approximate maximum size of the benchmark text in each broadcast.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word.")
    findings_col = unused_column_name(docs, "findings")
    docs = docs.withColumn(
        findings_col, F.lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
    )
    for slice_id, items in enumerate(_partition_benchmark(benchmark, slice_bytes)):
        if slice_id:
            docs = store(docs, "contamination")
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(items, window)
        )
        docs = docs.withColumn(
            findings_col,
            _scan_for_contamination(broadcast_index, F.col(text), F.col(findings_col)),
        )
    return expand_struct(docs, F.col(findings_col)).drop(findings_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, *, text: str = "text"
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving the input columns."""
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_contamination(packed_df, benchmark, window)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, *, text: str = "text"
) -> DataFrame:
    """Remove contaminated spans from the text, keeping all rows. Null text stays null."""

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, hit_spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hit_spans.to_pylist(), strict=True)
        cleaned_texts = (
            arrays.remove_spans(doc_text.encode(), spans) if spans else doc_text
            for doc_text, spans in pairs
        )
        return pa.array(cleaned_texts, pa.string())

    packed_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    cleaned_row = F.col("row").withField(text, remove_spans_udf("text", "hit_spans"))
    findings_df = find_contamination(packed_df, benchmark, window)
    return findings_df.select(cleaned_row.alias("row")).select("row.*")


def _partition_benchmark(benchmark: DataFrame, slice_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into slices of up to about ``slice_bytes``."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
    ).first()
    n_slices = (total_bytes or 0) // slice_bytes + 1
    slice_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices))
    for slice_id in range(n_slices):
        yield items_df.filter(slice_col == slice_id).toArrow()


def _build_ngram_index(items: pa.Table, window: int) -> dict:
    """Index the distinct n-grams by hash, storing each one's start, length and source items."""
    words = arrays.split_words(items["text"].combine_chunks(), _SEPARATORS)
    lengths = np.minimum(np.diff(words.bounds), window)
    chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for length in np.unique(lengths[lengths > 0]).tolist():
        ngram_starts, hashes = words.window_hashes(length)
        length_mask = lengths[words.rows[ngram_starts]] == length
        chunks.append((hashes[length_mask], ngram_starts[length_mask]))
    hashes, ngram_starts = map(np.concatenate, zip(*chunks, strict=True))
    order = np.argsort(hashes)
    hashes = hashes[order]
    ngram_starts = ngram_starts[order]
    item_rows = words.rows[ngram_starts]

    # Deduplicate: adjacent n-grams with identical words share one index entry.
    word_ids = words.spellings.dictionary_encode().indices.to_numpy()
    is_new = np.diff(lengths[item_rows], prepend=0) != 0
    for offset in range(lengths.max(initial=0)):
        is_new |= (
            np.diff(
                word_ids[ngram_starts + np.minimum(offset, lengths[item_rows] - 1)],
                prepend=-1,
            )
            != 0
        )
    entry_item_pairs = arrays.distinct((np.cumsum(is_new) - 1) << 32 | item_rows)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[hashes >> (64 - _FILTER_BITS)] = True
    return {
        "present": prefilter,
        "widths": np.unique(lengths[item_rows]).tolist(),
        "hashes": hashes[is_new],
        "first": ngram_starts[is_new],
        "lengths": lengths[item_rows[is_new]],
        "owner_bounds": arrays.lengths_to_offsets(np.bincount(entry_item_pairs >> 32)),
        "owners": entry_item_pairs & 0xFFFFFFFF,
        "item_ids": items["item_id"].to_pylist(),
        "spellings": words.spellings,
    }


def _find_ngram_matches(
    words: arrays.TokenizedTexts, index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length with the start positions and index entries of its verified matches."""
    for length in index["widths"]:
        ngram_starts, hashes = words.window_hashes(length)
        is_candidate = index["present"][(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        ngram_starts, hashes = ngram_starts[is_candidate], hashes[is_candidate]
        low, high = (
            np.searchsorted(index["hashes"], hashes, side) for side in ("left", "right")
        )
        ngram_starts = np.repeat(ngram_starts, high - low)
        entries = arrays.concat_ranges(low, high - low)
        is_match = index["lengths"][entries] == length
        for offset in range(length):
            ngram_starts = ngram_starts[is_match]
            entries = entries[is_match]
            benchmark_words = index["spellings"].take(index["first"][entries] + offset)
            is_match = pc.equal(
                words.spellings.take(ngram_starts + offset), benchmark_words
            ).to_numpy(False)
        yield length, ngram_starts[is_match], entries[is_match]


def _compute_findings(
    texts: pa.Array, previous_findings: pa.Array, index: dict
) -> pa.Array:
    """Match the texts against one benchmark slice and merge with ``previous_findings``."""
    words = arrays.split_words(texts, _SEPARATORS)
    is_hit = np.zeros(len(words.hashes), bool)
    item_ids = defaultdict(set)
    for length, ngram_starts, entries in _find_ngram_matches(words, index):
        is_hit[ngram_starts[:, None] + np.arange(length)] = True
        doc_entry_pairs = arrays.distinct(words.rows[ngram_starts] << 32 | entries)
        low, high = (
            index["owner_bounds"][(doc_entry_pairs & 0xFFFFFFFF) + offset]
            for offset in (0, 1)
        )
        item_rows = index["owners"][arrays.concat_ranges(low, high - low)]
        for doc_item_pair in arrays.distinct(
            np.repeat(doc_entry_pairs >> 32, high - low) << 32 | item_rows
        ).tolist():
            item_ids[doc_item_pair >> 32].add(
                index["item_ids"][doc_item_pair & 0xFFFFFFFF]
            )
    findings = []
    for row, previous in enumerate(previous_findings.to_pylist()):
        word_slice = slice(*words.bounds[row : row + 2])
        hit_mask = is_hit[word_slice]
        starts = words.starts[word_slice]
        stops = words.stops[word_slice]
        spans = []
        if previous:
            item_ids[row].update(previous["item_ids"])
            for span in previous["hit_spans"]:
                hit_mask[slice(*np.searchsorted(starts, span))] = True
        if n_hit := np.count_nonzero(hit_mask):
            run_starts, run_stops = arrays.find_true_runs(hit_mask)
            spans = np.column_stack([starts[run_starts], stops[run_stops - 1]]).tolist()
        findings.append((len(hit_mask), n_hit, sorted(item_ids[row] - {None}), spans))
    return pa.array(findings, previous_findings.type)


def _scan_for_contamination(
    broadcast_index: Broadcast, text: Column, previous_findings: Column
) -> Column:
    @F.arrow_udf(_FINDINGS_SCHEMA)
    def contamination_udf(texts: pa.Array, previous: pa.Array) -> pa.Array:
        chunks = (
            _compute_findings(
                texts[row_slice], previous[row_slice], broadcast_index.value
            )
            for row_slice in arrays.iter_batch_slices(texts)
        )
        return pa.concat_arrays(list(chunks))

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    return contamination_udf.asNondeterministic()(text, previous_findings)
