"""Helpers for processing Arrow text batches as flat NumPy arrays, in bounded-size chunks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

STRETCH_BYTES = 1 << 20

# An odd hash multiplier (2^64 divided by the golden ratio) and the SplitMix64 finaliser constants.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_batch_slices(texts: pa.Array, size: int = STRETCH_BYTES) -> Iterator[slice]:
    """Split the rows into slices of about ``size`` bytes, never splitting an individual text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given spans from ``data``. The spans must be sorted and disjoint."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(
        data[start:stop] for start, stop in zip(edges[::2], edges[1::2], strict=True)
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so any output bits can be used for bucketing."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, with ASCII letters lowercased.

    Attributes:
        spellings: The bytes of each token.
        hashes: The 64-bit hash of each token.
        bounds: Token offsets; text ``i`` spans tokens ``bounds[i]`` up to ``bounds[i + 1]``.
        rows: The index of the text containing each token.
        starts, stops: The byte offsets of each token within its text.
    """

    spellings: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def window_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of ``length`` tokens within one text."""
        num_windows = max(len(self.hashes) - length + 1, 0)
        hashes = np.full(num_windows, length, np.uint64)
        for offset in range(length):
            hashes *= MULTIPLIER
            hashes += self.hashes[offset : offset + num_windows]
        window_starts = np.flatnonzero(
            self.rows[:num_windows] == self.rows[length - 1 :]
        )
        return window_starts, mixed(hashes[window_starts])


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize the texts on the bytes in ``separators``, which must include the space."""
    data, offsets = flatten_to_bytes(texts)
    # Append a space to each text so that tokens cannot span two texts.
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    separator_table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(data.tobytes().lower().translate(separator_table), np.uint8)
    in_word = data != ord(" ")
    starts, stops = find_true_runs(in_word)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(data[in_word]),
    ]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    bounds = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    text_starts = offsets[rows]
    hashes = hashes[encoded.indices.to_numpy()]
    return TokenizedTexts(
        tokens, hashes, bounds, rows, starts - text_starts, stops - text_starts
    )
