"""Text shingle sets, and parity sketches that give a lower bound on their symmetric difference.

A sketch is an array of 64-bit blocks. Each shingle is hashed to one block and XORed into it, so
shingles common to two sets cancel out, and the number of blocks in which their sketches differ
is at most the size of their symmetric difference. By the pigeonhole principle, any
``tolerance + 1`` blocks of a set include at least one that is identical in each matching set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gateline.llm import arrays

# Number of 64-bit words in a digest, a short parity sketch in which each shingle flips one bit.
DIGEST_WORDS = 8

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_MIN_BAND_SIZE = 32


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words becomes a single shingle.
    """
    words = arrays.split_words(texts, _WHITESPACE_BYTES)
    window_starts, hashes = words.window_hashes(width)
    split_indices = np.searchsorted(window_starts, words.bounds[1:-1])
    shingle_sets = [
        arrays.distinct(text_hashes) for text_hashes in np.split(hashes, split_indices)
    ]
    word_counts = np.diff(words.bounds)
    for n_words in np.unique(
        word_counts[(word_counts > 0) & (word_counts < width)]
    ).tolist():
        rows = np.flatnonzero(word_counts == n_words)
        _, full_text_hashes = arrays.split_words(
            texts.take(rows), _WHITESPACE_BYTES
        ).window_hashes(n_words)
        for row, shingle in zip(rows, full_text_hashes[:, None], strict=True):
            shingle_sets[row] = shingle
    return shingle_sets


def digest(shingles: np.ndarray) -> np.ndarray:
    """Return a parity bitmap whose Hamming distance to another lower-bounds the set difference.

    The distance between two digests is at most the size of their sets' symmetric difference.
    """
    n_bits = 64 * DIGEST_WORDS
    flip_counts = np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.int64)


class Sketch(NamedTuple):
    """The sketch of a shingle set in one size band.

    Attributes:
        keys: The non-empty blocks in order, each hashed with the band. The lowest bit holds the
            band's parity.
        tolerance: The maximum symmetric difference with any set that can match in this band.
    """

    band: int
    keys: np.ndarray
    tolerance: int


@dataclass(frozen=True)
class SizeBands:
    """Set-size ranges that share a sketch length. A pair is compared in the smaller set's band."""

    threshold: Fraction

    def sketches(self, shingles: np.ndarray) -> Iterator[Sketch]:
        """Yield the sorted set's sketch for its band, and for the one below if it can match there."""
        size, (numerator, denominator) = (
            len(shingles),
            self.threshold.as_integer_ratio(),
        )
        growth_factor = max(4, -(-denominator // numerator))
        band = 0
        lower_bound = 0
        upper_bound = _MIN_BAND_SIZE
        while lower_bound < size:
            if size * numerator <= upper_bound * denominator:
                max_match_size = (
                    size * denominator // numerator
                    if size <= upper_bound
                    else upper_bound
                )
                tolerance = (
                    (size + max_match_size)
                    * (denominator - numerator)
                    // (denominator + numerator)
                )
                # Use 1.5x as many blocks as can differ, leaving room to skip frequent ones.
                n_blocks = max(
                    3 * upper_bound * (denominator - numerator) // (2 * numerator), 16
                )
                block_ids = (shingles >> 32) * n_blocks >> 32
                block_starts = np.flatnonzero(
                    np.append(True, block_ids[1:] != block_ids[:-1])
                )
                keys = (
                    np.bitwise_xor.reduceat(shingles, block_starts) + band
                ) << 1 | band % 2
                yield Sketch(band, keys, tolerance)
            band = band + 1
            lower_bound = upper_bound
            upper_bound = upper_bound * growth_factor

    def leading_keys(self, sketch: Sketch, size: int) -> np.ndarray:
        """Return the key prefix for prefix filtering, sized to share several keys with any match."""
        return sketch.keys[: sketch.tolerance + self._margin(size)]

    def may_link(self, sketch: Sketch, size: int, n_unshared: int) -> bool:
        """Return whether a match is possible if ``n_unshared`` prefix keys are in no other prefix."""
        min_match_size = size * self.threshold.numerator // self.threshold.denominator
        min_shared_keys = min(
            self._margin(min_match_size), len(sketch.keys) - sketch.tolerance
        )
        return len(self.leading_keys(sketch, size)) - n_unshared >= min_shared_keys

    @staticmethod
    def _margin(size: int) -> int:
        return size // 12 + 1
