"""Find duplicate windows in a bounded block of text using the Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), but stops early at the requested window length.
"""

import numpy as np

from gateline.llm.arrays import concat_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the text's rotations, sorted on at least ``depth`` symbols.

    Each pass packs the position and as many ranks as fit into one integer key, then sorts the keys.
    Backward search for strings of up to ``depth`` symbols does not need a full suffix sort.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size)
    rank = symbols.astype(np.int32)
    max_rank = int(symbols.max())
    prefix_length = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = rank.astype(np.int64)
        for step in range(1, max(ranks_per_key, 2)):
            keys <<= rank_bits
            keys |= np.roll(rank, -step * prefix_length)
        prefix_length *= max(ranks_per_key, 2)
        if ranks_per_key >= 2:
            keys <<= position_bits
            keys |= positions
            keys.sort()
            suffix_array = keys & ((1 << position_bits) - 1)
            keys >>= position_bits
        else:
            suffix_array = np.argsort(keys, kind="stable")
            keys = keys[suffix_array]
        dense_rank = np.zeros(size, np.int32)
        np.cumsum(keys[1:] != keys[:-1], out=dense_rank[1:])
        max_rank = int(dense_rank[-1])
        if prefix_length >= depth or max_rank == size - 1:
            return suffix_array
        rank[suffix_array] = dense_rank


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from the BWT, capped at ``max_lcp``.

    Level ``k`` holds the suffix intervals of strings of ``k`` symbols. Each is extended backward
    by every symbol that precedes it in the text. If a new interval's right boundary has no LCP
    value yet, it is set to ``k`` and the interval is queued for the next level. Boundaries still
    unset after ``max_lcp`` levels lie between suffixes that share at least that many symbols.

    The BWT is processed in run-length form, since repeated text produces long runs of one symbol.
    """
    size = len(bwt)
    is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    run_start = np.flatnonzero(is_run_start)
    run_stop = np.append(run_start[1:], size)
    num_runs = len(run_start)
    # LF mapping: sorting runs by symbol, then position, aligns them with the suffixes they map to.
    symbol_key = bwt[run_start].astype(np.int64) << 32
    sorted_keys = np.sort(symbol_key | np.arange(num_runs))
    sorted_runs = sorted_keys & 0xFFFFFFFF
    lf_offset = np.empty(num_runs, np.int64)
    lf_offset[sorted_runs] = (
        np.cumsum((run_stop - run_start)[sorted_runs]) - run_stop[sorted_runs]
    )
    same_symbol_idx = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    next_symbol_run = np.full(num_runs, num_runs, np.int32)
    prev_symbol_run = np.full(num_runs, -1, np.int32)
    next_symbol_run[sorted_runs[same_symbol_idx]] = sorted_runs[same_symbol_idx + 1]
    prev_symbol_run[sorted_runs[same_symbol_idx + 1]] = sorted_runs[same_symbol_idx]

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = lcp[size] = 0
    left, right = np.array([0]), np.array([size])
    for level in range(max_lcp):
        if not len(left):
            break
        first_run = run_ids[left]
        last_run = run_ids[right - 1]
        counts = last_run - first_run + 1
        run = concat_ranges(first_run, counts)
        parent = np.repeat(np.arange(len(left)), counts)
        # A symbol's last run in an interval gives the right boundary of its backward extension.
        last_run_idx = np.flatnonzero(next_symbol_run[run] > last_run[parent])
        run = run[last_run_idx]
        parent = parent[last_run_idx]
        right = np.minimum(right[parent], run_stop[run]) + lf_offset[run]
        unset_idx = np.flatnonzero(lcp[right] == max_lcp)
        run = run[unset_idx]
        parent = parent[unset_idx]
        right = right[unset_idx]
        lcp[right] = level
        # The symbol's first run in the interval gives the left boundary.
        non_first_idx = np.flatnonzero(prev_symbol_run[run] >= first_run[parent])
        search_keys = symbol_key[run[non_first_idx]] | first_run[parent[non_first_idx]]
        run[non_first_idx] = sorted_runs[np.searchsorted(sorted_keys, search_keys)]
        left = np.maximum(left[parent], run_start[run]) + lf_offset[run]
    return lcp[:size]


def find_duplicate_windows(
    chunks: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicated windows of ``length`` bytes and of all first occurrences.

    Both masks index the concatenated chunks, with one extra position after each chunk. That
    position holds a unique sentinel, so no match crosses a chunk boundary.
    """
    stops = np.cumsum([len(chunk) + 1 for chunk in chunks])
    symbols = np.frombuffer(b"\0".join([*chunks, b""]), np.uint8).astype(np.int32)
    symbols[stops - 1] = 256 + np.arange(len(chunks))
    suffix_array = build_suffix_array(symbols, length)
    is_group_start = compute_lcp_array(symbols[suffix_array - 1], length) < length
    is_duplicate, is_first = np.zeros((2, len(symbols)), bool)
    is_duplicate[
        suffix_array[~(is_group_start & np.append(is_group_start[1:], True))]
    ] = True
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))] = True
    tail_lengths = np.minimum(np.diff(stops, prepend=0), length)
    is_first[concat_ranges(stops - tail_lengths, tail_lengths)] = False
    return is_duplicate, is_first
