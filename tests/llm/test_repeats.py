import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gateline.llm import bwt
from gateline.llm.repeats import remove_duplicate_substrings
from gateline.sources.literals import literal_table
from tests.llm.corpus import replace_random_words, make_documents, random_text

_BYTE_STRINGS_STRATEGY = st.lists(
    st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded_texts, windows, strict=True):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def outcome(rows) -> list[tuple[list, bytes]]:
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes)) for row in rows
    ]


@given(_BYTE_STRINGS_STRATEGY, st.integers(1, 8))
@settings(deadline=None, database=None)
def test_flags_duplicate_windows_and_first_occurrences(chunks, length):
    windows = [chunk[i : i + length] for chunk in chunks for i in range(len(chunk) + 1)]
    is_duplicate, is_first = bwt.find_duplicate_windows(chunks, length)
    for position, window in enumerate(windows):
        assert is_duplicate[position] == (
            len(window) == length and windows.count(window) > 1
        )
        assert is_first[position] == (
            len(window) == length and windows.index(window) == position
        )


@pytest.mark.parametrize(
    "limit, expected", [(9, [0, 0, 1, 3, 0, 0, 2]), (2, [0, 0, 1, 2, 0, 0, 2])]
)
def test_lcp_values_are_capped_at_limit(limit, expected):
    assert (
        bwt.compute_lcp_array(np.frombuffer(b"annb$aa", np.uint8), limit).tolist()
        == expected
    )


def test_finds_duplicates_in_block_too_large_for_packed_positions():
    random_bytes = (
        np.random.default_rng(0).integers(0, 4, 2_200_000, np.uint8).tobytes()
    )
    is_duplicate, _ = bwt.find_duplicate_windows(
        [random_bytes, random_bytes[1000:1100]], 100
    )
    assert np.flatnonzero(is_duplicate).tolist() == [1000, len(random_bytes) + 1]


def test_handles_edge_case_rows_at_default_window_length(spark):
    rng = random.Random(1)
    passage = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    digits = "".join(rng.choices("0123456789", k=799))
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{digits[:400]}>",
        f"({digits[:400]})",
        f"<{digits[400:]}>",
        f"({digits[400:]})",
        "a" * 400,
        "b" * 401,
        "é" * 9000,
        f"{passage} between {passage}",
        f"é{long_text[60_000:70_000]}è",
        f"{long_text[:60_000]}ĩ{long_text[60_000:70_000]}é{long_text[70_000:]}",
        passage[:200],
        passage[200:500],
    ]
    duplicate_text = random_text(rng, 90)
    null_id_text = random_text(rng, 90)
    rows = [
        *enumerate(texts),
        *[(90, duplicate_text)] * 3,
        (90, random_text(rng, 90)),
        (None, null_id_text),
        (91, null_id_text),
    ]
    docs = literal_table(
        spark,
        [(*row, position, "x", "y") for position, row in enumerate(rows)],
        "doc_id long, text string, spans int, removed string, record string",
    )
    result = remove_duplicate_substrings(docs).orderBy("spans").collect()
    assert outcome(result) == brute_force([text for _, text in rows], 400)
    assert [(row.doc_id, row.text, row.record) for row in result] == [
        (*row, "y") for row in rows
    ]
    assert [len(row.removed) for row in result[4:10]] == [1, 1, 0, 0, 0, 1]


def test_matches_brute_force_when_groups_exceed_shard_size(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 40)
    duplicate_text = random_text(rng, 20)
    variants = [replace_random_words(rng, base_text, 2) for _ in range(80)]
    texts = [
        *variants,
        *(replace_random_words(rng, text, 1) for text in variants[:20]),
        *[duplicate_text] * 100,
    ]
    texts += [random_text(rng, 30) for _ in range(30)] + ["ab" * 6000]
    result = remove_duplicate_substrings(
        make_documents(spark, texts), 64, shard_bytes=2048
    ).orderBy("doc_id")
    assert outcome(result.collect()) == brute_force(texts, 64)


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
