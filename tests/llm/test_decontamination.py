import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gateline.llm import arrays, decontamination
from gateline.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows
from tests.llm.corpus import collect_column, make_documents, random_text, words

_ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    doc_tokens = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = split(item_text)
        n = min(len(item_tokens), 10)
        ngrams = {item_tokens[i : i + n] for i in range(len(item_tokens) - n + 1)} - {
            ()
        }
        for start in range(len(doc_tokens)):
            if doc_tokens[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force(spark, slice_bytes):
    rng = random.Random(1)
    first, second = words(rng, 30), words(rng, 12)
    items = [(9, " ".join(first)), (10, " ".join(first[15:])), (10, " ".join(second))]
    items += [(3, "Two words"), (3, "Two words"), (None, "lone"), (4, None), (5, "?!")]
    texts = [None, "", " ".join(first[:9]), " ".join(first[9:18]), "-".join(first[:10])]
    texts += [
        ", ".join(first + second),
        "TWO_words two, lone words",
        "two",
        "words",
        "alone",
    ]
    texts += [
        f"{random_text(rng, 150_000)} {' '.join(second)}",
        " ".join(first).upper(),
    ]
    benchmark_df = literal_table(spark, items, _ITEMS_SCHEMA)
    result_df = find_contamination(
        make_documents(spark, texts), benchmark_df, slice_bytes=slice_bytes
    )
    expected = [(i, *brute_force(text, items)) for i, text in enumerate(texts)]
    assert sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert expected[5][2:] == (42, ["10", "9"])


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(arrays, "mixed", np.zeros_like)
    index = decontamination._build_ngram_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    tokens = arrays.split_words(pa.array(["a c d b"]), b" ")
    ((_, match_starts, _),) = decontamination._find_ngram_matches(tokens, index)
    assert match_starts.tolist() == [1]


def test_removes_documents_or_spans_and_preserves_other_columns(spark):
    benchmark_df = literal_table(spark, [(1, "thé answer")], _ITEMS_SCHEMA)
    rows = [
        (1, "Où: Thé answer, thé answer. Fin"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = literal_table(
        spark,
        [(*row, 7, "x") for row in rows],
        "doc_id long, text string, n_hit int, row string",
    )
    assert (
        sorted_rows(drop_contaminated(docs_df, benchmark_df))
        == sorted_rows(docs_df)[1:]
    )
    assert collect_column(remove_contaminated_spans(docs_df, benchmark_df), "text") == [
        "Où: . Fin",
        "clean",
        "clean",
        None,
    ]


def test_handles_empty_input(spark):
    empty_benchmark_df = literal_table(spark, [], _ITEMS_SCHEMA)
    result_df = find_contamination(make_documents(spark, ["a b"]), empty_benchmark_df)
    assert sorted_rows(result_df, "n_words", "n_hit") == [(2, 0)]
    assert (
        find_contamination(make_documents(spark, []), empty_benchmark_df).collect()
        == []
    )
