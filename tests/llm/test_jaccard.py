import random
import sys
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gateline.llm import jaccard, sketches
from gateline.operators import graphs
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows
from tests.llm.corpus import replace_random_words, make_documents, random_text, words


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(sys.intern(repr(tokens[i : i + width])) for i in starts)


def find_similar_pairs(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force(
    texts: list[str | None], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    labels = list(range(len(sets)))
    for pair in find_similar_pairs(sets, threshold):
        low, high = sorted(labels[i] for i in pair)
        labels = [low if label == high else label for label in labels]
    return [(i, len(shingle_set), labels[i]) for i, shingle_set in enumerate(sets)]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É",
        "é",
        "a b c d",
        "A  b\tc\nd",
        "a b c d e",
    ]
    # Sets of 3k and 4k shingles are exactly at the threshold, including across size band boundaries.
    for size in (3, 24, 30, 96, 120, 390):
        for extra in (0, 1):
            tokens = words(rng, size * 4 // 3 + 4 + extra)
            texts += [" ".join(tokens), " ".join(tokens[: size + 4])]
    base = random_text(rng, 90)
    passage = random_text(rng, 60)
    chain = words(rng, 300)
    long_text = random_text(rng, 40_000)
    texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(60)] + [
        passage
    ] * 30
    texts += [f"{random_text(rng, rng.randint(1, 40))} {passage}" for _ in range(60)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 10)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 900),
        "la " * 5000,
        "la la la la la",
    ]
    rng.shuffle(texts)
    return texts


@given(st.integers(1, 600), st.floats(0, 1), st.integers(0, 2**32))
@settings(deadline=None, database=None, max_examples=300)
def test_pairs_at_similarity_threshold_pass_candidate_filters(
    overlap, split_ratio, seed
):
    diff_size = overlap // 3
    left_only_size = round(diff_size * split_ratio)
    pool = np.random.default_rng(seed).integers(
        0, 2**64, overlap + diff_size, np.uint64
    )
    pair = np.sort(pool[: overlap + left_only_size]), np.sort(pool[left_only_size:])
    bands = sketches.SizeBands(Fraction(3, 4))
    left, right = (
        {sketch.band: sketch for sketch in bands.sketches(hashes)} for hashes in pair
    )
    band = min(max(left), max(right))
    sides = [(left[band], len(pair[0])), (right[band], len(pair[1]))]
    prefix_keys = [set(bands.leading_keys(*side)) for side in sides]
    for side, keys, other_keys in zip(
        sides, prefix_keys, reversed(prefix_keys), strict=True
    ):
        assert bands.may_link(*side, len(keys - other_keys))
    differing_bits = (sketches.digest(pair[0]) ^ sketches.digest(pair[1])).view(
        np.uint64
    )
    assert np.bitwise_count(differing_bits).sum() <= diff_size


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    texts = edge_case_texts()
    assert sorted_rows(
        jaccard.jaccard_components(make_documents(spark, texts))
    ) == brute_force(texts)


def test_near_duplicates_around_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(6)
    base = random_text(rng, 150)
    texts = [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(900)]
    original_tiles = jaccard._tiles
    candidate_counts = []

    def spy_on_tiles(postings_df):
        left_df, right_df = original_tiles(postings_df)
        candidate_counts.append(
            left_df.join(right_df, ["key", "row_tile", "column_tile"]).count()
        )
        return left_df, right_df

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    assert sorted_rows(
        jaccard.jaccard_components(make_documents(spark, texts))
    ) == brute_force(texts)
    assert sum(candidate_counts) < 10 * len(texts)


def test_connects_transitive_duplicates_regardless_of_family_assignment(
    spark, monkeypatch
):
    rng = random.Random(7)
    texts = [random_text(rng, size) for size in (30, 40, 110, 140)]
    for _ in range(400):
        tokens = replace_random_words(rng, rng.choice(texts), rng.randint(1, 3)).split()
        texts.append(
            " ".join(tokens[rng.randint(0, 3) :] + words(rng, rng.randint(0, 3)))
        )
    family = F.pmod("root", F.lit(3))
    monkeypatch.setattr(
        jaccard, "_with_family", lambda df: df.withColumn("family", family)
    )
    assert sorted_rows(
        jaccard.jaccard_components(make_documents(spark, texts))
    ) == brute_force(texts)


def test_skips_large_star_when_chain_edges_fit_in_one_task(spark, monkeypatch):
    chain = words(random.Random(8), 400)
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    large_star, calls = graphs._large_star, []
    monkeypatch.setattr(
        graphs, "_large_star", lambda edges: calls.append(1) or large_star(edges)
    )
    assert sorted_rows(
        jaccard.jaccard_components(make_documents(spark, texts))
    ) == brute_force(texts)
    assert not calls


def test_batched_edge_contraction_preserves_components():
    chains = np.random.default_rng(9).permutation(np.arange(-1500, 1500)).reshape(3, -1)
    edges = pa.record_batch({"a": chains[:, 1:].ravel(), "b": chains[:, :-1].ravel()})
    batches = [
        batch
        for i in range(0, 3000, 300)
        for batch in jaccard._compute_local_components([edges[i : i + 300]])
    ]
    (merged,) = jaccard._compute_local_components(batches)
    actual = {edge["a"]: edge["b"] for edge in merged.to_pylist()}
    assert actual == {node: chain.min() for chain in chains for node in chain}


def test_similar_pairs_match_brute_force_for_small_vocabulary(spark):
    rng = random.Random(4)
    vocabulary = words(rng, 40)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 36))) for _ in range(150)]
    sets = [shingles(text, 1) for text in texts]
    graph = jaccard.build_similarity_graph(make_documents(spark, texts), 0.5, 1)
    set_ids = dict(sorted_rows(graph.members, "doc_id", "set_id"))
    expected = {
        (
            *sorted((set_ids[i], set_ids[j])),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in find_similar_pairs(sets, 0.5)
        if sets[i] != sets[j]
    }
    assert len(expected) > 500 and sorted_rows(graph.pairs) == sorted(expected)


def test_keeps_one_row_per_duplicate_cluster(spark):
    rng = random.Random(5)
    first, second, third = (random_text(rng, 100) for _ in range(3))
    retained = [
        (1, first),
        (3, second),
        (3, third),
        (5, None),
        (6, ""),
        (6, ""),
        (None, random_text(rng, 9)),
    ]
    duplicates = [
        (2, replace_random_words(rng, first, 1)),
        (None, first),
        (3, second),
        (4, third.replace("a", "A")),
    ]
    rows = [(*row, "x", "y") for row in retained + duplicates]
    docs_df = literal_table(
        spark, rows, "doc_id long, text string, stays string, row string"
    )
    assert set(result := sorted_rows(jaccard.drop_near_duplicates(docs_df))) == set(
        rows[: len(retained)]
    )
    assert len(result) == len(retained)


def test_handles_empty_input(spark):
    assert jaccard.jaccard_components(make_documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.jaccard_components(make_documents(spark, []), 0)
