import random

import numpy as np
import pytest

from gateline.llm.queries import URL_RULES
from gateline.llm.urls import filter_urls, propagate_trust_scores, find_seeds_by_keyword
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows

_PAGES_SCHEMA = "page_id long, url string, html string"
_SEEDS_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/#en": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.org/fr/://b": ("É.org", "/fr/://b", "org/fr/", "allow"),
        "http://bare.net?to=/": ("bare.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None, "x") for i, url in enumerate(cases)]
    rows += [(None, None, "<a " * 100_000, "x")] * 2
    result_df = filter_urls(
        literal_table(spark, rows, f"{_PAGES_SCHEMA}, verdict string"), URL_RULES
    )
    actual = sorted_rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [*cases.values(), cases[None], cases[None]]


def test_distrust_propagates_backward_and_trust_forward(spark):
    # Synthetic sites.
    sites = {
        "farm.test": "<A class=x HREF='//SPAM.test/a'> <a href=http://spam.test> <a href='/own'>",
        "far.test": '<a href="https://farm.test/">',
        "forum.test": '<a href="http://spam.test" rel="ugc nofollow">',
        "victim.test": "",
        "spam.test": '<a href="http://victim.test">',
        "library.test": '<a href="http://news.test">',
        "news.test": '<a href="http://scam.test">',
    }
    pages = literal_table(
        spark, [(0, f"http://{h}/", html) for h, html in sites.items()], _PAGES_SCHEMA
    )
    seed_rows = [
        ("spam.test", None, 1.0),
        ("Scam.test", 0.0, 1.0),
        ("library.test", 2.0, 0.0),
    ]
    result = filter_urls(
        pages, [], literal_table(spark, seed_rows, _SEEDS_SCHEMA), damping=0.6
    ).collect()
    assert {row.host for row in result if row.verdict == "block"} == {
        "spam.test",
        "farm.test",
    }
    distrust = {row.host: row.distrust for row in result if row.distrust}
    expected = {"spam": 1, "farm": 0.6, "far": 0.36, "news": 0.6, "library": 0.36}
    assert distrust == {f"{name}.test": score for name, score in expected.items()}


def test_seed_keywords_match_only_whole_words_in_hostname(spark):
    urls = [
        "http://m.Free-BETS24.test/",
        "http://alphabets.test/",
        "http://a.test/bets",
        None,
    ]
    pages = literal_table(spark, [(0, url, None) for url in urls], _PAGES_SCHEMA)
    assert sorted_rows(find_seeds_by_keyword(pages, ["bets"])) == [
        ("m.free-bets24.test", 0, 1)
    ]


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(1)
    edges = sorted({tuple(rng.sample(range(12), 2)) for _ in range(40)})
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    links = literal_table(
        spark, [map(str, edge) for edge in edges], "source string, target string"
    )
    seeds = literal_table(
        spark,
        [(str(i), float(i == 0), float(i == 1)) for i in range(12)],
        _SEEDS_SCHEMA,
    )
    scores = sorted(
        propagate_trust_scores(links, seeds, 0.4, 1e-3).collect(),
        key=lambda row: int(row.host),
    )
    for seed, (kind, matrix) in enumerate(
        {"trust": adjacency, "distrust": adjacency.T}.items()
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.4 * transition_matrix.T, np.eye(12)[seed]
        )
        assert [row[kind] for row in scores] == pytest.approx(expected, abs=2e-3)


@pytest.mark.parametrize("kind", ["trust", "distrust"])
def test_score_propagates_to_hub_through_thousands_of_doorway_hosts(spark, kind):
    # A synthetic link farm where each doorway host's score is far below the tolerance.
    doorway_hosts = [f"door{i}" for i in range(3000)]
    forward_edges = [
        edge for host in doorway_hosts for edge in (("seed", host), (host, "hub"))
    ]
    edges = forward_edges if kind == "trust" else [edge[::-1] for edge in forward_edges]
    links = literal_table(spark, edges, "source string, target string")
    scores = propagate_trust_scores(
        links, literal_table(spark, [("seed", 1.0, 1.0)], _SEEDS_SCHEMA)
    )
    expected = {"seed": 1, "hub": 0.85**2} | dict.fromkeys(
        doorway_hosts, 0.85 / len(doorway_hosts)
    )
    assert dict(sorted_rows(scores, "host", kind)) == pytest.approx(expected, abs=1e-9)


def test_tolerance_bounds_total_error_across_hosts(spark):
    # A synthetic link farm whose hub closes a cycle, so there is always a residual to propagate.
    doorway_hosts = [f"door{i}" for i in range(3000)]
    damping = 0.4
    edges = [edge for host in doorway_hosts for edge in (("seed", host), (host, "hub"))]
    links = literal_table(
        spark, [*edges, ("hub", "seed")], "source string, target string"
    )
    scores = propagate_trust_scores(
        links, literal_table(spark, [("seed", 1.0, 0.0)], _SEEDS_SCHEMA), damping, 1e-3
    )
    trust = dict(sorted_rows(scores, "host", "trust"))
    seed_score = 1 / (1 - damping**3)
    expected = {"seed": seed_score, "hub": damping**2 * seed_score}
    expected |= dict.fromkeys(doorway_hosts, damping * seed_score / len(doorway_hosts))
    error = sum(abs(trust.get(host, 0) - score) for host, score in expected.items())
    assert error < 1e-3 * damping / (1 - damping)


def test_empty_input(spark):
    assert (
        filter_urls(literal_table(spark, [], _PAGES_SCHEMA), URL_RULES).collect() == []
    )
