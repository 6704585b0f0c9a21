import random
from collections import Counter

import pytest

from gateline.llm.lines import drop_boilerplate_lines
from gateline.operators import lookup
from gateline.sources.literals import literal_table
from tests.llm.corpus import collect_column
from tests.plans import get_physical_plan

_PAGES_SCHEMA = "page_id long, host string, text string"


def test_drops_line_only_on_hosts_where_it_exceeds_ratio(spark):
    # "Menu" is on 3 of 4 pages of host a, exactly half of host b's, and the only page of host c.
    rows = [
        ("a", "Menu\none\n Menu \r"),
        ("a", "two\n\nMenu"),
        ("a", "Menu"),
        ("a", None),
    ]
    rows += [
        ("b", "Menu\nMenu\nMenu"),
        ("b", "Menu"),
        ("b", "menu"),
        ("b", ""),
        ("c", "Menu"),
    ]
    pages_df = literal_table(
        spark, [(i, *row) for i, row in enumerate(rows)], _PAGES_SCHEMA
    )
    cleaned_df = drop_boilerplate_lines(pages_df, 0.5, 2)
    assert collect_column(cleaned_df, "text", "page_id") == [
        "one",
        "two\n",
        "",
        *(t for _, t in rows[3:]),
    ]
    assert collect_column(cleaned_df, "n_lines_dropped", "page_id") == [
        2,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    copies_preserved_df = drop_boilerplate_lines(pages_df, 0.5, 2, spare_copies=True)
    assert collect_column(copies_preserved_df, "text", "page_id")[:4] == [
        "one",
        "two\n",
        "Menu",
        None,
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_MEASURED_BYTES, 0])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "MAX_MEASURED_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def make_page(num_lines: int) -> str:
        return "\n".join(
            f"line {int(rng.paretovariate(0.4))}" for _ in range(num_lines)
        )

    hosts = ["hot", "hot", "hot", "b", "", None]
    rows = [
        (rng.choice([i, 7, None]), rng.choice(hosts), make_page(6)) for i in range(400)
    ]
    rows += [(1000, "b", "twin")] * 6 + [(1001, "hot", make_page(100_000))]
    pages_per_host = Counter(host for _, host, _ in rows)
    counts = Counter(
        (host, line) for _, host, text in rows for line in set(text.split("\n"))
    )
    boilerplate = {
        key
        for key, count in counts.items()
        if count >= 5 and count / pages_per_host[key[0]] > 0.05
    }
    expected = [
        "\n".join(x for x in text.split("\n") if (host, x) not in boilerplate)
        for _, host, text in rows
    ]
    pages_df = literal_table(
        spark,
        [(*row, i, "x") for i, row in enumerate(rows)],
        f"{_PAGES_SCHEMA}, dropped int, site string",
    )
    cleaned_df = drop_boilerplate_lines(pages_df)
    assert cleaned_df.columns == [*pages_df.columns, "n_lines_dropped"]
    assert collect_column(cleaned_df, "text", "dropped") == expected
    assert "SortMergeJoin" not in get_physical_plan(cleaned_df)
    assert ("hashpartitioning" in get_physical_plan(cleaned_df)) == (
        broadcast_bytes == 0
    )


def test_fully_removes_boilerplate_of_any_length(spark):
    lengths = [1, 2, 3, 4, 7, 8, 9, 65_536]
    rows = [
        (2 * n + copy, str(n), "\n".join([*map(str, range(n)), f"own {copy}"]))
        for n in lengths
        for copy in range(2)
    ]
    cleaned_df = drop_boilerplate_lines(
        literal_table(spark, rows, _PAGES_SCHEMA), 0.5, 2
    )
    assert collect_column(cleaned_df, "text", "page_id") == ["own 0", "own 1"] * len(
        lengths
    )


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    names = ["page", "site", "lines", "own", "kept", "hashes", "strides", "_key_hash"]
    schema = ", ".join(
        [_PAGES_SCHEMA, *(f"{name} int" for name in names), "n_lines_dropped string"]
    )
    pages_df = literal_table(
        spark, [(None, None, "Menu", *range(8), "old")] * 5, schema
    )
    cleaned_df = drop_boilerplate_lines(pages_df)
    assert cleaned_df.columns == pages_df.columns
    assert cleaned_df.collect() == [(None, None, "", *range(8), 1)] * 5


def test_rejects_zero_ratio(spark):
    with pytest.raises(ValueError):
        drop_boilerplate_lines(literal_table(spark, [], _PAGES_SCHEMA), 0)


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate_lines(literal_table(spark, [], _PAGES_SCHEMA)).collect() == []
    )
