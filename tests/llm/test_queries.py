"""Tests for the corpus queries, run on the sample tables."""

import duckdb
import pytest

from gateline.llm import queries, sql
from gateline.sources.literals import literal_table
from tests.comparison import assert_results_equal, sorted_rows


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_overlap"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    assert_results_equal(getattr(queries, name)(spark, sample_dir), expected)


def test_toxicity_precision_on_held_out_documents(spark, larger_dir):
    labels = queries.read_table(spark, larger_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, larger_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predictions = held_out.select("predicted", "toxic").collect()
    flagged_labels = [toxic for predicted, toxic in predictions if predicted]
    assert flagged_labels and sum(flagged_labels) >= 0.9 * len(flagged_labels)


def test_removes_boilerplate_from_extracted_pages(spark, larger_dir):
    pages = queries.pages_without_boilerplate(spark, larger_dir).collect()
    assert len(pages) == queries.read_table(spark, larger_dir, "pages").count()
    assert not any("©" in page.text or "track(" in page.text for page in pages)
    assert all(page.text for page in pages)


def test_drops_article_line_matching_visible_site_boilerplate(spark, tmp_path):
    # Synthetic sites. Each has the line inside one article and its own markup outside five others.
    line = "Order the Mill Post today."
    visible_markup = {
        "footer.test": f"<footer><p>{line}</p></footer>",
        "advert.test": f"<div class=ad aria-hidden=true>{line}</div>",
        "menu.test": f"<nav><ul><li><a class=nav-link href=/order>{line}</a></ul></nav>",
        "button.test": f"<aside>{line} <button>Close</button></aside>",
    }
    invisible_markup = {
        "plain.test": "",
        "hidden.test": f"<div hidden><p>{line}</div><p><b style='display: none'>{line}</b>",
        "script.test": f"<script>{line}</script><template><p>{line}</template>",
    }
    rows, expected = [], []
    for host, markup in (visible_markup | invisible_markup).items():
        for day in range(6):
            article = f"On day {day}, the wheel turned, and the mill ground wheat."
            inside, outside = ("", markup) if day else (f"<p>{line}</p>", "")
            html = f"<body><article><p>{article}</p>{inside}</article>{outside}</body>"
            text = article if day or host in visible_markup else f"{article}\n\n{line}"
            expected.append(
                (len(rows), host, text, int(not day and host in visible_markup))
            )
            rows.append((len(rows), f"http://{host}/{day}", html))
    pages = literal_table(spark, rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    cleaned = sorted_rows(queries.pages_without_boilerplate(spark, str(tmp_path)))
    assert (
        sorted((i, host, text.strip(), n) for i, host, text, n in cleaned) == expected
    )
