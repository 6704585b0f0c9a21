"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _build_ngrams_sql(table: str, key: str, word_pattern: str, width: int) -> str:
    """Build SQL that selects each row's distinct ``width``-word n-grams as ``spelling``.

    A non-empty text with fewer than ``width`` words yields one n-gram containing all of them.
    """
    return f"""
    SELECT DISTINCT {key}, least(len(words), {width}) AS width,
        array_to_string(words[first:first + {width - 1}], ' ') AS spelling
    FROM (SELECT {key}, regexp_extract_all({_LOWERED}, '{word_pattern}') AS words FROM {table}),
        unnest(generate_series(1, greatest(len(words) - {width - 1}, 1))) AS runs(first)
    WHERE len(words) > 0"""


_SPACED_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
shingles AS MATERIALIZED ({_build_ngrams_sql("documents", "doc_id", _SPACED_WORD, 5)}),
sizes AS MATERIALIZED (
    SELECT doc_id, count(spelling) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (spelling) GROUP BY 1, 2),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2"""

BENCHMARK_OVERLAP = f"""
WITH windows AS MATERIALIZED ({_build_ngrams_sql("benchmark", "item_id", _PLAIN_WORD, 10)}),
texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '{_PLAIN_WORD}') AS words FROM documents),
runs AS (
    SELECT doc_id, width, unnest(firsts) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN firsts]) AS spelling
    FROM texts, (SELECT DISTINCT width FROM windows),
        (SELECT generate_series(1, len(words) - width + 1) AS firsts)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM runs JOIN windows USING (width, spelling), unnest(range(first, first + width)) AS hit(word)
    GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""
