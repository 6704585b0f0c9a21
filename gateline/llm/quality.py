"""Quality filtering with fixed rules, then robust outlier detection per language and source.

Implemented entirely in Spark SQL. Text statistics are computed within each row, so words are never
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.llm.columns import WORD_PATTERN, group_key, null_to_empty
from gateline.llm.robust import with_robust_distance
from gateline.llm.scratch import store

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"


def text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str, text: str = "text"
) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts, which are all 0 for null text.

    - ``n_words``: words, split on ASCII whitespace; ``word_chars``: code points in those words.
    - ``n_symbols``: characters that appear in ``SYMBOLS``.
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any trigram that occurs at least twice.
    """
    content, words, lines, trigrams = map(F.col, ("content", "words", "lines", "runs"))
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))

    def build_trigram(word: Column, position: Column) -> Column:
        trigram_text = F.concat_ws(
            " ", word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.struct(trigram_text.alias("spelling"), position.alias("at"))

    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_text, next_text = (
            F.get(trigrams, index + offset)["spelling"] for offset in (-1, 1)
        )
        return (trigram["spelling"] == prev_text) | (trigram["spelling"] == next_text)

    repeated_positions = F.transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(content, F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
    }
    return (
        docs.select(
            F.struct(*passthrough_cols).alias("carried"),
            null_to_empty(text).alias("content"),
        )
        .withColumns(
            {
                "words": F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0),
                "lines": F.filter(
                    F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        # Sort trigrams by their text so that duplicates are adjacent.
        .withColumn(
            "runs",
            F.sort_array(F.transform(F.slice(words, 1, n_trigrams), build_trigram)),
        )
        .select(
            "carried.*",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    *,
    min_words: int = 50,
    max_repeat_pct: int = 50,
    max_distance: float = 5.0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the id, ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the fixed rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_pct`` percent of them are in repeated trigrams. The remaining texts are compared
    within their group and rejected if their robust Mahalanobis ``distance`` exceeds
    ``max_distance``. A threshold of 5 rejects about 1 in 7,000 normally distributed vectors. If a
    group is too small to fit, its last grouping column is dropped, which by default falls back to
    the language. If that group is also too small, the distance is null and only the fixed rules
    apply.

    A null language or source is treated as a regular group value. Null or empty text fails.
    Duplicate rows are all returned, with the same result. Texts are never truncated, and values
    exactly at a threshold pass. Ids may be null, other columns are ignored, and empty input
    produces empty output.
    """
    group_keys = {
        f"group_{n}": group_key(*group_cols[:n]) for n in range(len(group_cols), 0, -1)
    }
    passthrough_cols = F.col(doc_id).alias("id"), *(
        key.alias(name) for name, key in group_keys.items()
    )
    stats_df = store(
        text_statistics(docs, *passthrough_cols, text=text), "text-statistics"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * n_words
    )
    # Log and square-root transforms make the skewed counts and ratios roughly normal. Each feature
    # is paired with a minimum standard deviation, because most clean texts have no symbols or
    # repeats at all, and a single duplicate line should not make a short text an outlier.
    features = [
        (F.log(n_words), 0.5),
        (F.log(F.col("word_chars") / n_words), 0.05),
        (F.sqrt(F.col("n_symbols") / n_words), 0.06),
        (F.sqrt(F.col("n_dup_lines") / F.col("n_lines")), 0.17),
        (F.sqrt(F.col("n_repeat_words") / n_words), 0.15),
    ]
    scored_df = with_robust_distance(
        stats_df, list(group_keys), features, ~base_failed & (n_words > 0)
    )
    is_kept = ~base_failed & F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    flag_cols = base_failed.alias("base_failed"), is_kept.alias("kept")
    return scored_df.select(
        F.col("id").alias(doc_id), *STATISTICS, *flag_cols, "distance"
    )
