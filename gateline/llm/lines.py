"""Remove boilerplate: lines that appear on too many pages of the same site.

Texts are scanned twice, once to count lines and once to drop them. In between, each site's
boilerplate is aggregated into one sorted array of hashes. The array does not grow with the site:
each line in it appears on more than ``max_ratio`` of the pages, so it holds fewer lines than
``1 / max_ratio`` average pages do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.llm.scratch import TempTableStore, store
from gateline.operators.lookup import LookupTable, join_low_cardinality


def drop_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = 0.05,
    min_pages: int = 5,
    *,
    counted_in: DataFrame | None = None,
    spare_copies: bool = False,
    site: str = "host",
    text: str = "text",
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their site's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all of
    their text. Lines are split on ``\\n`` and trimmed for comparison. A line counts once per page,
    but every occurrence is removed. Blank lines are kept. With ``spare_copies``, a page that would
    lose every line is left unchanged: it duplicates other pages, and document deduplication will
    keep one of them.

    If the texts are extracts, pass the full pages as ``counted_in``, one row per page with the same
    site and text columns. Line and page counts are then computed from that DataFrame.

    Every row is returned with its cleaned text, which may be empty, and ``n_lines_dropped``. An
    existing column of that name is overwritten and all others are preserved. A null text stays null
    and counts as a page. Pages with a null site are grouped as one site. Duplicate rows count as
    separate pages. Texts may be of any length, and the input may be empty.
    """
    if max_ratio <= 0:
        raise ValueError(
            "The ratio must be positive, since it bounds a site's boilerplate."
        )
    page_without_text = F.struct("*").withField(text, F.lit(""))
    keyed_pages = pages.select(F.xxhash64(site), text, page_without_text).toDF(
        "site", "text", "page"
    )
    reference_pages = keyed_pages
    if counted_in is not None:
        reference_pages = counted_in.select(F.xxhash64(site), text).toDF("site", "text")
    boilerplate = _find_boilerplate_lines(reference_pages, max_ratio, min_pages)
    # If there are too many sites to broadcast, use a hash join to avoid sorting the texts.
    site_lookup = LookupTable.of_stored(keyed_pages, boilerplate, "site").hashed()

    def should_keep_line(_: Column, index: Column) -> Column:
        return ~_sorted_array_contains(
            F.get("own", index), F.col("hashes"), F.col("strides")
        )

    filtered_pages = (
        site_lookup.join(keyed_pages, ["site"], "left")
        .withColumn("lines", F.when(F.col("hashes").isNotNull(), F.split("text", "\n")))
        .withColumn(
            "own", F.transform("lines", lambda line: F.xxhash64(_trim_line(line)))
        )
        .withColumn("kept", F.filter("lines", should_keep_line))
    )
    n_dropped = F.size("lines") - F.size("kept")
    should_update = n_dropped > 0
    if spare_copies:
        should_update &= F.exists("kept", lambda line: _trim_line(line) != "")
    page = (
        F.col("page")
        .withField(
            text,
            F.when(should_update, F.array_join("kept", "\n")).otherwise(F.col("text")),
        )
        .withField("n_lines_dropped", F.when(should_update, n_dropped).otherwise(0))
    )
    return filtered_pages.select(page.alias("page")).select("page.*")


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return sorted line ``hashes`` and binary search ``strides`` per ``site`` with boilerplate."""
    distinct_lines = F.array_distinct(F.transform(F.split("text", "\n"), _trim_line))
    frequent_lines = (
        pages.select(
            "site", F.explode(F.array_remove(distinct_lines, "")).alias("content")
        )
        .groupBy("site", F.xxhash64("content").alias("line"))
        .count()
        .filter(F.col("count") >= min_pages)
    )
    exponents = F.sequence(F.length(F.bin(F.size("hashes"))) - 1, F.lit(0))
    with TempTableStore(pages.sparkSession, "lines") as temp_store:
        page_counts = temp_store.store(
            pages.groupBy("site").agg(F.count("*").alias("n_pages"))
        )
        return store(
            join_low_cardinality(
                temp_store.store(frequent_lines), page_counts, ["site"]
            )
            .filter(F.col("count") / F.col("n_pages") > max_ratio)
            .groupBy("site")
            .agg(F.sort_array(F.collect_list("line")).alias("hashes"))
            .withColumn(
                "strides", F.transform(exponents, lambda n: F.pow(2, n).cast("int"))
            ),
            "boilerplate",
        )


def _sorted_array_contains(
    value: Column, sorted_array: Column, strides: Column
) -> Column:
    """Binary search a sorted array, using descending powers of two as strides.

    Using ``array_contains`` instead would be quadratic on long pages.
    """

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.get(sorted_array, F.aggregate(strides, F.lit(0), advance)) == value


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))
