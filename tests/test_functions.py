"""Test column expressions against Python's built-in string and date functions."""

import re
from datetime import datetime, timedelta
from itertools import product
from string import Template

import pytest
from pyspark.sql import functions as F

from gateline.functions import text, times
from gateline.functions.columns import rounded_percent
from gateline.sources.literals import literal_table
from tests.awkward import INVALID_TIMESTAMPS
from tests.comparison import sorted_rows

WHITESPACE_SAMPLES = [
    "".join(chars)
    for chars in product(["", " ", "\t", "\u00a0", "\n", "É", "b"], repeat=4)
]
WHITESPACE_SAMPLES += [text.WHITESPACE_CHARS, "\u200b", " " * 5000 + "x" + " " * 5000]


def apply_column_function(spark, function, values: list) -> dict:
    df = literal_table(spark, [(value,) for value in values], "value string")
    return dict(sorted_rows(df.select("value", function("value").alias("result"))))


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.stripped, str.strip),
        (text.tokens, str.split),
        (text.is_blank, lambda value: not value.strip()),
        (text.normalized, lambda value: " ".join(value.lower().split())),
    ],
)
def test_text_functions_handle_unicode_whitespace(spark, function, expected):
    results = apply_column_function(spark, function, [*WHITESPACE_SAMPLES, None])
    assert results == {None: None} | {
        value: expected(value) for value in WHITESPACE_SAMPLES
    }


def test_title_case_matches_str_title(spark):
    names = [
        "mary-ann",
        "o'ba-LU2x",
        "ops@example",
        "ÉLOÏSE",
        "ñu_ñu",
        "a  b",
        "ΟΔΟΣ",
        "",
        "42",
    ]
    assert apply_column_function(spark, text.title_case, names) == {
        name: name.title() for name in names
    }


@pytest.mark.parametrize("name", ["Ann", "$$ $NAME \\1 ${NAME}"])
def test_fill_template_substitutes_in_single_pass(spark, name):
    parts = ["$", "$$", "NAME", "{NAME}", "{name}", "{", "_", "é", "\n"]
    bodies = ["".join(combination) for combination in product(parts, repeat=4)]
    rendered = apply_column_function(
        spark, lambda body: text.fill_template(body, "NAME", F.lit(name)), bodies
    )
    assert rendered == {
        body: Template(body).safe_substitute(NAME=name) for body in bodies
    }


@pytest.mark.parametrize(
    "time_format, pattern",
    [
        (times.STANDARD, "%Y-%m-%d %H:%M:%S"),
        (times.SLASHED, "%m/%d/%Y %H:%M"),
        (times.DATE_ONLY, "%Y-%m-%d"),
    ],
)
def test_parses_only_valid_timestamps_in_exact_format(spark, time_format, pattern):
    def parse_strict(value: str) -> datetime | None:
        try:
            parsed = datetime.strptime(value.strip(), pattern)
        except ValueError:
            return None
        return parsed if parsed.strftime(pattern) == value.strip() else None

    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(1582, 10, 10),
    ]
    formatted = [ts.strftime(pattern) for ts in timestamps]
    mistyped = [
        value[:index] + typo + value[index + 1 :]
        for value in formatted
        for index in range(len(value) + 1)
        for typo in ("", "9", " ", "Z", "+", ".")
    ]
    inputs = [
        *formatted,
        *mistyped,
        *(f"\u00a0{v}\n" for v in formatted),
        *filter(None, INVALID_TIMESTAMPS),
    ]
    assert apply_column_function(spark, time_format.read, inputs) == {
        value: parse_strict(value) for value in inputs
    }


@pytest.mark.parametrize("time_format", times.FORMATS.values(), ids=times.FORMATS)
def test_formatted_date_matches_format_regex(time_format):
    date_str = time_format.day_text.format(datetime(2024, 3, 5))
    assert any(
        re.fullmatch(time_format.shape, date_str + suffix)
        for suffix in ("", " 10:00", " 10:00:00")
    )


def test_local_timestamps_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 0, 30) + timedelta(hours=hours) for hours in range(24)
    ]
    df = literal_table(
        spark, [(ts,) for ts in timestamps], "moment timestamp_ntz"
    ).select(
        times.seconds_between(times.timestamp_literal(timestamps[0]), "moment"),
        times.hour_start("moment"),
        times.shift("moment"),
    )
    shifts = [2] * 6 + [0] * 8 + [1] * 8 + [2] * 2
    assert sorted_rows(df) == [
        (3600 * ts.hour, ts.replace(minute=0), shifts[ts.hour]) for ts in timestamps
    ]


def test_rounded_percent_divides_first_and_rounds_half_to_even(spark):
    pairs = [(part, whole) for whole in range(1, 201) for part in range(whole + 1)]
    df = literal_table(spark, pairs, "part bigint, whole bigint")
    percents = sorted_rows(df.withColumn("percent", rounded_percent(df.part, df.whole)))
    assert percents == [
        (part, whole, round(part / whole * 100)) for part, whole in sorted(pairs)
    ]
    assert {(1, 8, 12), (3, 8, 38), (23, 40, 57)} <= set(percents)
