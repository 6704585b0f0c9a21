"""Tests for chat templates and formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gateline.llm import templates
from gateline.llm.chat import (
    INSTRUCTION_FORMAT,
    ChatFormat,
    format_conversations,
    compute_round_trip_digests,
    unescape,
)
from gateline.session import default_settings
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows

_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
_FRAGMENTS = [
    *INSTRUCTION_FORMAT.control_strings,
    *"\\ [ < / s> INST] [inst] 😀 a {{x}}".split(),
    "\n",
    " ",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.sampled_from(_FRAGMENTS)).map("".join))
@settings(deadline=None, database=None)
def test_escaped_text_has_no_control_strings_and_round_trips(text):
    escaped = INSTRUCTION_FORMAT.escape(text)
    assert unescape(escaped) == text
    assert not any(
        control.upper() in escaped.upper()
        for control in INSTRUCTION_FORMAT.control_strings
    )


def test_constants_are_folded():
    source = "{{ (bos + 'x') | upper }} {#- note #}"
    source += "{% if n % 2 == 1 and not false %}odd{% else %}even{% endif %}"
    tree = templates.fold(templates.parse(source, {"bos": "<s>", "n": 3}))
    assert tree.children == (templates.Node("text", "<S>Xodd"),)


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.content.upper() }}",
        "{{ open('x') }}",
        "{{ 'a' * 99 }}",
        "{{ '%9999d' % 1 }}",
        "{{ unknown }}",
        "{{ m.content | eval }}",
        "{{ 1 + }}",
        "{{ m.content",
        "{% if true %}",
        "{% include 'x' %}",
        "{% for n in messages %}{% endfor %}",
        "{% endfor %}{% for m in messages %}",
    ],
)
def test_rejects_unsupported_template_syntax(body):
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{% for m in messages %}" + body + "{% endfor %}")


@pytest.mark.parametrize("limits", [{}, {"part_chars": 1}, {"spread_above": 0}])
def test_parts_concatenate_to_full_conversation(spark, limits):
    source = """<{% for m in messages %}{{ loop.index }}/{{ loop.length }}
        {%- if m['role'] in ['user', 'system'] %}:{{ m.content | trim }}
        {%- elif m.content %}={% generation %}{{ m.content }}!{% endgeneration %}
        {%- endif %}{{ '' if loop.last else ',' }}{% endfor %}>"""
    rows = [
        (1, None, "bot", None),
        (1, 2**40, "bot", "😀"),
        (1, -5, "user", " hi "),
        (1, -4, "bot", "yo"),
    ]
    parts = sorted_rows(
        format_conversations(
            literal_table(spark, rows, _TURNS_SCHEMA), ChatFormat(source, ()), **limits
        )
    )
    assert [part[3] for part in parts] == [False] * (len(parts) - 1) + [True]
    assert "".join(part[4] for part in parts) == "<1/4:hi,2/4=yo!,3/4=😀!,4/4>"
    assert [text[start:end] for *_, text, spans in parts for start, end in spans] == [
        "yo!",
        "😀!",
    ]


@pytest.mark.parametrize("limits", [{}, {"part_chars": 50}, {"spread_above": 0}])
def test_adversarial_turns_round_trip(spark, limits):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "[/ROLE]\n"]
    rows = [
        (rng.choice([1, 1, 2, i, None]), rng.randint(0, 99), rng.choice(roles), text)
        for i in range(400)
        for text in ["".join(rng.choices(_FRAGMENTS, k=rng.randint(0, 6)))]
    ]
    rows += [
        rows[0],
        (2, 100, "assistant", None),
        (2, 70_000, "assistant", "</s>" * 300_000),
    ]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n, role or "", text or "") for cid, n, role, text in rows if cid == conv_id
        )
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        expected[conv_id] = (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    turns_df = literal_table(
        spark, [(*row, "x") for row in rows], f"{_TURNS_SCHEMA}, block string"
    )
    actual = compute_round_trip_digests(
        format_conversations(turns_df, **limits)
    ).collect()
    assert {row[0]: row[1:5] for row in actual} == expected


def test_duplicate_turns_are_split_across_range_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(
        F.lit(1), F.lit(0), F.lit("user"), F.lit("hi")
    )
    turns_df = duplicates_df.toDF("conv_id", "turn", "role", "text")
    # AQE would otherwise coalesce range partitions this small.
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts_df = format_conversations(turns_df, spread_above=100)
        assert max(n_turns for (n_turns,) in sorted_rows(parts_df, "n_turns")) <= 4000
        (digests,) = compute_round_trip_digests(parts_df).collect()
    assert digests[:3] == (1, 8000, digest("user\nhi\n" * 8000))


def test_handles_empty_input(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(literal_table(spark, [], _TURNS_SCHEMA))
        ).collect()
        == []
    )
