"""Render rows of chat turns as training text with a loss mask.

Each conversation is streamed into parts of bounded length, so it never has to fit in memory.
Conversations too long for one task are range-partitioned by turn. Most produce a single part.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gateline.llm import arrays
from gateline.llm.columns import group_key, null_to_empty
from gateline.llm.templates import Template, compile_template
from gateline.operators.lookup import find_hot_keys
from gateline.operators.ordering import with_range_buckets, with_running_total

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_RENDERED_SCHEMA = "formatted string, loss_spans array<array<long>>"
_DIGEST_SCHEMA = """digest struct<
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long>"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see ``templates``) with its constants and reserved control strings.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string, matched case-insensitively. ``unescape`` reverses this.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text."""
        return self._escaped_after.sub(r"\g<0>\\", text)

    @cached_property
    def _escaped_after(self) -> re.Pattern:
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]), re.IGNORECASE)


def unescape(text: str) -> str:
    """Restore a role or text escaped by ``ChatFormat.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCTION_FORMAT = ChatFormat(
    """
    {{- bos_token }}
    {%- for message in messages %}
        {%- if message.role == 'user' %}
            {{- '[INST]' + message.content + '[/INST]' }}
        {%- else %}
            {{- '[ROLE]' + message.role + '[/ROLE]' }}
            {%- if message.role == 'assistant' %}
                {%- generation %}{{ message.content }}{% endgeneration %}
            {%- else %}
                {{- message.content }}
            {%- endif %}
            {{- eos_token }}
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}[ROLE]assistant[/ROLE]{% endif -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    *,
    part_chars: int = 1 << 20,
    spread_above: int = 1 << 16,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with a chat template.

    Returns one row per part with ``conv_id``, ``first_turn`` (zero-based index of the part's first
    turn), ``n_turns``, ``is_last``, ``formatted`` and ``loss_spans`` (the half-open code point
    ranges in ``formatted`` that the template marks as generated). Concatenating a conversation's
    parts in ``first_turn`` order gives its full text. A part ends once its length reaches
    ``part_chars``, but a single turn is never split, regardless of its length.

    Turns are sorted by number, nulls last, with ties broken by role and text. Null roles and texts
    are treated as empty strings. Duplicate rows are kept as separate turns. Rows with a null ID
    form one conversation. Other columns are ignored, and empty input produces empty output.

    Args:
        spread_above: Skew threshold. A conversation with more turns than both this value and the
            average per task is split across tasks. Its parts also end at partition boundaries.
    """
    template = compile_template(chat_format.template, chat_format.constants)
    turns = turns.select(
        group_key("conv_id").alias("key"),
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    if hot_keys := find_hot_keys(turns, "key", spread_above):
        is_hot = F.col("key").isin(hot_keys)
        indexed_df = _index_turns_by_conversation(turns.where(~is_hot)).union(
            _index_turns_by_range(turns.where(is_hot))
        )
    else:
        indexed_df = _index_turns_by_conversation(turns)
    render = partial(
        _render_parts, template=template, escape=chat_format.escape, size=part_chars
    )
    output_ddl = f"first_turn long, n_turns long, is_last boolean, {_RENDERED_SCHEMA}"
    return _map_partitions(indexed_df, "text", render, output_ddl)


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Compute digests of ``INSTRUCTION_FORMAT`` conversations by parsing their formatted text.

    Used to verify that formatting is lossless. Returns, per ``conv_id``: ``n_turns``,
    ``turns_sha256`` (over each role and text followed by a newline), ``loss_chars`` and
    ``loss_sha256`` (over the unescaped text under the loss mask) and ``formatted_chars``.
    Single-part conversations are hashed before the shuffle. Hashing is order-dependent, so each
    multi-part conversation is streamed through a single task.
    """
    partial_df = _map_partitions(
        parts,
        "formatted",
        _digest_complete_conversations,
        f"first_turn long, {_RENDERED_SCHEMA}, {_DIGEST_SCHEMA}",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(
        sorted_df, "formatted", _digest_remaining_conversations, _DIGEST_SCHEMA
    ).select("conv_id", "digest.*")


def _index_turns_by_conversation(turns: DataFrame) -> DataFrame:
    """Add the turn index (``place``) and turn count (``length``), partitioning by conversation."""
    ordered_window = Window.partitionBy("key").orderBy(*_TURN_SORT_COLUMNS)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turn_index = F.row_number().over(ordered_window).cast("long") - 1
    turn_count = F.count("*").over(full_window)
    return turns.select(
        "conv_id", turn_index.alias("place"), turn_count.alias("length"), "role", "text"
    )


def _index_turns_by_range(turns: DataFrame) -> DataFrame:
    """Add ``place`` and ``length`` to skewed conversations using range buckets.

    The source partition ID breaks ties, so even duplicate turns can be split across buckets.
    """
    turns = turns.withColumn("origin", F.spark_partition_id())
    bucketed_df = with_range_buckets(turns, ["key", *_TURN_SORT_COLUMNS, "origin"])
    totals_df = with_running_total(
        bucketed_df, ["key"], F.struct(*_TURN_SORT_COLUMNS), F.col("block"), F.lit(1)
    )
    turn_index = F.col("weight_before")
    turn_count = F.col("weight_total")
    return totals_df.select(
        "conv_id", turn_index.alias("place"), turn_count.alias("length"), "role", "text"
    )


class _ConversationPart:
    """Accumulates consecutive rendered turns of one conversation."""

    def __init__(self, conv_id: Any, first_turn: int):
        self.conv_id = conv_id
        self.first_turn = first_turn
        self.n_turns = 0
        self.texts = []
        self.spans = []
        self.length = 0
        self.is_last = False

    def continues_with(self, turn: dict) -> bool:
        return (turn["conv_id"], turn["place"]) == (
            self.conv_id,
            self.first_turn + self.n_turns,
        )

    def add_turn(self, segments: list[tuple[str, bool]], is_last: bool) -> None:
        self.n_turns, self.is_last = self.n_turns + 1, is_last
        for text, is_generated in segments:
            if is_generated and text:
                self.spans.append((self.length, self.length + len(text)))
            self.texts.append(text)
            self.length += len(text)

    def row(self) -> tuple:
        text = "".join(self.texts)
        spans = arrays.merge_spans(self.spans)
        return self.conv_id, self.first_turn, self.n_turns, self.is_last, text, spans


def _render_parts(
    turns: Iterable[dict], template: Template, escape: Callable, size: int
) -> Iterator[tuple]:
    part = None
    for turn in turns:
        if part and (part.length >= size or not part.continues_with(turn)):
            yield part.row()
            part = None
        part = part or _ConversationPart(turn["conv_id"], turn["place"])
        context = {
            "role": escape(turn["role"]),
            "content": escape(turn["text"]),
            "index0": turn["place"],
            "index": turn["place"] + 1,
            "length": turn["length"],
            "first": turn["place"] == 0,
            "last": turn["place"] + 1 == turn["length"],
        }
        segments = []
        if context["first"]:
            template.opening(context, segments)
        template.turn(context, segments)
        if context["last"]:
            template.closing(context, segments)
        part.add_turn(segments, context["last"])
    if part:
        yield part.row()


def _digest_complete_conversations(parts: Iterable[dict]) -> Iterator[tuple]:
    """Replace the text of each single-part conversation with its digest."""
    for part in parts:
        if part["first_turn"] == 0 and part["is_last"]:
            yield part["conv_id"], 0, None, None, _compute_digest([part])
        else:
            yield part["conv_id"], part["first_turn"], part["formatted"], part[
                "loss_spans"
            ], None


def _digest_remaining_conversations(parts: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        first_part = next(conv_parts)
        yield conv_id, first_part["digest"] or _compute_digest(
            chain([first_part], conv_parts)
        )


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for match in _INSTRUCTION_TURN_PATTERN.finditer(part["formatted"]):
            role, text = (
                ("user", match[1]) if match[1] is not None else (match[2], match[3])
            )
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            n_turns += 1
        for start, stop in part["loss_spans"]:
            text = unescape(part["formatted"][start:stop])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _map_partitions(
    df: DataFrame, widest_col: str, transform, output_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``.

    ``transform`` must yield tuples of ``conv_id`` followed by the columns in ``output_ddl``.
    """
    schema = StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {output_ddl}"
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.iter_batch_slices(batch[widest_col])
        )
        results, buffered_size = [], 0
        for result in transform(row for chunk in chunks for row in chunk.to_pylist()):
            results.append(result)
            buffered_size += sum(
                len(value) if isinstance(value, str) else 8 for value in result
            )
            if buffered_size >= arrays.STRETCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))
                results, buffered_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(transform_batches, schema)
