"""Format conversations with any chat template and locate each turn in the output.

A template is treated as a black-box function from turns to text. It is called on successively
longer prefixes of a conversation, and the text each call appends is that turn's span. If an output
does not start with the previous output, the template has rewritten history.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    nvl,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starboard.llm.tasks import ensure_library_shipped
from starboard.operators.ordering import number_rows
from starboard.operators.skew import SALT_COLUMN, HotKeys

TURNS_PER_PART = 128

# Substituted for a turn's text to locate it in the output. Digits are unaffected by escaping.
_PLACEHOLDER = "9041736528"
_ROWS_PER_BATCH = 256

_FORMATTED_SCHEMA = """
    conv_id long, part long, text string, rewrites_history boolean,
    spans array<struct<
        role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean
    >>
"""
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""


class Turn(NamedTuple):
    """A single conversation turn: the speaker's role and the message text."""

    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn and its text in the rendered output, in code points, end exclusive."""

    role: str
    start: int | None = None
    end: int | None = None
    text_start: int | None = None
    text_end: int | None = None
    in_loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template: ``escape`` escapes each turn's special tokens, then ``render`` formats them.

    ``turnwise`` declares that the output equals the concatenation of individually rendered turns.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[Turn], Turn] = Turn._make
    turnwise: bool = False


def _render_chatml(turns: Sequence[Turn]) -> str:
    return "".join([f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns])


def _escape_chatml(turn: Turn) -> Turn:
    """URL-encode the role and reversibly escape ``<|`` by adding a backslash before the pipe."""
    return Turn(quote(turn.role), re.sub(r"<(\\*)\|", r"<\\\1|", turn.text))


def unescape_chatml(text: str) -> str:
    """Reverse the text escaping applied by ``CHATML``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse text rendered by ``CHATML`` back into the original turns."""
    matches = re.findall(
        r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL
    )
    return [Turn(unquote(role), unescape_chatml(text)) for role, text in matches]


CHATML = Template(_render_chatml, _escape_chatml, turnwise=True)


def _locate_text(
    rendered: str, with_placeholder: str, start: int
) -> tuple[int, int] | tuple[None, None]:
    """Locate the last turn's text by comparing against a rendering that uses the placeholder."""
    prefix, placeholder, suffix = with_placeholder.rpartition(_PLACEHOLDER)
    text_start = len(prefix)
    text_end = len(rendered) - len(suffix)
    if (
        placeholder
        and start <= text_start <= text_end
        and rendered.startswith(prefix)
        and rendered.endswith(suffix)
    ):
        return text_start, text_end
    return None, None


def render_incrementally(
    turns: Sequence[Turn],
    template: Template = CHATML,
    loss_roles: Sequence[str] = ("assistant",),
) -> tuple[str, bool, list[Span]]:
    """Return the formatted text, whether the template rewrote history, and each turn's span.

    A rewrite invalidates the spans of the affected turns and the start offset of the turn that
    triggered it. Those offsets are set to None, and text that cannot be located is excluded from
    the loss. Any preamble the template emits is included in the first turn's span.
    """
    escaped = [template.escape(turn) for turn in turns]
    previous, rewrites_history, spans = "", False, []
    for index, turn in enumerate(turns):
        history, current = escaped[:index], escaped[index]
        rendered = template.render([*history, current])
        start = len(previous)
        if not rendered.startswith(previous):
            rewrites_history, start = True, None
            spans = [
                (
                    span
                    if span.end and rendered.startswith(previous[: span.end])
                    else Span(span.role)
                )
                for span in spans
            ]
        with_placeholder = template.render([*history, Turn(current.role, _PLACEHOLDER)])
        text_start, text_end = _locate_text(rendered, with_placeholder, start or 0)
        in_loss = turn.role in loss_roles and text_start is not None
        spans.append(
            Span(turn.role, start, len(rendered), text_start, text_end, in_loss)
        )
        previous = rendered
    return previous, rewrites_history, spans


def _chunk_conversations(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Group each conversation into ordered lists of up to ``turns_per_part`` turns (None: no limit).

    Regular conversations are numbered with a window function, whose shuffle the aggregation reuses.
    Conversations with hot keys are sorted and numbered across multiple tasks to avoid skew.
    """
    order_cols = [asc_nulls_last("turn"), "role", "text"]

    def group_into_parts(numbered_df: DataFrame) -> DataFrame:
        part = (
            lit(0) if turns_per_part is None else floor(col("place") / turns_per_part)
        )
        sorted_turns = sort_array(collect_list(struct("place", "role", "text")))
        return (
            numbered_df.withColumn("part", part)
            .groupBy("conv_id", "part")
            .agg(sorted_turns.alias("turns"))
        )

    hot_keys = HotKeys.find(turns, ["conv_id"])
    turn_index = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_cols))
        .cast("long")
        - 1
    )
    parts = group_into_parts(
        turns.where(~hot_keys.is_hot()).withColumn("place", turn_index)
    )
    if not hot_keys.pieces:
        return parts
    hot_df = number_rows(
        hot_keys.split(turns.where(hot_keys.is_hot())),
        ["conv_id", *order_cols, SALT_COLUMN],
        "number",
    )
    offsets_df = hot_df.groupBy(col("conv_id").alias("hot_id")).agg(
        F.min("number").alias("first")
    )
    hot_df = hot_df.join(
        broadcast(offsets_df), col("conv_id").eqNullSafe(col("hot_id"))
    )
    return parts.unionByName(
        group_into_parts(hot_df.withColumn("place", col("number") - col("first")))
    )


def _map_rows(
    df: DataFrame, map_fn: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``map_fn`` in small Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map_fn(
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return ensure_library_shipped(df).mapInArrow(map_partition, schema)


def format_conversations(
    turns: DataFrame,
    template: Template = CHATML,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, the formatted ``text``, ``rewrites_history`` and the per-turn
    ``spans``. The loss mask selects the text of spans marked ``in_loss``. No turns are dropped.

    A template may depend on any earlier turn, so each conversation is rendered whole, as part 0, in
    time quadratic in its turn count. Only ``turnwise`` templates, which need no history, allow it
    to be split into parts of up to ``turns_per_part`` turns, which bounds row size and cost.

    Turns are sorted by ``turn`` (nulls last), then role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """

    def format_parts(parts: Iterator[dict]) -> Iterator[tuple]:
        for part in parts:
            part_turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
            yield part["conv_id"], part["part"], *render_incrementally(
                part_turns, template, loss_roles
            )

    cleaned_cols = [
        make_valid_utf8(nvl(name, lit(""))).alias(name) for name in ("role", "text")
    ]
    turns = turns.select(col("conv_id").cast("long"), "turn", *cleaned_cols)
    parts = _chunk_conversations(turns, turns_per_part if template.turnwise else None)
    return _map_rows(parts, format_parts, _FORMATTED_SCHEMA)


def _compute_digests(parts: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        rewrites_history = False
        for part in conv_parts:
            for turn in parse_chatml(part["text"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in filter(itemgetter("in_loss"), part["spans"]):
                loss_text = unescape_chatml(
                    part["text"][span["text_start"] : span["text_end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
            rewrites_history |= part["rewrites_history"]
        digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        yield conv_id, n_turns, *digests, formatted_chars, rewrites_history


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of ``CHATML`` output to verify formatting is lossless.

    ``turns_sha256`` covers each turn's role and text as parsed from the output, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss.
    SHA-256 is sequential, so all parts of a conversation are streamed through one task in order.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(sorted_df, _compute_digests, _DIGEST_SCHEMA)
