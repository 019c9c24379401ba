"""Format conversations as training text with a loss mask, and parse the formatted output."""

import hashlib
import itertools
import re
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, octet_length

from tailback.llm.rows import chunk_by_size, with_join_hint, map_rows
from tailback.llm.template_compiler import Template
from tailback.operators.joins import skew_join
from tailback.storage.scratch import materialize

PART_BYTES = 4 * 1024 * 1024

# Special tokens: the turn delimiters and an escaped line feed within a role.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LINE_FEED = "<|lf|>"

CHAT_MARKUP = r"""
{%- for message in messages -%}
    {{- turn_start ~ message.role | escape | replace('\n', line_feed) ~ '\n' -}}
    {%- if message.role == 'assistant' -%}
        {%- generation -%}
            {{- message.content | escape -}}
            {{- turn_end if learn_turn_end -}}
        {%- endgeneration -%}
        {{- turn_end if not learn_turn_end -}}
    {%- else -%}
        {{- message.content | escape ~ turn_end -}}
    {%- endif -%}
    {{- '\n' -}}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{- turn_start ~ 'assistant\n' -}}
{%- endif -%}
"""

_BYTES_PER_TURN = 256
_PART_SCHEMA = "turns_before bigint, whole boolean"
_FORMATTED_SCHEMA = "conv_id bigint, formatted string, loss_spans array<struct<start bigint, end bigint>>"
_PARSED_SCHEMA = (
    "conv_id bigint, turns array<struct<role string, text string>>, loss_text string, "
    "formatted_chars bigint"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def escape(text: str) -> str:
    r"""Escape special tokens by adding a backslash to every ``<|``, ``<\|``, ``<\\|`` and so on.

    The result contains no special tokens and other text is unchanged. :func:`unescape` reverses it.
    """
    return re.sub(r"<(\\*+\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*+\|)", r"<\1", text)


def compile_chat_template(
    source: str = CHAT_MARKUP,
    add_generation_prompt: bool = False,
    learn_turn_end: bool = False,
) -> Template:
    """Compile a template that may use the special tokens, both options and the ``escape`` filter.

    In the default template, ``add_generation_prompt`` opens a final assistant turn, and
    ``learn_turn_end`` includes the assistant's end-of-turn token in the loss spans.
    """
    constants = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "line_feed": LINE_FEED,
        "add_generation_prompt": add_generation_prompt,
        "learn_turn_end": learn_turn_end,
    }
    return Template(source, constants, {"escape": lambda text: escape(text or "")})


def format_conversations(
    turns: DataFrame, template: Template, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as conversations.

    The template receives ``messages``, each with ``role`` and ``content``. The output columns are
    ``conv_id``, ``formatted``, ``loss_spans`` (in code points), ``turns_before`` and ``whole``. A
    conversation of up to ``part_bytes`` produces one row. Longer ones are split at turn boundaries
    into parts of about that size and rendered in parallel; concatenating the parts in
    ``turns_before`` order gives the full text. A template that does not support
    :meth:`~Template.in_parts` needs all messages at once, so each conversation then produces one
    row and must fit in a single value.

    Rows are ordered by turn (nulls last), then role and text. Duplicate rows are separate turns.
    A null role or text is treated as empty, and rows with a null id form one conversation. No rows
    are dropped. Other columns are ignored, and empty input produces empty output.
    """
    render_part = template.in_parts("messages")

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _, total), block in itertools.groupby(rows, itemgetter(0, 1, 2)):
            offset = next(block)[3] if total else 0
            messages = ({"role": role, "content": text} for *_, role, text in block)
            if not total:
                yield conv_id, *template.render(messages=list(messages)), offset, True
                continue
            for part in chunk_by_size(messages, _size, part_bytes):
                yield conv_id, *render_part(part, offset, total), offset, len(
                    part
                ) == total
                offset += len(part)

    fields = [
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    ]
    turns = turns.selectExpr("conv_id", "turn", *fields)
    oversized = _find_long_conversations(turns, part_bytes).where(
        lit(render_part is not None)
    )
    return map_rows(
        _partition_by_block(turns, oversized),
        render,
        f"{_FORMATTED_SCHEMA}, {_PART_SCHEMA}",
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse each row of the default template's output using only its text and loss spans.

    Returns ``conv_id``, the completed ``turns``, the unescaped ``loss_text`` and
    ``formatted_chars``, and passes through ``turns_before`` and ``whole``.
    """

    def parse(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, text, spans, *part_fields in rows:
            turns = [_parse_turn(turn) for turn in text.split(f"{TURN_END}\n")[:-1]]
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            yield conv_id, turns, loss_text, len(text), *part_fields

    rows = formatted.select(
        "conv_id", "formatted", "loss_spans", "turns_before", "whole"
    )
    return map_rows(rows, parse, f"{_PARSED_SCHEMA}, {_PART_SCHEMA}")


def digest_conversations(parsed: DataFrame) -> DataFrame:
    """Compute the sizes and SHA-256 digests of each conversation's turns and loss text.

    A turn is hashed as its role and text, each followed by a line feed. Single-part conversations
    are hashed before the shuffle. Digests cannot be merged, so multi-part conversations are hashed
    incrementally in part order.
    """

    def hash_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (is_whole, conv_id), parts in itertools.groupby(rows, itemgetter(0, 1)):
            if is_whole:
                yield next(parts)[1:]
                continue
            turns_sha, loss_sha, sizes = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for _, _, n_turns, lines, loss_chars, loss_text, formatted_chars in parts:
                turns_sha.update(lines.encode())
                loss_sha.update(loss_text.encode())
                sizes = [
                    sum(pair)
                    for pair in zip(sizes, (n_turns, loss_chars, formatted_chars))
                ]
            yield conv_id, sizes[0], turns_sha.hexdigest(), sizes[
                1
            ], loss_sha.hexdigest(), sizes[2]

    lines = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    parts = parsed.selectExpr(
        "turns_before",
        "whole",
        "conv_id",
        "size(turns) AS n_turns",
        f"if(whole, sha2({lines}, 256), {lines}) AS said",
        "length(loss_text) AS loss_chars",
        "if(whole, sha2(loss_text, 256), loss_text) AS learnt",
        "formatted_chars",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turns_before"
    )
    return map_rows(sorted_parts.drop("turns_before"), hash_parts, _DIGEST_SCHEMA)


def _find_long_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Find conversations larger than ``part_bytes``.

    ``total`` is the row count, and ``width`` is the span of turn numbers in an average part.
    """
    size = F.sum(
        octet_length("role").cast("bigint") + octet_length("text") + _BYTES_PER_TURN
    )
    turn_span = F.max("turn").cast("double") - F.min("turn") + 1
    return (
        turns.groupBy("conv_id")
        .agg(count("*").alias("total"), size.alias("size"), turn_span.alias("extent"))
        .where(col("size") > part_bytes)
        .selectExpr(
            "conv_id", "total", f"greatest(extent * {part_bytes} / size, 1) AS width"
        )
    )


def _partition_by_block(turns: DataFrame, oversized: DataFrame) -> DataFrame:
    """Repartition and sort turns by block: a conversation, or a turn range of an oversized one.

    Each range starts with a header row whose ``before`` column counts the preceding turns.
    """
    block_keys = ["conv_id", "block", "total"]
    df = skew_join(
        turns, with_join_hint(materialize(oversized), lit(48)), ["conv_id"], "left"
    )
    df = df.withColumn("block", expr("floor(turn / width)"))
    running_total = "sum(count) OVER (PARTITION BY conv_id ORDER BY block NULLS LAST)"
    block_counts = df.where("total IS NOT NULL").groupBy(block_keys).count()
    headers = block_counts.selectExpr(*block_keys, f"{running_total} - count AS before")
    sort_keys = map(asc_nulls_last, [*block_keys, "before", "turn", "role", "text"])
    return (
        df.drop("width")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*block_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*block_keys, "before", "role", "text")
    )


def _size(message: dict[str, str]) -> int:
    return sum(len(value.encode()) for value in message.values()) + _BYTES_PER_TURN


def _parse_turn(turn: str) -> tuple[str, str]:
    if not turn.startswith(TURN_START):
        raise ValueError(f"A turn does not begin with {TURN_START}: {turn[:40]!r}")
    role, _, text = turn.removeprefix(TURN_START).partition("\n")
    return unescape(role.replace(LINE_FEED, "\n")), unescape(text)
