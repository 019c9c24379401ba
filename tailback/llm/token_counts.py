"""Token counts per field or section that sum to the document's total.

Encoding sections separately produces different tokens than the model will see. Instead, each
document is encoded once, the tokens' character spans are joined to its sections, and an
attribution rule allocates the tokens that cross a boundary.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    instr,
    least,
    lit,
    make_valid_utf8,
    nullifzero,
    position,
    struct,
    substring_index,
)

from tailback.llm.rows import map_rows
from tailback.llm.tokenizer import ByteTokenizer

AttributionRule = Callable[[list[int]], dict[int, float]]

# Each rule maps a token's character overlap with the intervals it spans to a weight per interval.
ATTRIBUTION_RULES: dict[str, AttributionRule] = {
    "first": lambda overlaps: {0: 1.0},
    "last": lambda overlaps: {len(overlaps) - 1: 1.0},
    "largest": lambda overlaps: {overlaps.index(max(overlaps)): 1.0},
    "proportional": lambda overlaps: {
        i: n / sum(overlaps) for i, n in enumerate(overlaps)
    },
}

_COUNTS_SCHEMA = "doc_id bigint, section int, name string, n_chars bigint, n_tokens double, n_crossing bigint"


def attribute_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer: ByteTokenizer,
    rule: str = "largest",
) -> DataFrame:
    """Count each document's tokens by section, without a shuffle.

    ``sections`` is an array of ``name``, ``start`` and ``end``, in code points of ``text``. A token
    that crosses a boundary is attributed to the section of its ``first`` or ``last`` character, the
    section with the ``largest`` overlap (earliest on ties), or all in ``proportional`` shares.

    Returns ``doc_id``, ``section`` (the array index), ``name``, ``n_chars``, ``n_tokens`` and
    ``n_crossing``, the number of tokens only partly in the section. Text outside all sections, or a
    document without sections, gets a row with a null section and name. Sections are clipped to the
    text; where they overlap, the earliest start takes precedence. Null text and sections with a
    null bound are treated as empty. Each input row is counted in full and independently, regardless
    of its id. Other columns are ignored, and empty input produces no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"Unknown rule {rule!r}; choose one of {', '.join(ATTRIBUTION_RULES)}"
        )
    rule_fn = ATTRIBUTION_RULES[rule]

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, names, starts, ends in rows:
            names = names or []
            boundaries, section_indices = _split_into_intervals(
                starts or [], ends or [], len(text)
            )
            spans = tokenizer.spans(tokenizer.encode(text))
            totals = np.zeros((len(names) + 1, 3))
            np.add.at(
                totals, section_indices, _count_by_interval(*spans, boundaries, rule_fn)
            )
            *section_counts, unassigned_counts = [
                (int(c), n, int(x)) for c, n, x in totals.tolist()
            ]
            for section, (name, counts) in enumerate(zip(names, section_counts)):
                yield doc_id, section, name, *counts
            if any(unassigned_counts) or not names:
                yield doc_id, None, None, *unassigned_counts

    text = make_valid_utf8(coalesce("text", lit("")))
    with_sections = documents.select(
        "doc_id", text.alias("text"), sections.alias("sections")
    )
    flattened = with_sections.select(
        "doc_id", "text", "sections.name", "sections.start", "sections.end"
    )
    return map_rows(flattened, count_tokens, _COUNTS_SCHEMA)


def join_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields and return the text and its sections. Null fields are treated as empty."""
    values = [coalesce(value, lit("")) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        sections.append(_section_struct(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)


def split_sections(text: Column) -> Column:
    """Split text into ``title``, ``lead``, ``body`` and ``footer`` sections.

    The title is the first line, the lead the next sentence, and the footer the last line. Each
    section includes its trailing newline or space.
    """
    length = F.length(text)
    title_end = coalesce(nullifzero(instr(text, "\n")), length)
    body_end = greatest(title_end, length - F.length(substring_index(text, "\n", -1)))
    lead_end = least(body_end, nullifzero(position(lit(". "), text, title_end + 1)) + 1)
    return array(
        _section_struct("title", lit(0), title_end),
        _section_struct("lead", title_end, lead_end),
        _section_struct("body", lead_end, body_end),
        _section_struct("footer", body_end, length),
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _split_into_intervals(
    starts: Sequence, ends: Sequence, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split text into non-empty intervals and return their boundaries and section indices.

    Intervals outside all sections get the index ``len(starts)``.
    """
    boundaries, section_indices = [0], []

    def add_interval(end: int, section_index: int) -> None:
        if min(end, length) > boundaries[-1]:
            boundaries.append(min(end, length))
            section_indices.append(section_index)

    section_spans = enumerate(zip(starts, ends))
    for start, section, end in sorted(
        (a, i, b) for i, (a, b) in section_spans if None not in (a, b)
    ):
        add_interval(start, len(starts))
        add_interval(end, section)
    add_interval(length, len(starts))
    return np.array(boundaries), np.array(section_indices, np.intp)


def _count_by_interval(
    starts: np.ndarray,
    ends: np.ndarray,
    boundaries: np.ndarray,
    rule_fn: AttributionRule,
) -> np.ndarray:
    """Count characters, tokens and crossing tokens per interval. Input arrays must be sorted."""
    num_started = starts.searchsorted(boundaries)
    num_ended = ends.searchsorted(boundaries, side="right")
    counts = np.zeros((len(boundaries) - 1, 3))
    char_counts, token_counts, crossing_counts = counts.T
    char_counts += boundaries[1:] - boundaries[:-1]
    token_counts += np.maximum(num_ended[1:] - num_started[:-1], 0)
    crossing_tokens = {
        t
        for span in zip(num_ended.tolist(), num_started.tolist())
        for t in range(*span)
    }
    for token in sorted(crossing_tokens):
        start, end = starts[token], ends[token]
        first, stop = boundaries.searchsorted(
            start, side="right"
        ) - 1, boundaries.searchsorted(end)
        overlaps = [
            min(end, boundaries[i + 1]) - max(start, boundaries[i])
            for i in range(first, stop)
        ]
        crossing_counts[first:stop] += 1
        for offset, weight in rule_fn(overlaps).items():
            token_counts[first + offset] += weight
    return counts
