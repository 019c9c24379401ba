"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    size,
    sort_array,
    split,
    struct,
)

from tailback.llm.rows import with_join_hint, deduplicate_by_key
from tailback.operators.joins import skew_join
from tailback.storage.scratch import frees_scratch, materialize

WINDOW_LINES = 3

_HASH_COLUMNS = ["hash", "check"]
_RETAINED_LINES_SQL = """
    flatten(zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, size(lines)),
        (first, stop) -> slice(lines, first + 1, stop - first)))
"""


def remove_repeated_lines(
    documents: DataFrame, window: int = WINDOW_LINES
) -> DataFrame:
    """Remove every line covered by a sliding window of lines that duplicates an earlier window.

    Lines are split on line feeds and matched exactly using 128 bits of hash. "Earlier" means a
    smaller ``doc_id`` or an earlier position in the same document. Windows overlap and are computed
    on the original input. Whitespace-only windows are treated as formatting and ignored.

    Returns the input columns with the deduplicated ``text``, plus ``n_lines``, ``n_removed_lines``
    and ``removed_lines`` (half-open spans of zero-based line numbers), replacing any existing
    columns with those names. A null text stays null and has zero lines, a text shorter than the
    window is unchanged, and a text with all lines removed becomes empty. Null and duplicate ids are
    handled by :func:`~tailback.llm.rows.deduplicate_by_key`. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    documents = deduplicate_by_key(documents)
    spans = with_join_hint(
        _find_repeated_spans(documents, window), 32 * (1 + size("spans"))
    )
    with_spans = (
        documents.select("doc_id", struct("*").alias("row"))
        .join(spans, "doc_id", "left")
        .selectExpr(
            "row",
            r"split(row.text, '\n') AS lines",
            "coalesce(spans, array()) AS spans",
        )
    )
    output_exprs = {
        "text": rf"array_join({_RETAINED_LINES_SQL}, '\n')",
        "n_lines": "coalesce(array_size(lines), 0)",
        "n_removed_lines": "aggregate(spans, 0, (n, span) -> n + span.end - span.start)",
        "removed_lines": "spans",
    }
    row = col("row")
    for name, expr in output_exprs.items():
        row = row.withField(name, F.expr(expr))
    return with_spans.select(row.alias("row")).select("row.*")


@frees_scratch
def _find_repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """Merge each document's duplicate windows into ``spans``, shuffling hashes instead of text."""
    windows = materialize(_windows(documents, window))
    repeated = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(struct("doc_id", "start")).alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = skew_join(windows, repeated, _HASH_COLUMNS).where(
        "struct(doc_id, start) > earliest"
    )
    first_starts_sql = (
        f"filter(starts, (s, i) -> coalesce(s > get(starts, i - 1) + {window}, true))"
    )
    last_starts_sql = (
        f"filter(starts, (s, i) -> coalesce(get(starts, i + 1) > s + {window}, true))"
    )
    span_sql = f"(a, b) -> struct(a AS start, b + {window} AS end)"
    return (
        duplicates.groupBy("doc_id")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .selectExpr(
            "doc_id",
            f"zip_with({first_starts_sql}, {last_starts_sql}, {span_sql}) AS spans",
        )
    )


def _windows(documents: DataFrame, window: int) -> DataFrame:
    line_exprs = [f"lines[start + {offset}]" for offset in range(window)]
    starts_sql = (
        f"if(size(lines) >= {window}, sequence(0, size(lines) - {window}), NULL)"
    )
    return (
        documents.select("doc_id", split("text", "\n").alias("lines"))
        .selectExpr("doc_id", "lines", f"explode({starts_sql}) AS start")
        .where(" OR ".join(rf"{line} RLIKE r'\S'" for line in line_exprs))
        .selectExpr(
            "doc_id",
            "start",
            f"xxhash64({', '.join(line_exprs)}) AS hash",
            f"xxhash64(1, {', '.join(line_exprs)}) AS check",
        )
    )
