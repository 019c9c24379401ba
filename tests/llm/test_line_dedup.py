import random
import re

import pytest

from tailback.llm import plans
from tailback.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import texts_by_id, frame, sample, with_edge_case_rows


def reference_line_dedup(rows, window=3):
    seen, results = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                removed_indices.update(range(start, start + window))
            seen.add(window_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id] = (
            None if text is None else deduped_text,
            len(lines),
            len(removed_indices),
        )
    return results


def collect_results(df):
    return {
        row.doc_id: (row.text, row.n_lines, row.n_removed_lines) for row in df.collect()
    }


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = {1: "a b c d", 2: "x a b c d y b c d", 3: "a b", 4: "a b c", 5: "z z z z z"}
    rows = [(doc_id, text.replace(" ", "\n")) for doc_id, text in texts.items()]
    result = remove_repeated_lines(frame(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["a\nb\nc\nd", "x\ny", "a\nb", "", "z"]
    assert [row.removed_lines for row in result] == [
        [],
        [(1, 5), (6, 9)],
        [],
        [(0, 3)],
        [(1, 5)],
    ]
    assert {(row.lines, row.spans, row.row) for row in result} == {("extra",) * 3}


@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_and_edge_cases_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["", " ", "a", "b", "ab", "é", "a\r", "c", "d"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(200)]
    rows += [
        (500, "\n".join(str(n % 30_000) for n in range(40_000))),
        (501, "x" * 1_000_000),
    ]
    rows = with_edge_case_rows(rows)
    assert collect_results(
        remove_repeated_lines(frame(spark, rows), window)
    ) == reference_line_dedup(rows, window)


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample_dir, capsys):
    result_df = plans.deduplicate_lines(spark, sample_dir)
    documents = sample(sample_dir, "documents", "doc_id", "text")
    assert collect_results(result_df) == reference_line_dedup(documents)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(frame(spark, [])).isEmpty()
