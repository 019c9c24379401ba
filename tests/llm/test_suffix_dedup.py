import hashlib
import json
import random
import re

import numpy as np
import pytest

from tailback.llm import plans
from tailback.llm.rows import to_text_bytes
from tailback.llm.suffix_array import SuffixArrays
from tailback.llm.suffix_dedup import SuffixIndex, remove_spans, remove_repeated_strings
from tests.compare import assert_same_rows
from tests.failures import run_with_injected_failures
from tests.llm.corpora import (
    texts_by_id,
    frame,
    random_text,
    sample,
    with_edge_case_rows,
)


def reference_substring_dedup(rows, size=50):
    seen, results = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        content = (text or "").encode()
        substrings = [
            content[start : start + size] for start in range(len(content) - size + 1)
        ]
        is_duplicate = np.zeros(len(content), bool)
        for start, substring in enumerate(substrings):
            if substring in seen:
                is_duplicate[start : start + size] = True
        seen.update(substrings)
        spans = [
            match.span() for match in re.finditer(b"\x01+", is_duplicate.tobytes())
        ]
        results[doc_id] = (
            len(content),
            spans,
            np.frombuffer(content, np.uint8)[~is_duplicate].tobytes(),
        )
    return results


def collect_results(df):
    return {row.doc_id: (row.n_bytes, row.removed, row.kept) for row in df.collect()}


def generate_overlapping_texts(rng, n_docs):
    """Generate documents that interleave random slices of shared sources with random words."""
    sources = [
        random_text(rng, 60),
        random_text(rng, 60, "ab"),
        "\0" * 200,
        "ha" * 100,
        random_text(rng, 12),
    ]

    def make_passage():
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][: rng.randrange(130)] + random_text(
            rng, 1
        )

    return [
        (n - 9, "".join(make_passage() for _ in range(rng.randrange(5))))
        for n in range(n_docs)
    ]


def test_minimum_match_length_is_50_bytes(spark):
    shared = random_text(random.Random(1), 30, "abcdefgh")
    rows = [
        (1, f"{shared}|{shared}"),
        (2, f"<{shared[:49]}>"),
        (3, f"[{shared[10:60]}]{shared[70:120]}{shared[:50]}"),
        (4, "x" * 30),
        (5, "x" * 30),
        (6, "x" * 60),
    ]
    result = collect_results(remove_repeated_strings(frame(spark, rows), batches=1))
    assert result.pop(3) == (152, [(1, 51), (52, 152)], b"[]")
    assert result == {n: (len(text), [], text.encode()) for n, text in rows if n != 3}


def test_overlapping_long_and_edge_case_texts_match_reference(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 50_000)
    long_rows = [
        (400, long_text),
        (401, long_text[100_000:] + "a" * 9000),
        (402, "a" * 70),
    ]
    rows = generate_overlapping_texts(rng, 300)[9:] + long_rows
    rows = with_edge_case_rows(rows)
    result_df = remove_repeated_strings(frame(spark, rows), batches=3)
    assert collect_results(result_df) == reference_substring_dedup(rows)


@pytest.mark.parametrize(("size", "crowd"), [(50, 3), (21, 12)])
def test_merges_equal_size_levels_across_restarts_and_failures(
    spark, tmp_path, size, crowd
):
    rows = generate_overlapping_texts(random.Random(size), 250)
    level_history = []
    texts_df = to_text_bytes(frame(spark, rows))
    index = SuffixIndex(spark, str(tmp_path), 3, size, crowd)
    for batch_id in range(5):
        if batch_id == 4:
            assert len(list(tmp_path.glob("level-*"))) == 1
            index = SuffixIndex(spark, str(tmp_path), shards=99)
        batch_df = texts_df.where(f"(doc_id + 9) div 50 = {batch_id}")
        if batch_id == 1:
            assert run_with_injected_failures(lambda: index.add(batch_df)) == 1
        else:
            index.add(batch_df)
        level_history.append(index.level_sizes)
    assert level_history == [[1], [2], [2, 1], [4], [4, 1]]

    expected = reference_substring_dedup(rows, size)
    assert collect_results(remove_spans(texts_df, index.repeats())) == expected
    last_batch_spans = {
        doc_id: spans
        for doc_id, (_, spans, _) in expected.items()
        if spans and doc_id > 190
    }
    assert dict(index.repeats(from_batch=4).collect()) == last_batch_spans
    with pytest.raises(ValueError, match="already holds"):
        index.add(texts_df)


def test_sorted_run_shuffle_size_is_under_three_times_input_size(spark, tmp_path):
    rng = random.Random(3)
    rows = [(doc_id, random_text(rng, 500)) for doc_id in range(60)]
    runs_df = SuffixIndex(spark, str(tmp_path), 4)._sorted_runs(
        to_text_bytes(frame(spark, rows))
    )
    [shuffle_bytes] = runs_df.selectExpr("sum(length(run))").first()
    assert shuffle_bytes < 3 * sum(len(text.encode()) for _, text in rows)


def test_merges_compressed_and_uncompressed_runs_in_one_shard(spark, tmp_path):
    long_text = random_text(random.Random(4), 2000)
    rows = with_edge_case_rows(
        [(1, long_text), (2, long_text[300:420]), (3, "\0" * 55), (4, "\0" * 50)]
    )
    texts_df = to_text_bytes(frame(spark, rows))
    index = SuffixIndex(spark, str(tmp_path), 1)
    runs_df = index._sorted_runs(texts_df).where("run IS NOT NULL")
    assert {run.compressed for run in runs_df.collect()} == {True, False}
    index.add(texts_df)
    assert collect_results(
        remove_spans(texts_df, index.repeats())
    ) == reference_substring_dedup(rows)


def test_new_index_samples_fewer_entries_than_plain_minimizers(spark, tmp_path):
    parts = [(1, 0, random_text(random.Random(5), 20_000).encode())]
    spaced_seed_entries = SuffixIndex(spark, str(tmp_path), 1)._arrays.sample(parts)
    assert len(spaced_seed_entries) < 0.92 * len(SuffixArrays(50).sample(parts))


@pytest.mark.parametrize("size", [10, 21, 27, 50, 255])
def test_spaced_seed_depends_only_on_window_content(size):
    arrays = SuffixArrays(size, spaced_seeds=True)
    text = "".join(
        text for _, text in generate_overlapping_texts(random.Random(size), 20)
    ).encode()
    entries = arrays.sample([(1, 0, text)])
    per_window_positions = [
        arrays.sample([(1, start, text[start : start + size])])["position"].item()
        for start in range(len(text) - size + 1)
    ]
    assert (
        np.repeat(entries["position"], entries["windows"]).tolist()
        == per_window_positions
    )


def test_legacy_index_resumes_without_spaced_seeds(spark, tmp_path):
    state = dict(
        shards=1, match_bytes=50, crowd=256, last_id=None, levels=[], findings=[]
    )
    (tmp_path / "states").mkdir()
    (tmp_path / "states/0000000000.json").write_text(json.dumps(state))
    assert not SuffixIndex(spark, str(tmp_path), 1)._arrays.spaced_seeds


def test_handles_empty_input(spark):
    assert remove_repeated_strings(frame(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir):
    results = reference_substring_dedup(
        sample(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in results.items()
    ]
    assert_same_rows(plans.deduplicate_substrings(spark, sample_dir), expected)
