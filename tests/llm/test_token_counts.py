import itertools
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tailback.llm import plans
from tailback.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    join_fields,
    split_sections,
)
from tailback.llm.tokenizer import ByteTokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import frame, random_text, sample

EDGE_CASE_CHARACTERS = " \n\t\r\x00\x1c\x85\xa0's1é漢🙂<|>"
SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, parts array<struct<name string, start int, end int>>"
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text(st.sampled_from(EDGE_CASE_CHARACTERS) | st.characters(max_codepoint=0x24F))
)
def test_ids_and_spans_match_reference_tokenizer(tokenizer, encode, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == encode(text).ids
    assert list(zip(*tokenizer.spans(ids))) == encode(text).offsets


@pytest.mark.parametrize("unit", ["a", " ", "<|endoftext|> "])
def test_encodes_very_long_words_and_special_token_strings(tokenizer, encode, unit):
    assert (
        tokenizer.encode(unit * 20_000 + "x").tolist()
        == encode(unit * 20_000 + "x").ids
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    ("rule", "left", "right"),
    [
        ("first", 2, 0),
        ("last", 1, 1),
        ("largest", 1, 1),
        ("proportional", 4 / 3, 2 / 3),
    ],
)
def test_token_spanning_sections_follows_attribution_rule(
    spark, tokenizer, rule, left, right
):
    docs_df = frame(
        spark,
        [(1, "Hello world", [("left", 0, 7), ("right", 7, 11)])],
        SECTIONED_DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        attribute_tokens(docs_df, col("parts"), tokenizer, rule),
        [(1, 0, "left", 7, float(left), 1), (1, 1, "right", 4, float(right), 1)],
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_sections_match_per_character_reference(spark, tokenizer, encode, rule):
    rng = random.Random(3)
    rows = []
    expected = Counter()
    for doc_id in range(150):
        text = random_text(rng, rng.randrange(8), "thea 漢🙂")
        bounds = [None, *range(-2, len(text) + 3)]
        sections = [
            ("part", *rng.choices(bounds, k=2)) for _ in range(rng.randrange(6))
        ]
        rows.append((doc_id, text, sections))
        spans = sorted(
            (a, i, b) for i, (_, a, b) in enumerate(sections) if None not in (a, b)
        )
        section_ids = [
            next((i for a, i, b in spans if a <= pos < b), None)
            for pos in range(len(text))
        ]
        for start, end in encode(text).offsets:
            runs = [
                (section_id, len(list(run)))
                for section_id, run in itertools.groupby(section_ids[start:end])
            ]
            for run_index, weight in ATTRIBUTION_RULES[rule](
                [length for _, length in runs]
            ).items():
                expected[doc_id, runs[run_index][0]] += weight
    counts_df = attribute_tokens(
        frame(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("parts"), tokenizer, rule
    )
    assert {
        row[:2]: row.n_tokens for row in counts_df.collect() if row.n_tokens
    } == pytest.approx(expected)


def test_counts_field_tokens_in_concatenated_text(spark, tokenizer):
    schema = "doc_id bigint, q string, hint string, a string"
    records_df = frame(spark, [(1, "Why", None, "Just so")], schema)
    text, sections = join_fields(
        {name: col(name) for name in ("q", "hint", "a")}, separator=" "
    )
    counts_df = attribute_tokens(
        records_df.withColumn("text", text), sections, tokenizer
    )
    assert_same_rows(
        counts_df.select("name", "n_chars", "n_tokens"),
        [("q", 3, 1.0), ("hint", 0, 0.0), ("a", 7, 2.0), (None, 2, 1.0)],
    )


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer):
    rows = [(None, None, None), (1, "", [None]), *[(2, "word " * 100_000, [])] * 2]
    assert_same_rows(
        attribute_tokens(
            frame(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("parts"), tokenizer
        ),
        [
            (None, None, None, 0, 0.0, 0),
            (1, 0, None, 0, 0.0, 0),
            *[(2, None, None, 500_000, 100_001.0, 0)] * 2,
        ],
    )
    assert attribute_tokens(
        frame(spark, []), split_sections(col("text")), tokenizer
    ).isEmpty()


def test_split_sections_covers_entire_text(spark):
    texts = ["Title\nFirst one. Second.\nEnd", "Only. A line", "Two\nlines. Here"]
    end_offsets = (
        frame(spark, enumerate(texts))
        .select(split_sections(col("text"))["end"])
        .collect()
    )
    assert [row[0] for row in end_offsets] == [
        [6, 17, 25, 28],
        [12, 12, 12, 12],
        [4, 4, 4, 15],
    ]


def test_sample_corpus_section_counts_sum_to_document_totals(spark, sample_dir, encode):
    counts_df = plans.count_section_tokens(spark, sample_dir)
    totals_df = counts_df.groupBy("doc_id").sum("n_chars", "n_tokens")
    documents = sample(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        totals_df,
        [(doc_id, len(text), len(encode(text))) for doc_id, text in documents],
    )
