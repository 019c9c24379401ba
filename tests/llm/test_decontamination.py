import random
import re

import pytest

from tailback.llm import plans
from tailback.llm.decontamination import (
    drop_contaminated,
    find_passages,
    flag_contamination,
)
from tailback.llm.rows import BROADCAST_BYTES
from tests.llm.corpora import frame, random_text, sample, with_edge_case_rows

ITEM_SCHEMA = "item_id bigint, text string"

# The benchmark questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. If {} then carries {} apples home for {}, "
    "how far has {} walked with the {} apples in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 12, "Bob", "Alice", 12
)
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Zoë", "4.5", "km", "Omar", "Zoë", "seven", "Omar", "Zoë", "seven"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 1, "km", "Ben", "Cy", 2, "Dee", "Eve", 9
)
SHORT_QUESTION = "which of these rivers runs through the oldest city"
NUMERIC_QUESTION = "continue " + " ".join(map(str, range(20)))
BENCHMARK = [
    *enumerate(
        [ORIGINAL_QUESTION, SHORT_QUESTION, NUMERIC_QUESTION, "too short", None, ""], 1
    ),
    (None, "x"),
]


def join_numbers(*numbers):
    return " ".join(map(str, numbers))


def test_substituted_values_are_flagged_only_if_slots_are_consistent(spark):
    rows = list(
        enumerate(
            [
                ORIGINAL_QUESTION,
                RENAMED_QUESTION,
                INCONSISTENT_QUESTION,
                f"{RENAMED_QUESTION} {ORIGINAL_QUESTION.replace('12', '5')}",
            ]
        )
    )
    passages_df = find_passages(
        frame(spark, rows), frame(spark, BENCHMARK * 2, ITEM_SCHEMA)
    )
    exact, renamed, inconsistent, *concatenated = passages_df.orderBy(
        "doc_id", "start"
    ).collect()
    assert (exact.start, exact.end, exact.item_ids, exact.changed_slots) == (
        0,
        31,
        [1],
        0,
    )
    assert (renamed.matched_tokens, renamed.changed_slots, renamed.consistency) == (
        31,
        5,
        1.0,
    )
    assert (inconsistent.matched_tokens, inconsistent.consistency) == (31, 0.6)
    assert [row.leaked for row in (exact, renamed, inconsistent)] == [True, True, False]
    assert [(row.start, row.leaked) for row in concatenated] == [(0, True), (31, True)]


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_perturbed_copies_are_flagged_and_clean_texts_are_not(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tailback.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    contaminated_texts = [
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.title(),
        ORIGINAL_QUESTION.lower().replace("12", "8"),
        ORIGINAL_QUESTION.replace(" ", " |\n"),
        ORIGINAL_QUESTION.replace("carries", "happily brings"),
        " ".join(ORIGINAL_QUESTION.split()[5:18]),
        f"{random_text(rng, 100_000)} {RENAMED_QUESTION}",
        SHORT_QUESTION,
        NUMERIC_QUESTION,
    ]
    clean_texts = [
        " ".join(ORIGINAL_QUESTION.split()[5:17]),
        "continue " + " ".join(map(str, range(50, 70))),
        "too short",
        INCONSISTENT_QUESTION,
    ]
    texts = [
        f"{random_text(rng, 9)} {text} {random_text(rng, 9)}"
        for text in contaminated_texts + clean_texts
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    flags = flag_contamination(
        frame(spark, rows), frame(spark, BENCHMARK, ITEM_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in flags) == sorted(
        {row[0] for row in rows} - {None}
    )
    assert {row.doc_id for row in flags if row.contaminated} == set(
        range(len(contaminated_texts))
    )


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_every_item_that_shares_a_template_is_checked(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tailback.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    question_variant = QUESTION_TEMPLATE.format(
        "Ida", 7, "miles", "Jo", "Kim", 8, "Lou", "Max", 4
    )
    documents_df = frame(spark, [(1, question_variant), (2, RENAMED_QUESTION)])
    items = [(1, ORIGINAL_QUESTION), (2, INCONSISTENT_QUESTION), (3, RENAMED_QUESTION)]
    benchmark_df = frame(spark, items, ITEM_SCHEMA)
    assert drop_contaminated(documents_df, benchmark_df).isEmpty()
    leaked_passages = (
        find_passages(documents_df, benchmark_df)
        .where("leaked")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.changed_slots) for row in leaked_passages] == [
        ([2], 9),
        ([1, 3], 0),
    ]

    benchmark_with_excerpt_df = frame(
        spark, [*items, (4, " ".join(ORIGINAL_QUESTION.split()[:10]))], ITEM_SCHEMA
    )
    flags = flag_contamination(documents_df, benchmark_with_excerpt_df).collect()
    assert sorted(flags) == [(1, True, 31, [2, 4]), (2, True, 31, [1, 3, 4])]


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_slot_heavy_items_are_flagged_but_plain_number_lists_are_not(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tailback.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    # These questions are synthetic test data.
    race_template = (
        "Tom ran {} km in {} minutes and Ann ran {} km in {} minutes. Who ran faster?"
    )
    sort_template = "sort these numbers by size: {}"
    mean_template = "find the mean of {} and round it down"
    convert_template = "Convert {} km {} meters to miles and feet"
    items = [
        race_template.format(5, 20, 3, 15),
        sort_template.format(join_numbers(*range(30))),
        convert_template.format(5, 300),
    ]
    items += [mean_template.format(join_numbers(*range(100, 110))), NUMERIC_QUESTION]
    contaminated_texts = [
        race_template.format(6, 25, 4, 18),
        sort_template.format(join_numbers(*range(200, 230))),
        convert_template.format(7, 250),
        mean_template.format(join_numbers(*range(100, 105), 77, *range(105, 110))),
    ]
    clean_texts = [
        "Tom ran 6 km in 6 minutes and Tom ran 6 km in 6 minutes. Who ran faster?",
        "continue " + join_numbers(*range(50, 90)),
        join_numbers(*range(8), *range(50, 70)),
    ]
    documents = list(enumerate(contaminated_texts + clean_texts))
    benchmark = list(enumerate(items))
    flags_df = flag_contamination(
        frame(spark, documents), frame(spark, benchmark, ITEM_SCHEMA)
    )
    flagged_rows = flags_df.where("contaminated").drop("contaminated").collect()
    assert sorted(flagged_rows) == [
        (0, 18, [0]),
        (1, 35, [1]),
        (2, 9, [2]),
        (3, 19, [3]),
    ]


def test_long_number_lists_do_not_split_or_merge_matches(spark):
    # These items are synthetic test data.
    def make_comparison(first_number):
        left, right = (
            join_numbers(*range(start, start + 9))
            for start in (first_number, first_number + 20)
        )
        return f"{left} is smaller in sum than {right}"

    rows = [
        (1, NUMERIC_QUESTION.replace(" 10 ", " and 10 ")),
        (2, f"{make_comparison(200)} {make_comparison(300)}"),
    ]
    race_template = "{} ran {} km {} meters in {} hours {} minutes {}. " * 2
    rows.append(
        (3, "7. " + race_template.format("Ida", *range(20, 25), "Jo", *range(30, 35)))
    )
    items = [
        NUMERIC_QUESTION,
        make_comparison(100),
        race_template.format("Tom", *range(5), "Ann", *range(5, 10)),
    ]
    benchmark_df = frame(spark, list(enumerate(items, 1)), ITEM_SCHEMA)
    flags = flag_contamination(frame(spark, rows), benchmark_df).collect()
    assert sorted(flags) == [(1, True, 21, [1]), (2, True, 46, [2]), (3, True, 24, [3])]


def test_sample_corpus_flags_match_13_gram_overlap(spark, sample_dir, capsys):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *[extract_ngrams(text) for (text,) in sample(sample_dir, "benchmark", "text")]
    )
    documents = sample(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in documents
    }
    flags_df = plans.detect_benchmark_contamination(spark, sample_dir)
    assert any(expected.values())
    assert dict(flags_df.select("doc_id", "contaminated").collect()) == expected
    flags_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_tables(spark):
    documents_df = frame(spark, [(1, ORIGINAL_QUESTION)])
    assert (
        drop_contaminated(documents_df, frame(spark, [], ITEM_SCHEMA)).collect()
        == documents_df.collect()
    )
    assert flag_contamination(
        frame(spark, []), frame(spark, BENCHMARK, ITEM_SCHEMA)
    ).isEmpty()
