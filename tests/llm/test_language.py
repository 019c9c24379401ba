import random
import zlib

import numpy as np
import pytest

from tailback.llm import plans
from tailback.llm.language import fit_languages, identify_languages, select_mixture
from tests.llm.corpora import frame, random_text, sample

LABELLED_SCHEMA = "lang string, text string"

# Three synthetic languages; the first two have overlapping alphabets.
ALPHABETS = {"north": "abcdefg", "south": "efghijk", "east": "абвгдеж"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 2000, letters))
        for lang, letters in ALPHABETS.items()
        for _ in "123"
    ]
    edge_case_rows = [(None, "abc"), ("north", None), ("digits", "123"), rows[0]]
    return fit_languages(frame(spark, rows + edge_case_rows, LABELLED_SCHEMA))


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)

    def make_text(**word_counts):
        return " ".join(
            random_text(rng, count, ALPHABETS[lang])
            for lang, count in word_counts.items()
        )

    rows = [
        (1, make_text(north=700, south=300)),
        (2, make_text(south=500, north=1)),
        (3, make_text(east=1)),
    ]
    rows.append((4, make_text(north=20_000, south=100_000)))
    mixed, mostly_south, short, long = sorted(
        identify_languages(frame(spark, rows), model).collect()
    )
    assert dict(mixed.mixture) == pytest.approx({"north": 0.7, "south": 0.3}, abs=0.03)
    assert (mixed.lang_pred, mixed.score) == mixed.mixture[0]
    assert (mostly_south.mixture, short.mixture) == ([("south", 1.0)], [("east", 1.0)])
    assert (long.lang_pred, long.score) == ("south", pytest.approx(5 / 6, abs=0.02))
    assert model.languages == ("east", "north", "south") and mixed.verdict == "extra"


def test_penalty_controls_number_of_selected_languages():
    likelihoods = np.array(
        [[0.98, 0.01, 0.01], [0.01, 0.98, 0.01], [0.01, 0.01, 0.98]], np.float32
    )
    counts = np.array([20, 80, 0])
    assert [
        language for language, _ in select_mixture(likelihoods, counts, penalty=1)
    ] == [1, 0]
    assert select_mixture(likelihoods, counts, penalty=50) == [(1, 1.0)]
    assert select_mixture(likelihoods[[0, 0]], counts, penalty=1) == [(0, 1.0)]


def test_marks_text_without_letters_undetermined_and_preserves_rows(spark, model):
    rows = [(1, None), (1, ""), (None, "12 + 3 … ½ 🙂"), (2, "漢"), (2, "漢")]
    result = identify_languages(frame(spark, rows), model).collect()
    assert [(row.lang_pred, row.score, row.mixture) for row in result[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert len(result) == 5 and result[3].lang_pred in ALPHABETS


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    untrained_model = fit_languages(frame(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(frame(spark, [(1, "abc")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(frame(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(
            frame(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA), max_languages=1
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(sample(sample_dir, "documents", "doc_id", "lang"))
    rows = plans.identify_document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 < row.score <= 1 for row in rows)
