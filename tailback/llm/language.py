"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over byte 4-grams, and each document as a mixture of
them (following Lui, Lau and Baldwin, 2014). Expectation-maximisation (EM) estimates the mixture
weights, and a language is added only if it improves the log-likelihood by more than a penalty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from tailback.llm.rows import map_rows
from tailback.operators.computed import with_computed

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PENALTY = 4.0

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
_PRIOR_NGRAM_COUNT = 3
_TOLERANCE = 2e-3
_BLANK_NGRAM = int.from_bytes(b"    ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram distributions for a set of languages.

    ``likelihoods[i, b]`` is the probability that an n-gram of ``languages[i]`` hashes to ``b``.
    """

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def fit_languages(
    labelled: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. The
    model uses 1 MB per language regardless of corpus size. Raises ``ValueError`` if there are more
    than ``max_languages`` distinct labels.
    """
    texts = labelled.where("lang IS NOT NULL").select(
        "lang", col("text").cast("binary")
    )
    labels = sorted(
        row.lang for row in texts.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts_by_label: dict[str, np.ndarray] = {}
        for label, text in rows:
            if label not in counts_by_label:
                counts_by_label[label] = np.zeros(_BUCKETS, np.int64)
            np.add.at(counts_by_label[label], _hash_ngrams(text), 1)
        for label, bucket_counts in counts_by_label.items():
            buckets = np.flatnonzero(bucket_counts)
            yield labels.index(label) * _BUCKETS + buckets, bucket_counts[buckets]

    totals = (
        map_rows(texts, count_ngrams, "cell array<bigint>, n array<bigint>")
        .selectExpr("inline(arrays_zip(cell, n))")
        .groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(labels), _BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    nonempty = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(
        tuple(labels[i] for i in nonempty), _smooth_counts(counts[nonempty])
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = PENALTY,
    least_fit: float = 0.0,
) -> DataFrame:
    """Add each row's language ``mixture``, its dominant language ``lang_pred`` and a ``score``.

    Predictions depend only on the full ``text``, so null and duplicate ids have no effect. Existing
    columns with the output names are replaced. The score is the dominant language's mixture weight,
    with ties broken by label sort order. Each additional language must improve the log-likelihood
    by more than ``penalty * ln(1 + n-gram count)``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, the model is
    empty, or the fraction of the text explained by the mixture rather than by noise is below
    ``least_fit``.
    """
    languages = model.languages
    likelihoods = documents.sparkSession.sparkContext.broadcast(model.likelihoods)

    def predict(text: bytes | None) -> tuple:
        buckets, counts = np.unique(_hash_ngrams(text), return_counts=True)
        if not len(buckets) or not languages:
            return UNDETERMINED, 0.0, []
        doc_likelihoods = likelihoods.value.take(buckets, axis=1)
        selected = select_mixture(doc_likelihoods, counts, penalty)
        if (
            least_fit
            and _compute_mixture_fit(doc_likelihoods, counts, selected) < least_fit
        ):
            return UNDETERMINED, 0.0, []
        mixture = [(languages[language], weight) for language, weight in selected]
        return *mixture[0], mixture

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

    rows = documents.drop(*_PREDICTION_TYPE.names).select(struct("*").alias("row"))
    predictions = with_computed(
        rows, {"verdict": predict_batch(col("row.text").cast("binary"))}
    )
    return predictions.select("row.*", "verdict.*")


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> list[tuple[int, float]]:
    """Select a mixture and return its (language index, weight) pairs by descending weight.

    ``likelihoods`` has one row per language and one column per n-gram. Languages are ranked by
    fitting a mixture of all of them, then added greedily while the penalised likelihood of the
    refitted mixture improves.
    """
    total = int(counts.sum())
    frequencies = (counts / total).astype(np.float32)
    min_gain = penalty * math.log1p(total) / total
    monolingual_scores = np.log(likelihoods) @ frequencies
    selected, weights, score = (
        [int(monolingual_scores.argmax())],
        [1.0],
        monolingual_scores.max(),
    )
    full_weights = _estimate_mixture_weights(likelihoods, frequencies)
    for language in np.argsort(-full_weights, kind="stable").tolist():
        if language in selected or full_weights[language] * total < 1:
            continue
        trial_likelihoods = likelihoods[[*selected, language]]
        trial_weights = _estimate_mixture_weights(trial_likelihoods, frequencies)
        trial_score = np.log(trial_weights @ trial_likelihoods) @ frequencies
        if trial_score - score <= min_gain:
            break
        selected, weights, score = (
            [*selected, language],
            trial_weights.tolist(),
            trial_score,
        )
    mixture = [
        (language, weight / sum(weights)) for language, weight in zip(selected, weights)
    ]
    return sorted(mixture, key=lambda component: (-component[1], component[0]))


def _compute_mixture_fit(
    likelihoods: np.ndarray, counts: np.ndarray, mixture: list[tuple[int, float]]
) -> float:
    """Estimate the fraction of n-grams explained by the mixture rather than by uniform noise.

    A small pseudocount favours the mixture so that one unknown word does not mark a text as noise.
    """
    total = int(counts.sum())
    mixture_probs = sum(weight * likelihoods[language] for language, weight in mixture)
    with_noise = np.stack([mixture_probs, np.full_like(mixture_probs, 1 / _BUCKETS)])
    explained = float(
        _estimate_mixture_weights(with_noise, (counts / total).astype(np.float32))[0]
    )
    return (explained * total + _PRIOR_NGRAM_COUNT) / (total + _PRIOR_NGRAM_COUNT)


def _estimate_mixture_weights(
    likelihoods: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Estimate mixture weights by running expectation-maximisation until convergence."""
    weights = np.full(len(likelihoods), 1 / len(likelihoods), np.float32)
    while True:
        updated = weights * (likelihoods @ (frequencies / (weights @ likelihoods)))
        if (updated - weights).max() < _TOLERANCE:
            return updated
        weights = updated


def _hash_ngrams(content: bytes | None) -> np.ndarray:
    """Hash each 4-gram to a bucket after lowercasing and replacing ASCII non-letters with spaces."""
    text = (content or b"").decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    normalised = f" {text.lower()}  ".encode().translate(_LETTERS_ONLY)
    ngrams = np.ndarray(len(normalised) - 3, "<u4", normalised, strides=1).copy()
    return (ngrams[ngrams != _BLANK_NGRAM] * np.uint32(0x9E3779B1)) >> (
        32 - _BUCKET_BITS
    )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to probabilities, interpolated with a background distribution.

    All languages share the background, so unseen n-grams do not favour any of them.
    """
    probs = counts / counts.sum(axis=1, keepdims=True)
    background = probs.sum(axis=0) / max(len(probs), 1) + 1 / _BUCKETS
    return (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * background / 2
