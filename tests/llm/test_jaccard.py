import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tailback.llm import plans
from tailback.llm.jaccard import JaccardJoin, similarity_components
from tailback.llm.rows import to_text_bytes
from tailback.llm.shingles import ShingleOrderings, shingle_set
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    texts_by_id,
    frame,
    sample,
    with_edge_case_rows,
    random_words,
)
from tests.test_operators import reference_connected_components


def build_shingle_sets(rows, width=5):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return frozenset(tuple(words[start : start + width]) for start in starts)

    return {
        doc_id: extract_shingles(text) for doc_id, text in texts_by_id(rows).items()
    }


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    }
    scores = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def expected_components(shingle_sets, edges):
    component_ids = {
        node: component_id
        for node, component_id, _ in reference_connected_components(edges)
    }
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(rng):
    """Generate texts by editing earlier ones, so many pairs fall near any similarity threshold."""
    texts = [random_words(rng, length) for length in (3, 9, 30, 60, 60, 120)]
    for _ in range(250):
        words = list(rng.choice(texts))
        start = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[start : start + rng.randrange(4)] = random_words(rng, rng.randrange(4))
        texts.append(words)
    rng.shuffle(texts)
    return [
        (n, rng.choice([" ", "\n", " \t"]).join(words)) for n, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("width", "similarity"), [(5, Fraction(4, 5)), (2, Fraction(9, 10))]
)
def test_edges_and_components_match_brute_force(spark, width, similarity):
    rng = random.Random(width)
    long_document = random_words(rng, 30_000)
    boundary_rows = [
        (300, "a b c d e f g h"),
        (301, "A B C D E F G H i"),
        (302, "É\xa0x"),
        (303, "é\xa0x"),
    ]
    rows = [
        *generate_near_duplicates(rng),
        *boundary_rows,
        (304, " ".join(long_document)),
        (305, " ".join(long_document[900:])),
    ]
    rows = with_edge_case_rows(rows)
    shingle_sets = build_shingle_sets(rows, width)
    edges = brute_force_similar_pairs(shingle_sets, similarity)
    assert ((300, 301) in edges) == (width == 5) and (302, 303) not in edges

    join = JaccardJoin(frame(spark, rows), width, float(similarity))
    assert_same_rows(join.components(), expected_components(shingle_sets, edges))
    representative_ids = set(
        {
            shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
        }.values()
    )
    assert_same_rows(
        join.links(),
        [
            (*pair, score)
            for pair, score in edges.items()
            if representative_ids >= set(pair)
        ],
    )


def test_large_clusters_and_boilerplate_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = JaccardJoin._verified
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 100)
    texts = [
        base[: n % 150] + random_words(rng, 1) + base[n % 150 :] for n in range(1000)
    ]
    texts += [base] * 1000 + [boilerplate + random_words(rng, 18) for _ in range(1000)]

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components_df = similarity_components(frame(spark, enumerate(map(" ".join, texts))))
    assert_same_rows(
        components_df.drop("n_shingles"),
        [(n, 0 if n < 2000 else n) for n in range(3000)],
    )
    assert sum(candidate_counts) < 5000


def test_no_documents(spark):
    assert similarity_components(frame(spark, [])).isEmpty()


def test_sample_corpus_components_match_brute_force(spark, sample_dir):
    shingle_sets = build_shingle_sets(sample(sample_dir, "documents", "doc_id", "text"))
    expected = expected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets)
    )
    assert_same_rows(plans.find_near_duplicate_components(spark, sample_dir), expected)


def test_additional_orderings_prune_more_candidates_without_false_negatives(spark):
    rng = random.Random(4)
    orderings = ShingleOrderings(to_text_bytes(frame(spark, [])), 1, Fraction(4, 5))

    def check_prefix_filters(shared):
        words = random_words(rng, 200 - shared)
        a, b = (
            shingle_set(" ".join(doc_words).encode(), 1)
            for doc_words in (words[:100], words[-100:])
        )
        return [
            np.isin(orderings.prefix(a, n), orderings.prefix(b, n)).any()
            for n in range(3)
        ]

    assert np.all([check_prefix_filters(shared=89) for _ in range(200)])
    count_after_one, count_after_two, count_after_three = np.cumprod(
        [check_prefix_filters(shared=3) for _ in range(200)], axis=1
    ).sum(axis=0)
    assert count_after_one > 1.5 * count_after_two > 2.25 * count_after_three
