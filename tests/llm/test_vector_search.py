import math
import random
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tailback.llm import plans, vector_search
from tailback.llm.vector_search import (
    build_vector_index,
    search_vector_index,
    quantize_embedding,
)
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import frame

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k, exclude_own_id):
    results = []
    for query_id, query in queries.items():
        scores = [
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if not (exclude_own_id and vec_id == query_id)
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


@pytest.mark.parametrize(
    ("bits", "k", "exclude_own_id"), [(1, 5, True), (3, 1, False), (8, 900, True)]
)
def test_search_is_exact_for_coarse_and_fine_quantization(
    spark, tmp_path, bits, k, exclude_own_id
):
    rng = random.Random(bits)
    vectors = {n: [rng.randint(-9, 9) for _ in range(6)] for n in range(-100, 300)}
    vectors |= {n: [5, 5, 5, 0, 0, 0] for n in range(300, 500)}
    vectors |= {
        500: [0] * 6,
        510: [],
        520: [3, -1],
        530: [2**62, 1, 0],
        540: [-(2**40) - 1] * 6,
    }
    edge_case_rows = [
        (None, [1] * 6),
        (600, None),
        (610, [1, None]),
        (0, vectors[0]),
        (0, None),
    ]
    vectors_df = frame(spark, [*vectors.items(), *edge_case_rows], VECTOR_SCHEMA)
    build_vector_index(vectors_df, str(tmp_path), bits, values_per_block=1200)
    result_df = search_vector_index(
        vectors_df.where("vec_id % 10 = 0"), str(tmp_path), k, exclude_own_id
    )
    queries = {n: vector for n, vector in vectors.items() if n % 10 == 0}
    assert_same_rows(result_df, brute_force_top_k(queries, vectors, k, exclude_own_id))


def test_preserves_top_k_and_tie_breaking_across_stripe_blocks(spark, tmp_path):
    rng = random.Random(4)
    index_dir = f"{tmp_path}/index[1]"
    vectors = {n: [rng.randint(-2, 2) for _ in range(3)] for n in range(-500, 1500)}
    vectors |= {n: [2, 2, 2] for n in range(1500, 2500)}
    vectors_df = frame(spark, vectors.items(), VECTOR_SCHEMA)
    build_vector_index(vectors_df, index_dir, bits=2, values_per_block=30)
    result_df = search_vector_index(
        vectors_df.where("vec_id % 100 = 0"), index_dir, 12, exclude_own_id=True
    )
    queries = {n: vector for n, vector in vectors.items() if n % 100 == 0}
    assert_same_rows(result_df, brute_force_top_k(queries, vectors, 12, True))


def make_scan_inputs(vectors, first_id, query):
    """Return a mock vector reader that records reads, the block's IDs and query score bounds."""
    va_file = vector_search._build_va_file(
        first_id + np.arange(len(vectors)), vectors, 6
    )
    cells = vector_search._Cells.unpack(va_file, *vectors.shape, 6)
    reader = Mock(rows=Mock(side_effect=lambda indices: vectors[indices]))
    return reader, cells.ids, *next(cells.scan(query[None]))


def test_score_bounds_limit_exact_vector_reads():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (5000, 16))
    reader, ids, lower_bounds, upper_bounds = make_scan_inputs(vectors, 0, vectors[0])
    scores = vectors @ vectors[0]
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()

    search = vector_search._TopKSearch(vectors[0], 10, None)
    candidates = search._in_bound_order(ids, lower_bounds, upper_bounds)
    search.refine(reader, ids, lower_bounds, upper_bounds)
    assert search.ids.tolist() == np.argsort(-scores)[:10].tolist()
    assert 10 * reader.rows.call_count < min(len(candidates), 50)


def test_cell_bounds_prune_most_vectors_in_later_blocks():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (100_000, 16))
    search = vector_search._TopKSearch(vectors[0], 10, None)
    n_vectors_read = 0
    for start in range(0, len(vectors), 1000):
        reader, *block = make_scan_inputs(
            vectors[start : start + 1000], start, vectors[0]
        )
        search.refine(reader, *block)
        n_vectors_read += sum(len(call.args[0]) for call in reader.rows.call_args_list)
    assert search.ids.tolist() == np.argsort(-(vectors @ vectors[0]))[:10].tolist()
    # Searching the 100 blocks independently would require 10 vector reads per block.
    assert n_vectors_read < 150


def test_quantization_floors_components_and_nulls_invalid_vectors(spark):
    embeddings = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = frame(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    quantized = embeddings_df.select(quantize_embedding(col("embedding"), 64)).collect()
    assert [row[0] for row in quantized] == [[32, -1], [], None, None, None, None]


def test_returns_no_rows_for_empty_index_empty_queries_or_excluded_self_match(
    spark, tmp_path
):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    single_df = frame(spark, [(1, [1])], VECTOR_SCHEMA)
    for name, vectors_df in (("none", empty_df), ("one", single_df)):
        build_vector_index(vectors_df, f"{tmp_path}/{name}")
    for queries_df, name in (
        (single_df, "none"),
        (empty_df, "one"),
        (single_df, "one"),
    ):
        assert search_vector_index(
            queries_df, f"{tmp_path}/{name}", 3, exclude_own_id=True
        ).isEmpty()


def test_sample_embeddings_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(plans.NEAREST_VECTORS_SQL))
    assert_same_table(plans.find_nearest_vectors(spark, sample_dir), expected)
