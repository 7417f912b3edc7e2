from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.llm.queries import nearest_embeddings
from citygrain.llm.search import index_shard, max_score_search, quantize, top_k_search
from citygrain.llm.sql_definitions import NEAREST_EMBEDDINGS
from tests.llm.corpora import run_reference_sql, read_table, with_colliding_columns
from tests.support import assert_tables_match, assert_rows, evaluate, table

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vectors[vec_id])), vec_id)
            for vec_id in vectors.keys() - {query_id}
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 8),
    st.integers(-9, 0),
    st.integers(1, 9),
    st.floats(0.1, 1),
)
def test_pruning_preserves_exact_top_k(seed, k, low, high, density):
    rng = np.random.default_rng(seed)
    query, *vectors = (
        rng.integers(low, high, (120, 12)) * (rng.random((120, 12)) < density) * 1.0
    )
    scores = np.array(vectors) @ query
    top_indices, top_scores = max_score_search(
        query, index_shard(np.array(vectors), first_stretch=3), k
    )
    assert top_indices.tolist() == np.argsort(-scores, kind="stable")[:k].tolist()
    assert top_scores.tolist() == scores[top_indices].tolist()


def test_merged_shard_and_block_results_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.integers(-3, 4, (1500, 6)).tolist(), -20))
    vectors |= dict.fromkeys(range(0, 1400, 3), [3, 3, 0, -3, 0, 1])
    vectors |= {
        1: [0] * 6,
        2: [],
        4: [2],
        5: [2**31, 1, 0, 0, 0, 0, 7],
        7: [2**31, 0, 1],
    }
    invalid_rows = [(None, [1]), (2000, None), (2001, [1, None]), (2002, [2**62])]
    duplicate_id_rows = [(8, vectors[8]), (4, [9])]
    vectors_df = with_colliding_columns(
        table(spark, SCHEMA, [*vectors.items(), *invalid_rows, *duplicate_id_rows]),
        "shard",
        "score",
    )

    actual_df = top_k_search(
        vectors_df.where("vec_id < 9 OR vec_id >= 2000"),
        vectors_df,
        5,
        shard_vectors=750,
        block_queries=10,
    )
    assert_rows(
        actual_df,
        brute_force(
            {vec_id: vector for vec_id, vector in vectors.items() if vec_id < 9},
            vectors,
            5,
        ),
    )


@pytest.mark.parametrize("vectors", [{}, {1: [1, 2], 2: [-3, 1], 3: [0, 0]}])
def test_search_with_fewer_than_k_vectors(spark, vectors):
    queries = {1: [1, 2]}
    actual_df = top_k_search(
        table(spark, SCHEMA, queries.items()), table(spark, SCHEMA, vectors.items()), 20
    )
    assert_rows(actual_df, brute_force(queries, vectors, 20))


def test_quantization_rounds_down_and_nulls_invalid_values(spark):
    embeddings = [[0.5, -0.01, 0.0], [float("nan"), float("-inf"), None, 1e30], None]
    quantized = evaluate(
        spark, lambda embedding: quantize(embedding, 64), embeddings, "array<float>"
    )
    assert quantized == [[32, -1, 0], [None] * 4, None]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(
        NEAREST_EMBEDDINGS, embeddings=read_table(data_dir, "embeddings")
    )
    assert_tables_match(nearest_embeddings(spark, data_dir), expected)
