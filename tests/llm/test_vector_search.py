import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from strikebook.llm import queries
from strikebook.llm.metric_tree import (
    NO_CHILD,
    TopKResults,
    search_best_first,
    bulk_load,
)
from strikebook.llm.vector_search import build_forest, quantize, search_forest
from tests.comparison import assert_same_rows, run_statement
from tests.frames import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, vector string"


def brute_force_search(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (
                -sum(map(int.__mul__, vectors[query_id], vectors[neighbor_id])),
                neighbor_id,
            )
            for neighbor_id in set(vectors) - {query_id}
        ]
        rows += [
            (query_id, rank, neighbor_id, -neg_score)
            for rank, (neg_score, neighbor_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def test_deep_trees_and_many_blocks_match_brute_force_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (1500, 4)) * rng.integers(1, 4, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -700))
    vectors_df = quantize(
        spark.createDataFrame(
            [
                (vec_id, [x / 256 for x in vector], "")
                for vec_id, vector in vectors.items()
            ],
            VECTOR_SCHEMA,
        )
    )
    forest = build_forest(vectors_df, tree_bytes=2_000, page_size=4)
    result = search_forest(
        forest, vectors_df.filter("vec_id % 20 = 0"), 7, block_bytes=5_600
    )
    assert collect_sorted_rows(result) == brute_force_search(
        vectors, range(-700, 800, 20), 7
    )


def test_precomputed_distances_prune_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids.repeat(200, axis=0) + rng.normal(0, 8, (8000, 16))).astype(
        np.int64
    )
    ids = np.arange(8000)
    tree = bulk_load(vectors, 64)
    assert (
        sorted(tree.row[tree.child == NO_CHILD]) == list(ids)
        and np.bincount(tree.page).max() <= 64
    )

    top_k = TopKResults(vectors[:1], ids[:1], 5)
    assert search_best_first(tree, vectors, ids, top_k) < len(vectors) / 4
    assert (
        top_k.ids[0].tolist()
        == (1 + np.argsort(-vectors[1:] @ vectors[0], kind="stable")[:5]).tolist()
    )

    other_clusters = (bulk_load(vectors[200:], 64), vectors[200:], ids[200:] + len(ids))
    assert (
        search_best_first(*other_clusters, top_k)
        < search_best_first(*other_clusters, TopKResults(vectors[:1], ids[:1], 5)) / 2
    )


@given(st.data())
@settings(deadline=None, derandomize=True)
def test_top_k_accumulated_across_trees_matches_brute_force(data):
    max_abs_value = data.draw(st.sampled_from([0, 2, 300, 10**9]))
    k = data.draw(st.integers(1, 6))
    vectors = data.draw(
        arrays(np.int64, (60, 3), elements=st.integers(-max_abs_value, max_abs_value))
    )
    ids = np.arange(len(vectors))
    top_k = TopKResults(vectors[::7], ids[::7], k)
    for member_ids in (ids[2::3], ids[1::3], ids[::3]):
        search_best_first(
            bulk_load(vectors[member_ids], 3), vectors[member_ids], member_ids, top_k
        )
    expected = brute_force_search(
        dict(enumerate(vectors.tolist())), range(0, len(ids), 7), k
    )
    assert list(zip(*top_k.hits())) == [
        (query_id, neighbor_id, score) for query_id, _, neighbor_id, score in expected
    ]


def test_excludes_invalid_vectors_and_scores_edge_cases_exactly(spark):
    invalid_rows = [
        (10, None),
        (11, [None, 1.0]),
        (12, [math.nan, 1.0]),
        (13, [math.inf]),
        (14, [1e30]),
        (None, [1.0]),
    ]
    edge_case_rows = [(1, [-0.001, 0.5])] * 2 + [
        (2, []),
        (3, [0.0, 0.0, 1.0]),
        (4, [1e7 + 1 / 256]),
        (5, [1e7 + 3 / 256]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(
            [(*row, "clashing") for row in invalid_rows + edge_case_rows], VECTOR_SCHEMA
        )
    )
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in edge_case_rows
    }
    assert collect_sorted_rows(
        search_forest(build_forest(vectors_df), vectors_df, 9)
    ) == brute_force_search(vectors, vectors, 9)


def test_empty_input_returns_no_hits_and_zero_k_is_rejected(spark):
    vectors_df = quantize(spark.createDataFrame([], VECTOR_SCHEMA))
    assert search_forest(build_forest(vectors_df), vectors_df, 5).isEmpty()
    with pytest.raises(ValueError):
        search_forest(vectors_df, vectors_df, 0)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_statement("nearest_vectors", sample_dir),
    )
