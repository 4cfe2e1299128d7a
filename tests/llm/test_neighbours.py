"""Tests for graph-based approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from adtally.llm import neighbours, pruned_graph
from adtally.session import materialize
from tests.llm.support import table
from tests.support import collect_column, collect_sorted_tuples


def create_embeddings_df(spark, rows):
    return table(
        spark,
        "vec_id long, embedding array<double>, shard string",
        [(*row, "extra") for row in rows],
    )


def test_recall_and_scores_against_brute_force(spark):
    rng = np.random.default_rng(0)
    dense_cluster = rng.normal(size=24) + rng.normal(size=(600, 24)) / 50
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(1400, 24)), dense_cluster, np.ones((1000, 24))])
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = materialize(neighbours.build_index(embeddings_df, shard_vectors=1000))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert sorted(sum(collect_column(index_df, "vec_ids"), [])) == list(range(3000))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id in range(0, 3000, 20):
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(
                -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
            )[:6]
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(neighbour_ids[:5], 1)
        ]
    exact_df = materialize(neighbours.exact_search(index_df, queries_df, 5))
    assert collect_sorted_tuples(exact_df, "query_id", "rank", "vec_id") == expected

    approx_df = materialize(
        neighbours.search(index_df, queries_df, 5, beam=32, block_queries=60)
    )
    assert neighbours.compute_recall(approx_df, exact_df) >= 0.95
    for query_id, _, vec_id, score in collect_sorted_tuples(approx_df):
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-14
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 1e-200]),
        (2, [0.0, -4.0]),
        (4, [1e200, 0.0]),
        (5, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    neighbours_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id NOT IN (2, 3, 4)"),
        5,
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 4, 1.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_robust_prune_drops_fewer_redundant_edges_with_higher_alpha():
    angles = np.radians([0, 10, 12, -30, 100])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)

    def get_retained_neighbours(alpha):
        settings = pruned_graph.GraphSettings(alpha=alpha)
        (edges,) = pruned_graph.robust_prune(
            vectors, np.array([0]), np.array([[4, 3, 2, 1, 0, -1]]), settings
        )
        return edges[edges != pruned_graph.NO_NODE].tolist()

    assert (get_retained_neighbours(1.0), get_retained_neighbours(1.2)) == (
        [1, 3],
        [1, 3, 4],
    )


def test_handles_empty_input(spark):
    embeddings_df = create_embeddings_df(spark, [])
    assert (
        neighbours.search(
            neighbours.build_index(embeddings_df), embeddings_df, 5
        ).count()
        == 0
    )
