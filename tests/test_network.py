"""Test the graph algorithms against dense-matrix reference implementations."""

from __future__ import annotations
from itertools import pairwise

import numpy as np
import pytest
from citygrain.operators.graphs import page_rank, shortest_paths
from tests.support import assert_rows, rows, select, table

EDGE_SCHEMA = "source long, target long, weight double"


def to_adjacency_matrix(
    edges: list[tuple], fill_value: float = 0.0
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def stationary_ranks(weights: np.ndarray) -> np.ndarray:
    weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(transitions)) - 0.85 * transitions.T,
        np.full(len(transitions), 0.15 / len(transitions)),
    )


def floyd_warshall(edges: list[tuple]) -> list[tuple]:
    nodes, weights = to_adjacency_matrix(edges, np.inf)
    distances = weights
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[k])
    return [
        (
            nodes[i],
            nodes[j],
            distances[i, j],
            weights[i, j] if weights[i, j] < np.inf else None,
        )
        for i, j in np.argwhere(distances < np.inf)
        if i != j
    ]


@pytest.fixture
def routes(tables) -> list[tuple]:
    statement = "SELECT taxi_zone_id a, dropoff_location_id b, count(*) FROM kept_trips WHERE a <> b GROUP BY ALL"
    return select(tables, statement, "kept_trips")


def test_page_rank_with_dangling_and_unreachable_nodes(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 9)] + [(9, 0, 1.0)]
    ranks_df = page_rank(table(spark, EDGE_SCHEMA, edges)).select("node", "rank")
    assert_rows(ranks_df, enumerate(stationary_ranks(to_adjacency_matrix(edges)[1])))


def test_shortest_paths_prefer_cheaper_multi_hop_path_to_direct_edge(spark):
    edges = [
        *[(a, b, 1.5) for a, b in pairwise(range(20))],
        (0, 19, 100.0),
        (30, 31, 2.0),
        (31, 30, 3.0),
    ]
    assert_rows(shortest_paths(table(spark, EDGE_SCHEMA, edges)), floyd_warshall(edges))
