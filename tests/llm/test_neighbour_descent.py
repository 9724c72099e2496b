"""Tests for near-duplicate embedding clustering, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from shopsignal.errors import JobError
from shopsignal.llm.neighbour_descent import (
    DescentSettings,
    cluster_embeddings,
    build_similarity_graph,
)
from shopsignal.llm.vector_blocks import BLOCK_ROWS
from tests.llm.helpers import find_component_roots, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def build_adjacency_matrix(vectors: np.ndarray, threshold: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = build_adjacency_matrix(vectors, 0.95)
    roots = find_component_roots(
        list(range(len(vectors))), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(vectors))
    ]


def sample_vectors_at_angles(
    rng: np.random.Generator, centre: np.ndarray, angles: np.ndarray
) -> np.ndarray:
    """Return one random unit vector at each given angle from the unit vector `centre`."""
    orthogonal = rng.normal(size=(len(angles), len(centre)))
    orthogonal -= np.outer(orthogonal @ centre, centre)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.outer(np.cos(angles), centre) + np.sin(angles)[:, None] * orthogonal


def test_finds_all_edges_in_clusters_larger_than_neighbour_list(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1_200, 32))
    dense_cluster = base_vectors[0] + 0.1 * rng.normal(size=(150, 32))
    near_duplicates = base_vectors[1:101] + 0.28 * rng.normal(size=(100, 32))
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                dense_cluster,
                near_duplicates,
                dense_cluster[:5],
                3 * base_vectors[-5:],
                [base_vectors[200]] * 40,
            ]
        )
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    no_dense_cluster_settings = DescentSettings(crowd_size=10_000)
    assert sorted(
        cluster_embeddings(df, no_dense_cluster_settings).collect()
    ) == brute_force_clusters(vectors)


def test_counts_dense_cluster_edges_without_materializing_pairs(spark):
    rng = np.random.default_rng(2)
    dense_cluster = sample_vectors_at_angles(
        rng, np.eye(32)[0], rng.uniform(0, 0.12, 2_000)
    )
    vectors = np.concatenate([dense_cluster, rng.normal(size=(4_000, 32))])
    graph = build_similarity_graph(embeddings(spark, list(enumerate(vectors.tolist()))))
    assert sorted(graph.members.collect()) == [
        (i, 0, 1_999) if i < 2_000 else (i, i, 0) for i in range(6_000)
    ]
    assert graph.links.isEmpty()


def test_edges_around_and_between_dense_clusters_match_brute_force(spark):
    rng, axes = np.random.default_rng(3), np.eye(32)
    connected_centre, separate_centre = (
        np.cos(angle) * axes[0] + np.sin(angle) * axes[1] for angle in (0.33, -0.5)
    )
    dense_clusters = [
        sample_vectors_at_angles(rng, centre, rng.uniform(0.05, 0.14, 600))
        for centre in (axes[0], connected_centre, separate_centre)
    ]
    boundary_vectors = sample_vectors_at_angles(
        rng, connected_centre, rng.uniform(0.17, 0.45, 60)
    )
    groups = [
        *dense_clusters,
        boundary_vectors,
        boundary_vectors[:10],
        dense_clusters[0][:10],
        rng.normal(size=(300, 32)),
    ]
    vectors = (
        rng.permutation(np.concatenate(groups)).astype(np.float32).astype(np.float64)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    float32_df = df.withColumn("embedding", df.embedding.cast("array<float>"))
    assert sorted(cluster_embeddings(float32_df).collect()) == brute_force_clusters(
        vectors
    )


def test_audit_measures_recall_and_raises_below_min_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(1_500, 16))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    expected = build_adjacency_matrix(vectors, 0.85)
    low_recall_params = {
        "threshold": 0.85,
        "neighbours": 2,
        "trees": 1,
        "audit_size": 1_500,
        "min_recall": 0.9,
    }
    with pytest.raises(JobError, match="recall"):
        build_similarity_graph(df, DescentSettings(**low_recall_params, max_audits=1))

    graph = build_similarity_graph(df, DescentSettings(**low_recall_params))
    actual = np.zeros_like(expected)
    for edge in graph.links.collect():
        actual[edge.node, edge.neighbour] = True
    has_edges = expected.any(axis=1)
    assert not (actual & ~expected).any()
    assert graph.recall == pytest.approx(
        np.mean(actual[has_edges].sum(axis=1) / expected[has_edges].sum(axis=1))
    )
    assert graph.recall >= 0.9


def test_finds_rare_pairs_when_first_audit_sample_has_no_edges(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(3_000, 32))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    vectors = np.concatenate(
        [
            base_vectors,
            *(
                sample_vectors_at_angles(rng, vector, np.arccos([0.951]))
                for vector in base_vectors[:20]
            ),
        ]
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    graph = build_similarity_graph(
        df, DescentSettings(neighbours=2, trees=2, audit_size=10)
    )
    edges = sorted([edge.node, edge.neighbour] for edge in graph.links.collect())
    assert (
        len(edges) == 40
        and edges == np.argwhere(build_adjacency_matrix(vectors, 0.95)).tolist()
    )


@pytest.mark.parametrize("nodes", [50_000, 3_000_000, 15_000_000, 10**9])
def test_initial_tree_count_meets_min_recall_for_pairs_at_threshold(nodes):
    settings = DescentSettings()
    same_leaf_probability = (1 - math.acos(settings.threshold) / math.pi) ** math.log2(
        nodes / BLOCK_ROWS
    )
    assert (
        1 - (1 - same_leaf_probability) ** settings.first_trees(nodes)
        >= settings.min_recall
    )


def test_descent_finds_pair_missed_by_trees_via_distant_neighbours(spark, monkeypatch):
    vectors = np.eye(9)
    vectors[8] = 0.96 * vectors[0] + 0.28 * vectors[8]
    path_edges_df = spark.createDataFrame(
        [(i, i + 1, 0.0) for i in range(8)],
        "node bigint, neighbour bigint, cosine double",
    )
    monkeypatch.setattr(
        "shopsignal.llm.neighbour_descent.map_leaves", lambda *_: path_edges_df
    )
    graph = build_similarity_graph(
        embeddings(spark, list(enumerate(vectors.tolist()))),
        DescentSettings(max_audits=1),
    )
    assert sorted((edge.node, edge.neighbour) for edge in graph.links.collect()) == [
        (0, 8),
        (8, 0),
    ]


def test_zero_and_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    valid_vectors = [[1.0, 0.0], [1e300, 1e299], [1e-300, -0.0], [1.0, 0.0, 0.0]]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (8, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [
        (i, 2, 8, i == 8) if i in (8, 9, 10) else (i, 0, i, True) for i in range(12)
    ]
    assert sorted(cluster_embeddings(embeddings(spark, rows)).collect()) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


@pytest.mark.parametrize(
    "setting", [{"threshold": 0}, {"threshold": 1.5}, {"neighbours": 0}, {"trees": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        DescentSettings(**setting)
