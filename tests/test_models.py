"""Test model accuracy on held-out rows and against simple baselines."""

import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, lit, sqrt

from tests import brute_force
from tests.datasets import (
    clique_edges,
    create_df,
    create_graph,
    read_rows,
    rows_of,
    parametrize_query,
)
from tricorne import cli
from tricorne.models.classifier import apply_model, fit_and_score
from tricorne.models.roles import _fit_until_converged, assign_roles
from tricorne.queries import learning

EXAMPLES_SCHEMA = "id BIGINT, x BIGINT, answer BOOLEAN"


def area_under_roc(scores, labels):
    positives, negatives = (
        np.array([scores[key] for key in labels if labels[key] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


@parametrize_query(learning.link_prediction, "medium")
def test_link_prediction_outperforms_baselines(result, medium_dir):
    adjacency = brute_force.build_adjacency(
        read_rows(medium_dir, "raw_edges", "src", "dst")
    )
    pairs = read_rows(
        medium_dir, "candidate_pairs", "pair_id", "src", "dst", "accepted"
    )
    common_neighbors = {
        key: len(adjacency[src] & adjacency[dst])
        for key, src, dst, _ in pairs
        if None not in (src, dst)
    }
    labels = {
        key: accepted
        for key, _, _, accepted in pairs
        if key in common_neighbors and accepted is not None
    }
    holdout_labels = {key: accepted for key, accepted in labels.items() if key % 5 == 0}
    train_ids = labels.keys() - holdout_labels.keys()

    scores = dict(result.rows)
    assert scores.keys() == common_neighbors.keys() - train_ids
    assert area_under_roc(scores, holdout_labels) > area_under_roc(
        common_neighbors, holdout_labels
    )
    base_rate = np.mean([labels[key] for key in train_ids])
    assert (
        sum(
            (scores[key] - y) ** 2 - (base_rate - y) ** 2
            for key, y in holdout_labels.items()
        )
        < 0
    )


@parametrize_query(learning.spam_vertex_classifier, "medium")
def test_spam_classifier_outperforms_non_triangle_edge_count_baseline(
    result, medium_dir
):
    edges = read_rows(medium_dir, "raw_edges", "src", "dst")
    non_triangle_adjacency = brute_force.build_adjacency(
        brute_force.simple_edges(edges) - brute_force.count_edge_triangles(edges).keys()
    )
    vertices = brute_force.vertices(edges)
    label_rows = read_rows(medium_dir, "vertex_labels", "vertex_id", "is_spam")
    labels = {
        vertex: is_spam
        for vertex, is_spam in label_rows
        if vertex in vertices and is_spam is not None
    }
    holdout_labels = {
        vertex: is_spam for vertex, is_spam in labels.items() if vertex % 5 == 0
    }

    actual = result.rows
    assert [row[:2] for row in actual] == [
        (v, v in labels and v not in holdout_labels) for v in sorted(vertices)
    ]
    baseline_auc = area_under_roc(
        {vertex: len(non_triangle_adjacency[vertex]) for vertex in vertices},
        holdout_labels,
    )
    assert (
        area_under_roc({vertex: score for vertex, _, score in actual}, holdout_labels)
        > baseline_auc
    )


@pytest.mark.parametrize(
    "query", [learning.link_prediction, learning.spam_vertex_classifier]
)
@pytest.mark.parametrize("data", ["odd"])
def test_edge_case_scores_are_valid_probabilities(result):
    scores = [row.score for row in result.rows]
    assert scores
    assert all(0 <= score <= 1 for score in scores)


def test_holdout_labels_are_used_only_to_evaluate_saved_model(spark, tmp_path):
    def train_and_evaluate(name, keep_holdout_labels):
        rows = [
            (n, n % 7, (n % 7 > 3) == (keep_holdout_labels or n % 5 != 0))
            for n in range(-50, 50)
        ]
        scores = rows_of(
            fit_and_score(
                create_df(spark, rows, EXAMPLES_SCHEMA),
                "id",
                "answer",
                ["x"],
                str(tmp_path / name),
            )
        )
        return [score for _, _, score in scores], json.loads(
            (tmp_path / name / "quality.json").read_text()
        )

    (scores, metrics), (flipped_scores, flipped_metrics) = train_and_evaluate(
        "true", True
    ), train_and_evaluate("flipped", False)
    assert scores == pytest.approx(flipped_scores)
    assert (metrics["area_under_roc"], flipped_metrics["area_under_roc"]) == (1, 0)
    predictions_df = apply_model(
        PipelineModel.load(str(tmp_path / "true" / "model")),
        create_df(spark, [(6,)], "x BIGINT"),
    )
    assert predictions_df.first().score == pytest.approx(max(scores))


def test_single_class_training_data_predicts_base_rate(spark, tmp_path):
    examples_df = create_df(
        spark, [(1, 1, False), (2, 2, None), (5, 3, True)], EXAMPLES_SCHEMA
    )
    scored_df = fit_and_score(examples_df, "id", "answer", ["x"], str(tmp_path))
    assert rows_of(scored_df) == [(1, True, 0.0), (2, False, 0.0), (5, False, 0.0)]


def squared_distances(points, centers):
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def compute_centroids(points, cluster_ids):
    return np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in np.unique(cluster_ids)
        ]
    )


@parametrize_query(learning.vertex_roles, "small", "odd")
def test_role_clustering_converges_with_cost_close_to_reference_kmeans(result):
    edges = read_rows(result.data_dir, "raw_edges", "src", "dst")
    adjacency = brute_force.build_adjacency(edges)
    triangle_counts = brute_force.count_vertex_triangles(edges)
    roles = dict(result.rows)
    assert roles.keys() == brute_force.vertices(edges)
    assert set(roles.values()) == set(range(5))

    counts = [(len(adjacency[vertex]), triangle_counts[vertex]) for vertex in roles]
    points = np.array(
        [(math.log1p(d), math.log1p(t), t / max(1, math.comb(d, 2))) for d, t in counts]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array(list(roles.values()))
    distances = squared_distances(points, compute_centroids(points, cluster_ids))
    assert (distances.argmin(axis=1) == cluster_ids).mean() > 0.99

    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centers = rng.choice(points, 5, replace=False)
        for _ in range(50):
            centers = compute_centroids(
                points, squared_distances(points, centers).argmin(axis=1)
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    assert distances.min(axis=1).sum() < 1.15 * min(costs)


def test_vertices_with_identical_features_share_one_saved_role(spark, tmp_path):
    assert rows_of(
        assign_roles(create_graph(spark, clique_edges(range(3))), str(tmp_path))
    ) == [(0, 0), (1, 0), (2, 0)]
    saved_model = json.loads((tmp_path / "roles.json").read_text())
    assert saved_model["centers"] == [[0, 0, 0]]
    assert (
        saved_model["scaling"]["clustering_mean"],
        saved_model["scaling"]["clustering_spread"],
    ) == (1, 0)


def test_kmeans_runs_until_convergence(spark):
    points_df = spark.range(300).select(
        array_to_vector(array(sqrt("id"))).alias("features"), lit(1).alias("count")
    )
    low_limit_summary, high_limit_summary = (
        _fit_until_converged(points_df, 5, seed=1, iterations=limit).summary
        for limit in (1, 100)
    )
    assert low_limit_summary.numIter == high_limit_summary.numIter > 1
    assert low_limit_summary.trainingCost == pytest.approx(
        high_limit_summary.trainingCost
    )


def test_cli_saves_model_to_model_folder(spark, odd_dir, tmp_path):
    cli.main(
        ["query", "spam_vertex_classifier", odd_dir, "--model-folder", str(tmp_path)]
    )
    assert (tmp_path / "model").is_dir() and "area_under_roc" in json.loads(
        (tmp_path / "quality.json").read_text()
    )
