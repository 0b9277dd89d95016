"""Assign structural roles to vertices using k-means on degree, triangle count and clustering coefficient."""

import json
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from tricorne.functions.draws import DEFAULT_SEED
from tricorne.operators.clustering import local_clustering
from tricorne.operators.graph import Graph
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.materialize import materialize
from tricorne.sources.filesystem import Folder

FEATURES = {
    "log_degree": "ln(1 + degree)",
    "log_triangles": "ln(1 + triangles)",
    "clustering": "clustering",
}


def assign_roles(
    graph: Graph,
    output_dir: str,
    roles: int = 5,
    restarts: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``vertex, role``, and write the cluster centres and feature scaling to ``<output_dir>/roles.json``.

    Most vertices share their feature values with many others, so k-means runs on the distinct points, weighted by
    vertex count. The best of ``restarts`` runs is kept.
    """
    vertices = materialize(
        local_clustering(graph),
        **{f"{name}_mean": f"avg({sql})" for name, sql in FEATURES.items()},
        **{
            f"{name}_spread": f"if(min({sql}) < max({sql}), stddev_pop({sql}), 0D)"
            for name, sql in FEATURES.items()
        },
    )
    features = _standardize_features(vertices.metrics)
    points = materialize(
        vertices.df.groupBy("degree", "triangles", "clustering").count()
    )
    if points.rows > 1:
        model = _fit_best_model(
            points.df.withColumn("features", features),
            roles,
            range(seed, seed + restarts),
        )
        centers = [center.tolist() for center in model.clusterCenters()]
        assignments = model.transform(vertices.df.withColumn("features", features))
    else:
        centers = [[0.0] * len(FEATURES)]
        assignments = vertices.df.withColumn("role", lit(0))
    metadata = {"features": FEATURES, "scaling": vertices.metrics, "centers": centers}
    Folder(graph.spark, output_dir).write_text("roles.json", json.dumps(metadata))
    return assignments.select("vertex", "role")


def _standardize_features(feature_stats: dict[str, float]) -> Column:
    def standardize(name: str) -> Column:
        mean = feature_stats[f"{name}_mean"]
        stddev = feature_stats[f"{name}_spread"]
        return (expr(FEATURES[name]) - mean) / stddev if stddev else lit(0.0)

    return array_to_vector(array(*map(standardize, FEATURES)))


def _fit_best_model(points: DataFrame, roles: int, seeds: range) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost."""
    models = run_concurrently(
        points.sparkSession,
        *(partial(_fit_until_converged, points, roles, seed) for seed in seeds),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _fit_until_converged(
    points: DataFrame, roles: int, seed: int, iterations: int = 100
) -> KMeansModel:
    """Fit k-means to convergence, retrying with four times as many iterations whenever the limit is reached."""
    model = KMeans(
        k=roles, weightCol="count", predictionCol="role", maxIter=iterations, seed=seed
    ).fit(points)
    return (
        model
        if model.summary.numIter < iterations
        else _fit_until_converged(points, roles, seed, 4 * iterations)
    )
