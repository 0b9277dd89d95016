"""Detect spam accounts, which link to many unrelated accounts and so belong to few triangles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.models.classifier import fit_and_score
from tricorne.operators.edges import symmetrize, vertex_degrees
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import edge_triangles
from tricorne.plans.joins import repartition_by_key

FEATURES = (
    "ln(1 + degree)",
    "ln(1 + out_degree)",
    "ln(1 + in_degree)",
    "ln(1 + triangles)",
    "ln(1 + lone_edges)",
    "lone_edges / greatest(degree, 1)",
    "2 * triangles / greatest(double(degree) * (degree - 1), 1)",
    "(out_degree + in_degree - degree) / greatest(degree, 1)",
)


def compute_vertex_features(rows: DataFrame) -> DataFrame:
    """Compute each vertex's three degrees, ``triangles`` and ``lone_edges`` (edges in no triangle) from raw edges."""
    graph = Graph.view(rows)
    triangle_stats = (
        symmetrize(
            edge_triangles(graph, include_zero=False), "triangles", ends=("u", "v")
        )
        .groupBy("vertex")
        .agg(
            expr("sum(triangles) div 2 AS triangles"),
            expr("count(*) AS embedded_edges"),
        )
    )
    # Repartition so that the join runs in fixed-size tasks, separate from the hash tables of the aggregations.
    degrees, triangle_stats = (
        repartition_by_key(df, graph.size, "vertex")
        for df in (vertex_degrees(rows), triangle_stats)
    )
    features = degrees.join(triangle_stats, "vertex", "left").fillna(0)
    return features.selectExpr(
        "* EXCEPT (embedded_edges)", "degree - embedded_edges AS lone_edges"
    )


def classify_spam(rows: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Train on ``vertex_id, is_spam`` labels; return ``vertex, trained_on, score`` for every vertex in the graph."""
    examples = compute_vertex_features(rows).join(
        labels.selectExpr("vertex_id AS vertex", "is_spam"), "vertex", "left"
    )
    return fit_and_score(examples, "vertex", "is_spam", FEATURES, output_dir)
