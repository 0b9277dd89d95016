"""Dense subgraph discovery by iterative peeling: k-cores, k-trusses and the triangle-densest subgraph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tricorne.operators.depths import peeling_depths
from tricorne.operators.graph import Graph
from tricorne.operators.listing import packed_lists
from tricorne.operators.triangles import (
    explode_corners,
    find_packed_triangles,
    find_triangles,
    sort_corners,
)
from tricorne.plans.blocks import EDGE_ENDPOINT_SLOTS, TRIANGLE_EDGE_SLOTS
from tricorne.plans.joins import aggregate_high_cardinality, lookup_join
from tricorne.plans.materialize import materialize, materialize_with
from tricorne.sources.tables import compact_writer


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``vertex, core_number``: the largest k for which the vertex is in a subgraph of minimum degree k."""
    edges = (
        packed_lists.group_edges_by_tail(graph)
        if packed_lists.supports_packing(graph)
        else graph.edges.select("u", "v")
    )
    depths = peeling_depths(edges.toDF("u", "v"), EDGE_ENDPOINT_SLOTS, graph.size).drop(
        "support"
    )
    self_loops = graph.pair_rows.filter("u = v").selectExpr(
        "u AS vertex", "0L AS depth"
    )
    return (
        depths.unionByName(self_loops)
        .groupBy("vertex")
        .agg(expr("max(depth) AS core_number"))
    )


def truss_numbers(graph: Graph) -> DataFrame:
    """Return ``u, v, truss_number``: the largest k for which the edge is in the ``k_truss``."""
    depths = materialize(_triangle_edge_depths(graph).drop("support"))
    all_edge_depths = graph.edge_rows.selectExpr("u", "v", "0L AS depth").unionByName(
        depths.df
    )
    return aggregate_high_cardinality(
        all_edge_depths, graph.size, ["u", "v"], expr("max(depth) + 2 AS truss_number")
    )


def k_truss(graph: Graph, k: int = 4) -> DataFrame:
    """Return ``u, v, triangles`` for the largest subgraph in which every edge is in at least ``k - 2`` triangles."""
    if k < 3:
        raise ValueError(f"k must be at least 3, got {k}")
    return _triangle_edge_depths(graph, only_depth=k - 2).selectExpr(
        "u", "v", "support AS triangles"
    )


def _triangle_edge_depths(graph: Graph, only_depth: int | None = None) -> DataFrame:
    # Write before sorting the corners: consecutive triangles share their leading vertices, so they compress well.
    triangles = materialize_with(
        lambda df, path: compact_writer(df).save(path), find_packed_triangles(graph)
    )
    return peeling_depths(
        sort_corners(triangles.df), TRIANGLE_EDGE_SLOTS, triangles.rows, only_depth
    )


def densest_subgraph(graph: Graph, epsilon: float = 0.1) -> DataFrame:
    """Return ``vertex, inner_triangles, density`` for a subgraph that approximately maximizes triangles per vertex.

    Each iteration drops all vertices whose triangle count is at most ``3 * (1 + epsilon)`` times the best density so
    far. This takes a logarithmic number of iterations, and the best subgraph found is within the same factor of the
    optimum (Tsourakakis, WWW 2015).
    """
    triangles = materialize(find_triangles(graph))
    best_counts, best_density = None, 0.0
    while best_counts is None or triangles.rows:
        counts = materialize(explode_corners(triangles.df).groupBy("vertex").count())
        density = triangles.rows / max(counts.rows, 1)
        if density >= best_density:
            best_counts, best_density = counts, density
        remaining_vertices = counts.df.filter(
            col("count") > 3 * (1 + epsilon) * best_density
        )
        remaining_triangles = triangles.df
        for corner in "abc":
            lookup_df = remaining_vertices.withColumnRenamed("vertex", corner)
            remaining_triangles = lookup_join(
                remaining_triangles,
                lookup_df,
                [corner],
                "left_semi",
                table_size=counts.rows,
                key_counts=lookup_df,
            )
        previous = triangles
        triangles = materialize(remaining_triangles)
        previous.release()
    return best_counts.df.select(
        "vertex",
        col("count").alias("inner_triangles"),
        lit(best_density).alias("density"),
    )
