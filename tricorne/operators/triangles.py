"""Exact triangle listing and counting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.functions import side_arrays
from tricorne.operators.graph import Graph
from tricorne.operators.listing import out_lists, packed_lists
from tricorne.plans.relay import max_chunk_rows, run_array_pipeline, pipeline_task_count


def find_triangles(graph: Graph, *attributes: str) -> DataFrame:
    """Return one row per triangle, ``*by, a, b, c``, with the vertices in no particular order.

    Each named edge attribute ``x`` adds the columns ``ab_x``, ``ac_x`` and ``bc_x``.
    """
    return out_lists.find_triangles(graph, attributes)


def find_packed_triangles(graph: Graph) -> DataFrame:
    """Find triangles for jobs that continue in Python workers. Shuffles far less if the graph supports packing."""
    return (
        packed_lists.find_triangles(graph)
        if packed_lists.supports_packing(graph)
        else find_triangles(graph)
    )


def sort_corners(triangles: DataFrame, *keep: str) -> DataFrame:
    """Sort the vertices so that ``a < b < c`` and append the ``keep`` expressions, evaluated on the unsorted input."""
    middle = "greatest(least(a, b), least(greatest(a, b), c))"
    return triangles.selectExpr(
        "least(a, b, c) AS a", f"{middle} AS b", "greatest(a, b, c) AS c", *keep
    )


def explode_corners(triangles: DataFrame, *keep: str) -> DataFrame:
    """Explode each triangle into three rows, one per ``vertex``, along with the ``keep`` expressions."""
    return triangles.selectExpr(*keep, "explode(array(a, b, c)) AS vertex")


def list_triangles(graph: Graph) -> DataFrame:
    """Return each triangle once as ``a, b, c, *by``, with ``a < b < c``."""
    return sort_corners(find_triangles(graph), *graph.by)


def count_triangles(graph: Graph) -> DataFrame:
    """Return ``*by, triangles``. An ungrouped graph always yields one row; groups with no triangles are omitted."""
    return out_lists.count_triangles(graph)


def vertex_triangles(graph: Graph, include_zero: bool = True) -> DataFrame:
    """Return ``*by, vertex, triangles``: the number of triangles containing each vertex."""
    occurrences = explode_corners(find_triangles(graph), *graph.by, "true AS is_corner")
    if include_zero:
        endpoints = graph.pair_rows.selectExpr(
            *graph.by, "false AS is_corner", "explode(array(u, v)) AS vertex"
        )
        occurrences = occurrences.unionByName(endpoints)
    return occurrences.groupBy(*graph.by, "vertex").agg(
        expr("count_if(is_corner) AS triangles")
    )


def vertex_degree_and_triangles(graph: Graph) -> DataFrame:
    """Return ``*by, vertex, degree, triangles`` for every vertex, including those with zero counts."""
    endpoints = graph.pairs.selectExpr(
        *graph.by,
        "u < v AS is_edge",
        "false AS is_corner",
        "explode(array(u, v)) AS vertex",
    )
    triangle_vertices = explode_corners(
        find_triangles(graph), *graph.by, "false AS is_edge", "true AS is_corner"
    )
    return (
        triangle_vertices.unionByName(endpoints)
        .groupBy(*graph.by, "vertex")
        .agg(
            expr("count_if(is_edge) AS degree"),
            expr("count_if(is_corner) AS triangles"),
        )
    )


def edge_triangles(graph: Graph, include_zero: bool = True) -> DataFrame:
    """Return ``*by, u, v, triangles``: the number of triangles containing each edge."""
    if not include_zero and packed_lists.supports_packing(graph):
        return _count_packed_edge_triangles(graph)
    edges = list_triangles(graph).selectExpr(
        *graph.by, "stack(3, a, b, a, c, b, c) AS (u, v)", "true AS is_side"
    )
    if include_zero:
        edges = edges.unionByName(
            graph.edge_rows.selectExpr(*graph.by, "u", "v", "false AS is_side")
        )
    return edges.groupBy(*graph.by, "u", "v").agg(
        expr("count_if(is_side) AS triangles")
    )


def count_packed_corners(triangles: DataFrame, vertex_count: int) -> DataFrame:
    """Return ``vertex, triangles`` for each vertex in a triangle, given at most ``vertex_count`` integer vertex ids."""
    spark = triangles.sparkSession
    return run_array_pipeline(
        triangles.select("a", "b", "c"),
        pipeline_task_count(spark, vertex_count),
        "vertex BIGINT, triangles BIGINT",
        side_arrays.deal_corners,
        partial(side_arrays.total_corners, rows=max_chunk_rows(spark)),
    )


def _count_packed_edge_triangles(graph: Graph) -> DataFrame:
    """Count triangles per edge, clustering edges by their triangles' lowest vertex so a block has few vertices."""
    chunk_rows = 2 * max_chunk_rows(graph.spark)
    return run_array_pipeline(
        packed_lists.find_triangles(graph),
        pipeline_task_count(graph.spark, graph.size),
        "u BIGINT, v BIGINT, triangles BIGINT",
        side_arrays.deal_sides,
        partial(side_arrays.total_sides, rows=chunk_rows),
        partial(side_arrays.order_by_anchor, rows=chunk_rows),
    )
