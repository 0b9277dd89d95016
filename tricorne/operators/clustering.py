"""Clustering coefficients and other statistics that relate triangles to degrees."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, exp, explode, expr, floor, lit

from tricorne.functions.draws import DEFAULT_SEED, PRIORITY_RANGE, priority
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import edge_triangles, vertex_degree_and_triangles
from tricorne.plans.joins import with_join_hint
from tricorne.plans.materialize import materialize
from tricorne.plans.ordering import top_n_with_rank, with_position

# Number of neighbour pairs of a vertex. Halving the even factor first avoids 64-bit overflow whenever the result fits.
_WEDGE_COUNT_SQL = (
    "if(degree % 2 = 0, (degree div 2) * (degree - 1), degree * ((degree - 1) div 2))"
)


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``vertex, degree, triangles, clustering``, where clustering is the fraction of linked neighbour pairs."""
    clustering_sql = (
        "if(degree < 2, 0D, 2 * triangles / (double(degree) * (degree - 1)))"
    )
    return vertex_degree_and_triangles(graph).selectExpr(
        "*", f"{clustering_sql} AS clustering"
    )


def global_clustering(graph: Graph) -> DataFrame:
    """Return one row of ``vertices, edges, max_degree, wedges, triangles, transitivity, mean_clustering``."""
    return local_clustering(graph).selectExpr(
        "count(*) AS vertices",
        "coalesce(sum(degree), 0) div 2 AS edges",
        "coalesce(max(degree), 0) AS max_degree",
        f"coalesce(sum({_WEDGE_COUNT_SQL}), 0) AS wedges",
        "coalesce(sum(triangles), 0) div 3 AS triangles",
        f"try_divide(sum(triangles), sum({_WEDGE_COUNT_SQL})) AS transitivity",
        "avg(clustering) AS mean_clustering",
    )


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Return ``vertices, vertices_in_triangles, triangle_corners, mean_clustering`` for each ``degree``."""
    return (
        local_clustering(graph)
        .groupBy("degree")
        .agg(
            expr("count(*) AS vertices"),
            expr("count_if(triangles > 0) AS vertices_in_triangles"),
            expr("sum(triangles) AS triangle_corners"),
            expr("avg(clustering) AS mean_clustering"),
        )
    )


def edge_support(graph: Graph) -> DataFrame:
    """Return ``u, v, triangles, overlap``, where overlap is the Jaccard index of the endpoints' other neighbours."""
    overlap_sql = (
        "try_divide(triangles, u_degree + v_degree - 2 - triangles) AS overlap"
    )
    return graph.with_degrees(edge_triangles(graph), "u", "v").selectExpr(
        "u", "v", "triangles", overlap_sql
    )


def top_triangle_vertices(graph: Graph, count: int = 100) -> DataFrame:
    """Return ``place, vertex, degree, triangles, triangle_share`` for the top vertices by triangles, then lowest id."""
    counts = materialize(
        vertex_degree_and_triangles(graph).filter("triangles > 0"),
        total="coalesce(sum(triangles), 0) div 3",
    )
    top_vertices = top_n_with_rank(counts.df, [desc("triangles"), "vertex"], count)
    return top_vertices.selectExpr(
        "*", f"try_divide(triangles, {counts.metrics['total']}) AS triangle_share"
    )


def triangle_outliers(graph: Graph) -> DataFrame:
    """Measure how far each vertex of degree 2 or more deviates from the power law relating triangles to degree.

    ``ln(1 + triangles)`` is regressed on ``ln(degree)`` by least squares. An ``outlier_ratio`` far below 1 indicates a
    star, and far above 1 a near-clique (Akoglu et al., PAKDD 2010).
    """
    x, y = "ln(degree)", "ln(1 + triangles)"
    points = materialize(
        vertex_degree_and_triangles(graph).filter("degree >= 2"),
        mean_x=f"avg({x})",
        mean_y=f"avg({y})",
        slope=f"if(min(degree) = max(degree), 0D, regr_slope({y}, {x}))",
    )
    mean_x, mean_y, slope = (
        lit(points.metrics[name]).cast("double")
        for name in ("mean_x", "mean_y", "slope")
    )
    fitted = points.df.withColumn("fitted", exp(mean_y + slope * (expr(x) - mean_x)))
    return fitted.selectExpr("*", "(1 + triangles) / fitted AS outlier_ratio")


def approx_clustering(
    graph: Graph,
    tolerance: float = 0.02,
    failure_probability: float = 1e-8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``band_start, vertices, wedges`` and the estimated ``closed_share`` of wedges per log2 degree bucket.

    Uses uniform wedge sampling instead of listing triangles. The sample size per bucket follows from Hoeffding's bound
    and is independent of the graph's size (Seshadhri et al., SDM 2013).
    """
    samples_per_bucket = math.ceil(
        math.log(2 / failure_probability) / (2 * tolerance**2)
    )
    centers = graph.degrees.df.filter("degree >= 2").selectExpr(
        "vertex",
        "degree",
        "shiftleft(1L, length(bin(degree)) - 1) AS band_start",
        f"{_WEDGE_COUNT_SQL} AS own_wedges",
    )
    buckets = materialize(
        centers.groupBy("band_start").agg(
            expr("count(*) AS vertices"), expr("sum(own_wedges) AS wedges")
        )
    )
    expected_samples = expr(f"own_wedges / wedges * {samples_per_bucket}")
    sampled_centers = materialize(
        centers.join(with_join_hint(buckets.df, buckets.rows), "band_start")
        .withColumn(
            "draws", floor(expected_samples + priority(seed, "vertex") / PRIORITY_RANGE)
        )
        .filter("draws > 0"),
        draws="coalesce(sum(draws), 0)",
    )
    sample_count = sampled_centers.metrics["draws"]

    first_pos = priority(seed, "vertex", "draw") % col("degree")
    second_pos = (
        first_pos + 1 + priority(seed, "vertex", -col("draw")) % (col("degree") - 1)
    ) % col("degree")
    sampled_positions = sampled_centers.df.selectExpr(
        "*", "explode(sequence(1L, draws)) AS draw"
    ).select(
        "band_start",
        "vertex",
        "draw",
        explode(array(first_pos, second_pos)).alias("position"),
    )
    arcs = graph.attach(
        graph.arcs(),
        "vertex",
        sampled_centers.df.select("vertex"),
        sampled_centers.rows,
        "left_semi",
    )
    wedges = (
        with_position(arcs, ["neighbor"], within=["vertex"])
        .join(
            with_join_hint(sampled_positions, 2 * sample_count), ["vertex", "position"]
        )
        .groupBy("band_start", "vertex", "draw")
        .agg(expr("min(neighbor) AS u"), expr("max(neighbor) AS v"))
    )
    closed_wedges = graph.edges.join(with_join_hint(wedges, sample_count), ["u", "v"])
    closed_fractions = (
        closed_wedges.selectExpr("band_start", "1L AS closed", "0L AS draws")
        .unionByName(
            sampled_centers.df.selectExpr("band_start", "0L AS closed", "draws")
        )
        .groupBy("band_start")
        .agg(expr("sum(closed) / sum(draws) AS closed_share"))
    )
    return buckets.df.join(closed_fractions, "band_start")
