"""Measure the accuracy of the sampled estimate on a given graph, and determine the sample size it needs."""

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, greatest, lit, struct

from tricorne.functions.draws import DEFAULT_SEED, PRIORITY_RANGE, priority
from tricorne.functions.estimator import MIN_CAPACITY, validate_capacity, scale_factor
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import edge_triangles, find_triangles, list_triangles
from tricorne.plans.selection import PriorityHistogram


def capacity_sweep(
    graph: Graph,
    percents: Sequence[int] = (5, 10, 20, 50, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the triangle estimate and its ``relative_error`` for each ``sample_percent`` of the edges.

    The samples are nested, so the triangles only need to be listed once: a triangle belongs to every sample whose
    cutoff is above its highest edge priority.
    """
    histogram = PriorityHistogram(
        graph.edges.select(priority(seed, "u", "v").alias("priority"))
    )
    edge_count = histogram.total
    capacities = [
        max(MIN_CAPACITY, edge_count * percent // 100) for percent in percents
    ]
    cutoffs = histogram.cutoffs(capacities)
    max_priority = greatest(*(priority(seed, *edge) for edge in ("ab", "ac", "bc")))
    samples = [
        struct(
            lit(percent).cast("bigint").alias("sample_percent"),
            lit(capacity).cast("bigint").alias("capacity"),
            scale_factor(lit(edge_count), capacity).alias("xi"),
            count_if(
                col("highest") < (PRIORITY_RANGE if cutoff is None else cutoff)
            ).alias("sample_triangles"),
        )
        for percent, capacity, cutoff in zip(percents, capacities, cutoffs, strict=True)
    ]
    return (
        list_triangles(graph)
        .select(max_priority.alias("highest"))
        .agg(array(*samples).alias("samples"), expr("count(*) AS exact_triangles"))
        .selectExpr("inline(samples)", "exact_triangles")
        .selectExpr(
            "* EXCEPT (exact_triangles)",
            "xi * sample_triangles AS estimate",
            "exact_triangles",
            "try_divide(xi * sample_triangles - exact_triangles, exact_triangles) AS relative_error",
        )
    )


def recommend_capacity(
    graph: Graph, error_percents: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Return the minimum ``capacity`` that keeps the predicted relative standard error within each ``error_percent``.

    The prediction uses three totals, which are also returned: ``edges``, ``triangles``, and ``sharing_pairs``, the
    number of triangle pairs that share an edge.
    """
    edge_count, triangle_count, sharing_pairs = (
        edge_triangles(graph)
        .selectExpr(
            "count(*)",
            "coalesce(sum(triangles), 0) div 3",
            "coalesce(sum(triangles * (triangles - 1) div 2), 0)",
        )
        .first()
    )
    recommendations = [
        struct(
            lit(percent).cast("bigint").alias("error_percent"),
            lit(
                min_required_capacity(
                    edge_count, triangle_count, sharing_pairs, percent
                )
            )
            .cast("bigint")
            .alias("capacity"),
        )
        for percent in error_percents
    ]
    return graph.spark.tvf.inline(array(*recommendations)).selectExpr(
        "error_percent",
        f"{edge_count}L AS edges",
        f"{triangle_count}L AS triangles",
        f"{sharing_pairs}L AS sharing_pairs",
        "capacity",
    )


def min_required_capacity(
    edge_count: int, triangle_count: int, sharing_pairs: int, error_percent: int
) -> int | None:
    """Return the minimum capacity that meets the target standard error, or None if there are no triangles."""
    if not triangle_count:
        return None

    def meets_error_target(capacity: int) -> bool:
        inverse_rate = max(1, Fraction(edge_count, capacity))
        variance = triangle_count * (inverse_rate**3 - 1) + 2 * sharing_pairs * (
            inverse_rate - 1
        )
        return variance <= Fraction(triangle_count * error_percent, 100) ** 2

    return bisect_left(range(edge_count), True, lo=MIN_CAPACITY, key=meets_error_target)


def duplicate_bias(rows: DataFrame, capacity: int) -> DataFrame:
    """Return a one-row summary of the bias from sampling raw rows, where duplicate edges are sampled more often.

    ``bias_factor`` is ``expected_estimate`` divided by the true count: 1 without duplicates, and up to 8 if every edge
    appears in both directions.
    """
    graph = Graph.from_rows(rows, copies="count(*)")
    (row_count,) = graph.pairs.selectExpr("coalesce(sum(copies), 0)").first()
    sample_rate = f"{min(1.0, validate_capacity(capacity) / max(row_count, 1))}D"
    bias_sql = " * ".join(
        f"(1 - pow(1 - {sample_rate}, {edge}_copies)) / {sample_rate}"
        for edge in ("ab", "ac", "bc")
    )
    return find_triangles(graph, "copies").selectExpr(
        f"{row_count}L AS edge_rows",
        f"{sample_rate} AS chance",
        "count(*) AS triangles",
        "coalesce(sum(ab_copies * ac_copies * bc_copies), 0) AS multigraph_triangles",
        f"coalesce(sum({bias_sql}), 0D) AS expected_estimate",
        f"avg({bias_sql}) AS bias_factor",
    )
