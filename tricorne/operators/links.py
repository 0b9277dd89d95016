"""Link prediction: score and suggest links based on common neighbours."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tricorne.functions import link_arrays as steps
from tricorne.operators.edges import canonical_edges, with_ordered_endpoints
from tricorne.operators.graph import Graph
from tricorne.operators.neighbors import common_neighbors, new_triangles
from tricorne.plans.joins import (
    with_join_hint,
    hot_key_threshold,
    lookup_join,
    repartition_by_key,
)
from tricorne.plans.materialize import Stored, materialize
from tricorne.plans.relay import max_chunk_rows, run_array_pipeline, pipeline_task_count

# Floating-point rounding can leave a sum just below a threshold that it equals mathematically.
_ROUNDING_TOLERANCE = 1e-9
# Fraction of the minimum score that a vertex may prune. Higher values enumerate fewer pairs but fully score more.
_PRUNED_SCORE_FRACTION = 0.25


def score_pairs(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add neighbourhood similarity scores to distinct candidate rows with vertex columns ``src`` and ``dst``.

    The scores are ``linked, common_neighbors, jaccard, adamic_adar, resource_allocation, min_degree, max_degree``. They
    are null for self-loops and rows with a null endpoint. A vertex that is not in the graph has no neighbours.
    """
    pairs = materialize(canonical_edges(candidates))
    existing_edges = graph.edges.join(
        with_join_hint(pairs.df, pairs.rows), ["u", "v"], "left_semi"
    )
    pair_degrees = pairs.df
    for endpoint in "uv":
        degrees = graph.degrees.df.toDF(endpoint, f"{endpoint}_degree")
        pair_degrees = lookup_join(
            pair_degrees,
            degrees,
            [endpoint],
            "left",
            table_size=graph.degrees.rows,
            probe=pairs.df,
        )
    scores = (
        pair_degrees.join(
            _aggregate_neighbor_scores(
                graph, common_neighbors(graph, pairs.df, pairs.rows)
            ),
            ["u", "v"],
            "left",
        )
        .join(existing_edges.selectExpr("u", "v", "true AS linked"), ["u", "v"], "left")
        .fillna(0)
        .selectExpr(
            "u",
            "v",
            "linked IS NOT NULL AS linked",
            "common_neighbors",
            "coalesce(try_divide(common_neighbors, u_degree + v_degree - common_neighbors), 0D) AS jaccard",
            "adamic_adar",
            "resource_allocation",
            "least(u_degree, v_degree) AS min_degree",
            "greatest(u_degree, v_degree) AS max_degree",
        )
    )
    # A null endpoint gives u = v, just like a self-loop, so the row matches no scored pair.
    return lookup_join(
        with_ordered_endpoints(candidates),
        scores,
        ["u", "v"],
        "left",
        table_size=pairs.rows,
    ).drop("u", "v")


def suggest_links(graph: Graph, min_score: float = 0.5) -> DataFrame:
    """Return ``u, v, common_neighbors, score`` for every unlinked pair that scores at least ``min_score``.

    The score is the resource allocation index: the sum of ``1 / degree`` over the common neighbours. The result is
    exact and uses prefix filtering (Bayardo et al., WWW 2007). Each vertex prunes its highest-degree neighbours while
    their total contribution stays below a fraction of ``min_score``, so hubs are nearly always pruned. A qualifying
    pair must get the remaining score from neighbours that neither endpoint pruned. Such pairs are then scored in full.
    """
    if min_score <= 0:
        raise ValueError(f"min_score must be positive, got {min_score}")
    relaxed_min_score = min_score - 2 * _ROUNDING_TOLERANCE
    spark = graph.spark
    prune_budget = _PRUNED_SCORE_FRACTION * relaxed_min_score
    id_type = dict(graph.pairs.dtypes)["u"]
    prefix_lists = _build_prefix_lists(graph, relaxed_min_score, prune_budget, id_type)
    candidates = run_array_pipeline(
        prefix_lists.df,
        pipeline_task_count(spark, prefix_lists.metrics["pairs"]),
        f"src {id_type}, dst {id_type}",
        partial(steps.pair_members, rows=2 * max_chunk_rows(spark)),
        partial(steps.add_up_pairs, min_sum=relaxed_min_score - prune_budget),
    )
    join_inputs = with_ordered_endpoints(candidates), graph.edges
    pairs, edges = (
        repartition_by_key(df.select("u", "v"), graph.size, "u", "v")
        for df in join_inputs
    )
    unlinked_pairs = Graph.from_pairs(
        pairs.join(edges.hint("shuffle_hash"), ["u", "v"], "left_anti")
    )

    def wedge_sql(side: str, opposite_vertex: str) -> str:
        return f"{side}_is_new, least({', '.join(side)}), greatest({', '.join(side)}), {opposite_vertex}"

    wedges = ", ".join(
        [wedge_sql("ab", "c"), wedge_sql("ac", "b"), wedge_sql("bc", "a")]
    )
    triangles = new_triangles(graph, unlinked_pairs).filter(
        "int(ab_is_new) + int(ac_is_new) + int(bc_is_new) = 1"
    )
    neighbors = (
        triangles.selectExpr(f"stack(3, {wedges}) AS (is_pair, u, v, neighbor)")
        .filter("is_pair")
        .drop("is_pair")
    )
    scored = _aggregate_neighbor_scores(graph, neighbors).selectExpr(
        "u", "v", "common_neighbors", "resource_allocation AS score"
    )
    return scored.filter(col("score") >= min_score - _ROUNDING_TOLERANCE)


def _build_prefix_lists(
    graph: Graph, min_score: float, aside: float, id_type: str
) -> Stored:
    """Return each vertex's ``degree`` and the ``members`` that did not prune it, with a ``pairs`` count metric.

    ``aside`` is the score budget that each vertex may prune. All vertices prune in the same global order, so any common
    neighbours of a pair that are missing from these lists were all pruned by the same endpoint.
    """
    hubs = materialize(
        graph.degrees.df.filter(f"degree >= {hot_key_threshold(graph.spark)}")
    )
    arcs = graph.arcs()
    for endpoint in ("vertex", "neighbor"):
        hub_degrees = hubs.df.toDF(endpoint, f"{endpoint}_hub")
        arcs = lookup_join(
            arcs,
            hub_degrees,
            [endpoint],
            "left",
            table_size=hubs.rows,
            key_counts=hubs.df.toDF(endpoint, "count"),
        )
    prefix_lists = run_array_pipeline(
        arcs.fillna(0, ["vertex_hub", "neighbor_hub"]),
        pipeline_task_count(graph.spark, 2 * graph.size),
        f"degree BIGINT, members ARRAY<{id_type}>",
        steps.deal_by_neighbor,
        steps.add_degrees,
        partial(steps.set_aside, min_score=min_score, aside=aside),
        steps.list_members,
    )
    pair_count_sql = "coalesce(sum(size(members) * (size(members) - 1L)), 0) div 2"
    return materialize(prefix_lists.filter("size(members) > 1"), pairs=pair_count_sql)


def _aggregate_neighbor_scores(graph: Graph, neighbors: DataFrame) -> DataFrame:
    """Aggregate ``u, v, neighbor`` rows into ``u, v, common_neighbors, adamic_adar, resource_allocation``."""
    materialized = materialize(neighbors)
    degrees = graph.degrees.df.withColumnRenamed("vertex", "neighbor")
    return (
        lookup_join(
            materialized.df,
            degrees,
            ["neighbor"],
            table_size=graph.degrees.rows,
            rows_size=materialized.rows,
        )
        .groupBy("u", "v")
        .agg(
            expr("count(*) AS common_neighbors"),
            expr("sum(1 / ln(degree)) AS adamic_adar"),
            expr("sum(1 / degree) AS resource_allocation"),
        )
    )
