"""Exact triangle counts and derived statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tricorne.operators import (
    butterflies,
    changes,
    clustering,
    groups,
    links,
    motifs,
    rewiring,
    triangles,
)
from tricorne.operators.graph import Graph
from tricorne.plans.materialize import frees_scratch
from tricorne.queries.inputs import feed, materialize_feed_graph, lazy_feed_graph
from tricorne.sources.tables import read_table


@frees_scratch
def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the graph."""
    return triangles.count_triangles(lazy_feed_graph(spark, data_dir))


@frees_scratch
def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per triangle."""
    return triangles.list_triangles(lazy_feed_graph(spark, data_dir))


@frees_scratch
def local_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per vertex, including vertices with none."""
    return triangles.vertex_triangles(lazy_feed_graph(spark, data_dir))


@frees_scratch
def closing_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vertex, count the raw edge rows that connect two of its neighbours."""
    return motifs.closing_edge_counts(feed(spark, data_dir))


@frees_scratch
def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's support (triangle count) and the neighbourhood overlap of its endpoints."""
    return clustering.edge_support(materialize_feed_graph(spark, data_dir))


@frees_scratch
def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local clustering coefficient of each vertex."""
    return clustering.local_clustering(lazy_feed_graph(spark, data_dir))


@frees_scratch
def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row graph summary: size, wedge and triangle counts, transitivity and mean clustering."""
    return clustering.global_clustering(lazy_feed_graph(spark, data_dir))


@frees_scratch
def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree distribution with the mean clustering coefficient for each degree."""
    return clustering.clustering_by_degree(lazy_feed_graph(spark, data_dir))


@frees_scratch
def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by triangle count."""
    return clustering.top_triangle_vertices(lazy_feed_graph(spark, data_dir))


@frees_scratch
def triangle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each vertex's triangle count deviates from the count predicted by its degree."""
    return clustering.triangle_outliers(lazy_feed_graph(spark, data_dir))


@frees_scratch
def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by directed motif, using the edge directions in the input."""
    return motifs.directed_census(feed(spark, data_dir))


@frees_scratch
def strongest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 triangles by the product of their edge multiplicities."""
    return motifs.strongest_triangles(feed(spark, data_dir))


@frees_scratch
def four_clique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 4-cliques per vertex, omitting vertices with none."""
    return motifs.four_clique_counts(lazy_feed_graph(spark, data_dir))


@frees_scratch
def triangle_closure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of triangles closed per day, with time-to-closure statistics."""
    return motifs.closure_times(feed(spark, data_dir, "created_at"))


@frees_scratch
def triangle_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that gain or lose triangles when the change feed is applied."""
    return changes.snapshot_diff(
        feed(spark, data_dir), read_table(spark, data_dir, "edge_changes")
    )


@frees_scratch
def ego_network_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and triangle count of each account's ego network."""
    return groups.edge_list_summaries(
        read_table(spark, data_dir, "ego_edges"), "ego_id"
    )


@frees_scratch
def group_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles in the subgraph induced by each group's members."""
    return groups.group_cohesion(
        materialize_feed_graph(spark, data_dir),
        read_table(spark, data_dir, "group_members"),
    )


@frees_scratch
def membership_butterflies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the butterflies (two groups sharing two accounts) that each group and account belongs to."""
    return butterflies.count_butterflies(read_table(spark, data_dir, "group_members"))


@frees_scratch
def rewired_triangle_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the graph's triangle count with those of five random graphs with the same degree sequence."""
    return rewiring.rewired_baseline(materialize_feed_graph(spark, data_dir))


@frees_scratch
def score_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common-neighbour link prediction scores for each candidate pair."""
    candidates = read_table(spark, data_dir, "candidate_pairs").drop("accepted")
    scored = links.score_pairs(materialize_feed_graph(spark, data_dir), candidates)
    return scored.select(
        "pair_id", "linked", "common_neighbors", "jaccard", "adamic_adar"
    )


@frees_scratch
def suggest_closing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-adjacent vertex pairs with a high resource allocation index."""
    return links.suggest_links(materialize_feed_graph(spark, data_dir))


@frees_scratch
def copurchase_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of the co-purchase graph, which connects parts that share an order."""
    line_items = read_table(spark, data_dir, "lineitem")
    graph = Graph.from_rows(
        groups.co_occurrences(line_items, "l_orderkey", "l_partkey")
    )
    part_count = line_items.selectExpr("count(DISTINCT l_partkey)").scalar()
    edge_count = lit(graph.size).cast("bigint")
    return triangles.count_triangles(graph).select(
        part_count.alias("vertices"), edge_count.alias("edges"), "triangles"
    )
