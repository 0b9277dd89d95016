"""Iterative graph queries for dense subgraphs, community detection and ranking, run to convergence."""

from pyspark.sql import DataFrame, SparkSession

from tricorne.operators import communities, components, modularity, peeling, ranking
from tricorne.plans.materialize import frees_scratch
from tricorne.queries.inputs import materialize_feed_graph, lazy_feed_graph


@frees_scratch
def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of each vertex."""
    return peeling.core_numbers(lazy_feed_graph(spark, data_dir))


@frees_scratch
def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-truss: the maximal subgraph in which every edge belongs to at least two triangles."""
    return peeling.k_truss(lazy_feed_graph(spark, data_dir), k=4)


@frees_scratch
def truss_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the truss number of each edge."""
    return peeling.truss_numbers(lazy_feed_graph(spark, data_dir))


@frees_scratch
def triangle_densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a vertex set with high triangle density (triangles per vertex)."""
    return peeling.densest_subgraph(lazy_feed_graph(spark, data_dir))


@frees_scratch
def component_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles in each connected component."""
    return components.component_triangles(materialize_feed_graph(spark, data_dir))


@frees_scratch
def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges."""
    return communities.triangle_communities(lazy_feed_graph(spark, data_dir))


@frees_scratch
def structural_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vertices by neighbourhood similarity, and identify bridge vertices and outliers."""
    return communities.structural_clusters(materialize_feed_graph(spark, data_dir))


@frees_scratch
def triangle_weighted_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the graph into disjoint communities that cut few triangles."""
    return modularity.triangle_partition(lazy_feed_graph(spark, data_dir))


@frees_scratch
def triangle_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank using only edges that belong to a triangle."""
    return ranking.triangle_pagerank(lazy_feed_graph(spark, data_dir))
