"""Queries on the raw edge feed: batching, data quality profiling, and the underlying simple graph."""

from pyspark.sql import DataFrame, SparkSession

from tricorne.operators import batching, edges
from tricorne.plans.materialize import frees_scratch
from tricorne.queries.inputs import feed, default_feed_capacity


@frees_scratch
def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows consecutively in arrival order and assign them to batches of 40,000."""
    return batching.assign_batches(
        feed(spark, data_dir, "arrival_no"), ["arrival_no"], name="new_batch_id"
    )


@frees_scratch
def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sample size, sampling phase and scale factor after each batch."""
    valid_df = edges.drop_null_endpoints(feed(spark, data_dir, "batch_id"))
    return batching.batch_progress(valid_df, default_feed_capacity(spark, data_dir))


@frees_scratch
def edge_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null endpoints, self-loops, duplicates, reversed duplicates and new edges in each batch."""
    return edges.profile_feed(feed(spark, data_dir, "batch_id"))


@frees_scratch
def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct undirected edges, with the smaller endpoint first."""
    return edges.canonical_edges(feed(spark, data_dir))


@frees_scratch
def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertices, including those that appear only in self-loops."""
    return edges.vertices(feed(spark, data_dir))


@frees_scratch
def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the undirected degree, out-degree and in-degree of each vertex."""
    return edges.vertex_degrees(feed(spark, data_dir))


@frees_scratch
def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vertex's sorted adjacency list, including duplicates, in chunks of 40,000."""
    return edges.adjacency_lists(
        feed(spark, data_dir, "arrival_no"), row_id="arrival_no"
    )
