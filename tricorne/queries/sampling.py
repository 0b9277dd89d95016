"""Queries that sample edges from a stored feed, compute estimates from the samples, and evaluate their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tricorne.functions.draws import DEFAULT_SEED, portable_priority
from tricorne.functions.estimator import MIN_CAPACITY
from tricorne.operators import accuracy, backfill, clustering, estimation, sampling
from tricorne.operators.edges import canonical_edges, drop_null_endpoints
from tricorne.operators.graph import Graph
from tricorne.operators.groups import co_occurrences
from tricorne.operators.sampling import Reservoir
from tricorne.plans.materialize import frees_scratch, materialize, scratch_path
from tricorne.queries.inputs import (
    feed,
    default_feed_capacity,
    materialize_feed_graph,
    lazy_feed_graph,
)
from tricorne.sources.tables import read_table

EGO_CAPACITY = 100
COPURCHASE_BATCHES = 4


@frees_scratch
def bernoulli_edge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a Bernoulli sample of rows, with an inclusion probability that decreases as the feed grows."""
    return sampling.admitted_rows(
        _read_complete_rows(spark, data_dir),
        default_feed_capacity(spark, data_dir),
        "arrival_no",
    )


@frees_scratch
def rejected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have no matching row from the same batch in the Bernoulli sample."""
    return sampling.get_rejected_rows(
        _read_complete_rows(spark, data_dir), bernoulli_edge_sample(spark, data_dir)
    )


@frees_scratch
def reservoir_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a fixed-size uniform sample of the distinct edges."""
    return Reservoir.draw(
        _read_edges_with_first_batch(spark, data_dir),
        default_feed_capacity(spark, data_dir),
    ).rows.drop("priority")


@frees_scratch
def reservoir_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved reservoir with the last batch and report which edges are retained, evicted and added."""
    edges_df = materialize(_read_edges_with_first_batch(spark, data_dir)).df
    (last_batch,) = (
        feed(spark, data_dir, "batch_id").selectExpr("max(batch_id)").first()
    )
    existing_df = edges_df.filter(edges_df.first_batch != last_batch).select("u", "v")
    new_df = edges_df.filter(edges_df.first_batch == last_batch).select("u", "v")
    samples_dir = scratch_path(spark, "samples")
    Reservoir.draw(existing_df, default_feed_capacity(spark, data_dir)).save(
        f"{samples_dir}/before"
    )
    initial_reservoir = Reservoir.load(spark, f"{samples_dir}/before")
    initial_reservoir.add(new_df, new_df.count()).save(f"{samples_dir}/after")
    return sampling.compare_samples(
        initial_reservoir, Reservoir.load(spark, f"{samples_dir}/after")
    )


@frees_scratch
def merge_reservoirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of each batch, then merge them into one uniform sample of the feed's rows."""
    samples_dir = scratch_path(spark, "samples")
    capacity = default_feed_capacity(spark, data_dir)
    sampling.write_batch_samples(
        _read_complete_rows(spark, data_dir), samples_dir, capacity, "arrival_no"
    )
    return sampling.merge_batch_samples(
        spark, samples_dir, capacity, "arrival_no"
    ).rows.drop("priority")


@frees_scratch
def coordinated_edge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a fixed-size edge sample that other engines can reproduce exactly."""
    return sampling.coordinated_sample(
        canonical_edges(feed(spark, data_dir)), default_feed_capacity(spark, data_dir)
    )


@frees_scratch
def triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph's triangle count from one fixed-size sample."""
    return estimation.estimate_triangles(
        lazy_feed_graph(spark, data_dir), default_feed_capacity(spark, data_dir)
    )


@frees_scratch
def estimate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the running estimate after each batch of the stored feed, without running a streaming query."""
    edges_df = canonical_edges(
        feed(spark, data_dir, "batch_id"), batch_id="min(batch_id)"
    )
    return backfill.estimate_by_batch(
        edges_df, default_feed_capacity(spark, data_dir)
    ).drop("batch_id", "estimate_rounded_xi")


@frees_scratch
def row_estimate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the running estimate from a sample of raw rows, to show the effect of duplicates."""
    valid_df = _read_complete_rows(spark, data_dir)
    capacity = default_feed_capacity(spark, data_dir)
    return backfill.estimate_rows_by_batch(valid_df, capacity, "arrival_no").drop(
        "batch_id"
    )


@frees_scratch
def copurchase_estimate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the running estimate with the exact count on the co-purchase graph, with orders in four batches."""
    line_items_df = read_table(spark, data_dir, "lineitem")
    pairs_df = co_occurrences(line_items_df, "l_orderkey", "l_partkey")
    edges_df = canonical_edges(
        pairs_df, batch_id=f"min(pmod(l_orderkey, {COPURCHASE_BATCHES}))"
    )
    capacity = max(MIN_CAPACITY, 2 * line_items_df.count() // 3)
    report_df = backfill.estimate_by_batch(
        edges_df, capacity, portable_priority(DEFAULT_SEED, "u", "v"), with_exact=True
    )
    sample_cols = ["batch_no", "edges_seen", "admitted", "sample_triangles", "xi"]
    return report_df.select(
        *sample_cols, "estimate", "estimate_rounded_xi", "exact_triangles"
    )


@frees_scratch
def estimate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten independent estimates, their mean and its standard error."""
    return estimation.estimate_confidence(
        materialize_feed_graph(spark, data_dir), default_feed_capacity(spark, data_dir)
    )


@frees_scratch
def sparsified_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from the roughly 10% of edges whose endpoints get the same random colour."""
    return estimation.sparsified_estimate(
        lazy_feed_graph(spark, data_dir), scratch_path(spark, "kept_edges")
    )


@frees_scratch
def ego_network_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count of each account's ego network from a sample of 100 edges."""
    graphs = Graph.from_rows(read_table(spark, data_dir, "ego_edges"), by=["ego_id"])
    return estimation.estimate_per_graph(graphs, EGO_CAPACITY)


@frees_scratch
def approx_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of closed wedges per degree bucket without enumerating triangles."""
    return clustering.approx_clustering(materialize_feed_graph(spark, data_dir))


@frees_scratch
def capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the estimation error at five sample sizes."""
    return accuracy.capacity_sweep(lazy_feed_graph(spark, data_dir))


@frees_scratch
def capacity_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum sample sizes for a relative standard error of 1, 2, 5 and 10 percent."""
    return accuracy.recommend_capacity(lazy_feed_graph(spark, data_dir))


@frees_scratch
def duplicate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and reversed edges inflate an estimate that samples raw rows."""
    return accuracy.duplicate_bias(
        feed(spark, data_dir), default_feed_capacity(spark, data_dir)
    )


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_endpoints(feed(spark, data_dir, "arrival_no", "batch_id"))


def _read_edges_with_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_edges(
        feed(spark, data_dir, "batch_id"), first_batch="min(batch_id)"
    )
