"""Input helpers shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tricorne.functions.estimator import default_capacity_for
from tricorne.operators.graph import Graph
from tricorne.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the raw edge feed, followed by ``src`` and ``dst``."""
    return read_table(spark, data_dir, "raw_edges").select(*columns, "src", "dst")


def materialize_feed_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Materialize the simple undirected graph of the raw edge feed, for queries that read it repeatedly."""
    return Graph.from_rows(feed(spark, data_dir))


def lazy_feed_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Return a lazy view of the feed's simple undirected graph, for queries that search it only once."""
    return Graph.view(feed(spark, data_dir))


def default_feed_capacity(spark: SparkSession, data_dir: str) -> int:
    """Return the default sample capacity for the raw edge feed."""
    return default_capacity_for(feed(spark, data_dir).count())
