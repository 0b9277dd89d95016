"""Models trained on triangle features. Pass ``model_folder`` to persist a model after the application ends."""

from pyspark.sql import DataFrame, SparkSession

from tricorne.models.links import predict_links
from tricorne.models.roles import assign_roles
from tricorne.models.spam import classify_spam
from tricorne.plans.materialize import frees_scratch, scratch_path
from tricorne.queries.inputs import feed, materialize_feed_graph, lazy_feed_graph
from tricorne.sources.tables import read_table


@frees_scratch
def link_prediction(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict the acceptance probability of each unlabelled or held-out candidate pair."""
    candidates = read_table(spark, data_dir, "candidate_pairs")
    return predict_links(
        materialize_feed_graph(spark, data_dir),
        candidates,
        model_folder or scratch_path(spark, "link_model"),
    )


@frees_scratch
def spam_vertex_classifier(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict the probability that each account is spam."""
    labels = read_table(spark, data_dir, "vertex_labels")
    return classify_spam(
        feed(spark, data_dir), labels, model_folder or scratch_path(spark, "spam_model")
    )


@frees_scratch
def vertex_roles(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Assign each vertex one of five structural roles."""
    return assign_roles(
        lazy_feed_graph(spark, data_dir), model_folder or scratch_path(spark, "roles")
    )
