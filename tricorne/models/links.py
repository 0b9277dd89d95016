"""Link prediction: estimate which suggested links will be accepted."""

from pyspark.sql import DataFrame

from tricorne.models.classifier import fit_and_score
from tricorne.operators.edges import drop_null_endpoints
from tricorne.operators.graph import Graph
from tricorne.operators.links import score_pairs

FEATURES = (
    "src = dst",
    "linked",
    "common_neighbors > 0",
    "ln(1 + common_neighbors)",
    "sqrt(jaccard)",
    "ln(1 + adamic_adar)",
    "sqrt(resource_allocation)",
    "ln(1 + min_degree)",
    "ln(1 + max_degree)",
)


def compute_pair_features(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Drop candidates with a null endpoint and add the input columns for ``FEATURES``."""
    scored = score_pairs(graph, drop_null_endpoints(candidates))
    score_cols = [name for name in scored.columns if name not in candidates.columns]
    return scored.fillna(0, score_cols).fillna(False, ["linked"])


def predict_links(graph: Graph, candidates: DataFrame, output_dir: str) -> DataFrame:
    """Train on ``pair_id, src, dst, accepted`` rows; return ``pair_id, score`` for unlabelled and holdout pairs."""
    scored = fit_and_score(
        compute_pair_features(graph, candidates),
        "pair_id",
        "accepted",
        FEATURES,
        output_dir,
    )
    return scored.filter("NOT trained_on").drop("trained_on")
