"""Connected components by randomised contraction (Boegeholz et al., ICDE 2020).

In each pass, every vertex merges into the lowest-hash vertex it is known to be connected to. Direct neighbours alone
eliminate a constant fraction of the vertices regardless of the graph's shape, so even a long path takes a logarithmic
number of passes, each on a smaller table than the last. Tasks also follow paths within their own partition before the
shuffle, which usually reduces the number of passes to three or four.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.functions.edge_arrays import local_leaders
from tricorne.operators.edges import canonical_edges
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import vertex_degree_and_triangles
from tricorne.plans.joins import lookup_join, refine_row_bound
from tricorne.plans.materialize import Stored, materialize

# Maximum number of edges that a task contracts locally at a time.
_CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Return ``vertex, component`` for every endpoint of the ``u, v`` rows; a component's id is its smallest vertex."""
    return flatten_merges(_contract_edges(edges, edge_count), "component")


def component_labels(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Return ``vertex, label``. Cheaper than ``connected_components``, as any vertex of a component may label it."""
    return _resolve_final_labels(_contract_edges(edges, edge_count))


def _contract_edges(edges: DataFrame, edge_count: int | None) -> list[Stored]:
    """Return one ``vertex -> label`` table per pass. A pass whose edges fit in one chunk completes the contraction."""
    merges: list[Stored] = []
    contracted: Stored | None = None
    while True:
        is_last_pass = edge_count is not None and edge_count <= _CHUNK_EDGES
        merge = materialize(
            _select_merge_targets(
                edges.coalesce(1) if is_last_pass else edges, seed=len(merges)
            )
        )
        merges.append(merge)
        if is_last_pass:
            return merges
        for endpoint, label_col in (("u", "src"), ("v", "dst")):
            label_lookup = merge.df.withColumnsRenamed(
                {"vertex": endpoint, "label": label_col}
            )
            edges = lookup_join(
                edges,
                label_lookup.drop("count"),
                [endpoint],
                table_size=merge.rows,
                key_counts=label_lookup,
            )
        previous = contracted
        contracted = materialize(canonical_edges(edges.select("src", "dst")))
        edges, edge_count = contracted.df, contracted.rows
        if previous:
            previous.release()
        if not edge_count:
            return merges


def flatten_merges(merges: Sequence[Stored], name: str) -> DataFrame:
    """Resolve successive ``vertex -> label`` tables, mapping each original vertex to the smallest one in its group."""
    labels = materialize(_resolve_final_labels(merges)).df
    groups = materialize(
        labels.groupBy("label").agg(
            expr(f"min(vertex) AS {name}"), expr("count(*) AS count")
        )
    )
    return lookup_join(
        labels, groups.df, ["label"], table_size=groups.rows, key_counts=groups.df
    ).select("vertex", name)


def _resolve_final_labels(merges: Sequence[Stored]) -> DataFrame:
    """Return ``vertex, label`` with the final label of each vertex in the first table.

    The labels of one table are the vertices of the next; a label missing from the next table is final. The tables are
    joined from last to first, so that only the final join is as large as the first table.
    """
    labels = merges[-1].df.select("vertex", "label")
    row_bound = merges[-1].rows
    for merge in reversed(merges[:-1]):
        labels, row_bound = refine_row_bound(labels, row_bound)
        final_labels = labels.toDF("label", "final")
        joined = lookup_join(
            merge.df.select("vertex", "label"),
            final_labels,
            ["label"],
            "left",
            table_size=row_bound,
        )
        labels = joined.selectExpr("vertex", "coalesce(final, label) AS label")
        row_bound = merge.rows
    return labels


def component_triangles(graph: Graph) -> DataFrame:
    """Return ``vertices, edges, triangles`` per ``component``. A vertex with only a self-loop is its own component."""
    return (
        vertex_degree_and_triangles(graph)
        .join(connected_components(graph.edges.select("u", "v")), "vertex", "left")
        .groupBy(expr("coalesce(component, vertex) AS component"))
        .agg(
            expr("count(*) AS vertices"),
            expr("sum(degree) div 2 AS edges"),
            expr("sum(triangles) div 3 AS triangles"),
        )
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``vertex, label, count``: each vertex's merge target and its number of incident edges."""
    id_type = dict(edges.dtypes)["u"]
    hashed_edges = edges.selectExpr(
        "u",
        "v",
        *(f"xxhash64({seed}, {endpoint}) AS {endpoint}_draw" for endpoint in "uv"),
    )
    find_leaders = partial(local_leaders, chunk_edges=_CHUNK_EDGES)
    candidates = hashed_edges.mapInArrow(
        find_leaders, f"vertex {id_type}, leader {id_type}, draw BIGINT, count BIGINT"
    )
    return candidates.groupBy("vertex").agg(
        expr("min_by(leader, draw) AS label"), expr("sum(count) AS count")
    )
