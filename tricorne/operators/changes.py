"""Change feeds of edge additions and removals: ``change_no, op, src, dst``. Events may be late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.operators.edges import canonical_edges
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import explode_corners, find_triangles

_INVALID_REASON_SQL = """CASE
    WHEN op IS NULL OR op NOT IN ('add', 'remove') THEN 'unknown_op'
    WHEN src IS NULL OR dst IS NULL THEN 'null_end'
    WHEN src = dst THEN 'loop'
END"""
IS_VALID_CHANGE = f"{_INVALID_REASON_SQL} IS NULL"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes whose ``op`` is exactly ``add`` or ``remove`` and whose endpoints are non-null and differ."""
    return changes.filter(IS_VALID_CHANGE)


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes with a ``reason``: ``unknown_op``, ``null_end`` or ``loop``."""
    return changes.selectExpr("*", f"{_INVALID_REASON_SQL} AS reason").filter(
        "reason IS NOT NULL"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return ``u, v, last_change_no, present`` from each vertex pair's latest valid change, by ``change_no``."""
    return canonical_edges(
        filter_valid_changes(changes),
        last_change_no="max(change_no)",
        present="max_by(op = 'add', change_no)",
    )


def snapshot_diff(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``vertex, triangles_before, triangles_after, gained, lost`` for vertices whose triangles change.

    Both versions of the graph are searched in one pass, with each edge flagged by the versions that contain it.
    """
    history = rows.select("src", "dst").unionByName(
        filter_valid_changes(changes).selectExpr(
            "src", "dst", "change_no", "op = 'add' AS adds"
        ),
        allowMissingColumns=True,
    )
    graph = Graph.view(
        history,
        old="bool_or(change_no IS NULL)",
        new="coalesce(max_by(adds, change_no), true)",
    )
    triangles = find_triangles(graph, "old", "new")
    return (
        explode_corners(
            triangles,
            "ab_old AND ac_old AND bc_old AS old",
            "ab_new AND ac_new AND bc_new AS new",
        )
        .groupBy("vertex")
        .agg(
            expr("count_if(old) AS triangles_before"),
            expr("count_if(new) AS triangles_after"),
            expr("count_if(new AND NOT old) AS gained"),
            expr("count_if(old AND NOT new) AS lost"),
        )
        .filter("gained > 0 OR lost > 0")
    )
