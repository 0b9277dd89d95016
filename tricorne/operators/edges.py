"""Build simple graphs, degrees and adjacency lists from raw edge rows (``src``, ``dst``).

Raw rows may contain duplicates, reversed edges, self-loops and null endpoints. Rows with a null endpoint are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.functions.columns import aliased_exprs
from tricorne.plans.joins import aggregate_high_cardinality, lookup_join
from tricorne.plans.materialize import materialize
from tricorne.plans.ordering import with_position

DEFAULT_ADJACENCY_CHUNK_SIZE = 40_000
HAS_BOTH_ENDPOINTS = "src IS NOT NULL AND dst IS NOT NULL"


def drop_null_endpoints(rows: DataFrame) -> DataFrame:
    """Drop rows where ``src`` or ``dst`` is null."""
    return rows.filter(HAS_BOTH_ENDPOINTS)


def with_ordered_endpoints(rows: DataFrame) -> DataFrame:
    """Add the smaller endpoint as ``u`` and the larger as ``v``. Integer ids become BIGINT; others keep their type."""
    dtypes = dict(rows.select("src", "dst").dtypes)
    endpoints_sql = ", ".join(
        f"bigint({name})" if dtypes[name] in ("tinyint", "smallint", "int") else name
        for name in dtypes
    )
    return rows.selectExpr(
        "*", f"least({endpoints_sql}) AS u", f"greatest({endpoints_sql}) AS v"
    )


def undirected_pairs(
    rows: DataFrame,
    by: Sequence[str] = (),
    row_count: int | None = None,
    **attributes: str,
) -> DataFrame:
    """Deduplicate to one row per unordered pair ``u <= v`` and value of ``by``, keeping self-loops.

    ``attributes`` are SQL aggregates over the rows of a pair, such as ``copies="count(*)"``. If ``row_count``, an upper
    bound on the number of rows, is given, each task holds a fixed number of pairs.
    """
    return aggregate_high_cardinality(
        with_ordered_endpoints(drop_null_endpoints(rows)),
        row_count,
        [*by, "u", "v"],
        *aliased_exprs(**attributes),
    )


def canonical_edges(
    rows: DataFrame, by: Sequence[str] = (), **attributes: str
) -> DataFrame:
    """Return the edges of the simple undirected graph: ``undirected_pairs`` without self-loops, so ``u < v``."""
    return undirected_pairs(rows.filter("src <> dst"), by, **attributes)


def vertices(rows: DataFrame) -> DataFrame:
    """Return every distinct endpoint as ``vertex``, including those that only have a self-loop."""
    return (
        drop_null_endpoints(rows)
        .selectExpr("explode(array(src, dst)) AS vertex")
        .distinct()
    )


def symmetrize(
    rows: DataFrame, *keep: str, ends: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Emit each row in both directions as ``vertex`` and ``neighbor``, along with the expressions in ``keep``."""
    src_col, dst_col = ends
    forward = f"named_struct('vertex', {src_col}, 'neighbor', {dst_col})"
    backward = f"named_struct('vertex', {dst_col}, 'neighbor', {src_col})"
    return rows.selectExpr(*keep, f"inline(array({forward}, {backward}))")


def vertex_degrees(rows: DataFrame) -> DataFrame:
    """Count distinct neighbours per ``vertex`` as ``degree``, ``out_degree`` and ``in_degree``, ignoring self-loops."""
    pairs = undirected_pairs(
        rows,
        row_count=rows.count(),
        upward="bool_or(src < dst)",
        downward="bool_or(src > dst)",
    )
    return (
        symmetrize(pairs, "upward", "downward", ends=("u", "v"))
        .groupBy("vertex")
        .agg(
            expr("count_if(vertex <> neighbor) AS degree"),
            expr("count_if(if(vertex < neighbor, upward, downward)) AS out_degree"),
            expr("count_if(if(vertex < neighbor, downward, upward)) AS in_degree"),
        )
    )


def adjacency_lists(
    rows: DataFrame, row_id: str, piece_size: int = DEFAULT_ADJACENCY_CHUNK_SIZE
) -> DataFrame:
    """Build sorted, undirected adjacency lists in chunks of ``piece_size`` entries, keeping duplicates.

    Returns ``vertex, piece_no, neighbors, list_size``. Lists that fit in one chunk use a plain aggregation. Longer ones
    are first numbered across the cluster, where the unique column ``row_id`` avoids skew from heavily duplicated edges.
    """
    entries = symmetrize(drop_null_endpoints(rows), row_id)
    long_lists = materialize(
        entries.groupBy("vertex").count().filter(f"count > {piece_size}")
    )

    def join_long_lists(how: str) -> DataFrame:
        return lookup_join(
            entries,
            long_lists.df,
            ["vertex"],
            how,
            table_size=long_lists.rows,
            key_counts=long_lists.df,
        )

    neighbors = expr("sort_array(collect_list(neighbor)) AS neighbors")
    short_lists = (
        join_long_lists("left_anti")
        .repartition("vertex")
        .groupBy("vertex")
        .agg(expr("0L AS piece_no"), neighbors, expr("count(*) AS list_size"))
    )
    if not long_lists.rows:
        return short_lists
    chunked_lists = (
        with_position(join_long_lists("inner"), ["neighbor", row_id], within=["vertex"])
        .groupBy("vertex", expr(f"position div {piece_size} AS piece_no"))
        .agg(neighbors, expr("max(count) AS list_size"))
    )
    return short_lists.unionByName(chunked_lists)


def profile_feed(rows: DataFrame) -> DataFrame:
    """Count rows with null endpoints, self-loops, duplicates, reversals and new edges per ``batch_id``.

    An edge is new in the first batch that contains it in either direction, and counts as one reversal in the first
    batch that contains the opposite direction. All its other rows are duplicates, so no row ordering is needed.
    """
    edges = canonical_edges(
        rows,
        upward="min(batch_id) FILTER (WHERE src < dst)",
        downward="min(batch_id) FILTER (WHERE src > dst)",
    )
    first_seen_counts = (
        edges.selectExpr(
            "stack(2, least(upward, downward), true,"
            " if(upward IS NULL OR downward IS NULL, NULL, greatest(upward, downward)), false) AS (batch_id, is_new)"
        )
        .groupBy("batch_id")
        .agg(
            expr("count_if(NOT is_new) AS reversals"),
            expr("count_if(is_new) AS new_edges"),
        )
    )
    totals = rows.groupBy("batch_id").agg(
        expr("count(*) AS row_count"),
        expr("count_if(src IS NULL OR dst IS NULL) AS null_ends"),
        expr("count_if(src = dst) AS loops"),
    )
    return totals.join(first_seen_counts, "batch_id", "left").selectExpr(
        "batch_id",
        "row_count",
        "null_ends",
        "loops",
        "row_count - null_ends - loops - coalesce(reversals + new_edges, 0) AS repeats",
        "coalesce(reversals, 0) AS reversals",
        "coalesce(new_edges, 0) AS new_edges",
    )
