"""Triangle listing by joining adjacency lists, for graphs of any size.

Each edge is oriented away from its lower-degree endpoint, and a triangle is found once, by intersecting the out-lists
of its two lowest-ranked vertices (Suri and Vassilvitskii, WWW 2011). A vertex with k out-neighbours needs k neighbours
of similar or higher degree, so out-lists have ``O(sqrt(edges))`` entries and a hub's is nearly empty. Paths through a
hub are never enumerated, and its many incoming edges are spread across several tasks.

Lists too large to broadcast are partitioned for a shuffle hash join. A list is sent once to each task that holds one of
its heads and is only exploded into arcs there, which avoids shuffling or sorting one row per arc.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tricorne.operators.graph import Graph
from tricorne.plans.joins import (
    with_size_bound,
    fits_broadcast,
    has_fixed_width,
    hot_key_threshold,
    lookup_join,
    task_count,
)
from tricorne.plans.materialize import Stored, materialize

# Any vertex ordering gives the same triangles, so degrees are estimated by sampling one edge in this many.
_DEGREE_STRIDE = 16
# Vertices sampled fewer times than the threshold are ordered by id alone. Their lists are short either way, and
# excluding them makes the lookup table joined to the edges many times smaller. The higher thresholds are used
# when they make that table small enough to broadcast.
_MIN_SAMPLE_COUNTS = (3, 4, 6, 8, 12, 16, 32)
# Up to this list length, a linear scan per candidate is cheaper than building a hash set.
_SCAN_LENGTH = 48
# Number of 64-bit list entries in the hash table that fit in a task's memory budget for one row.
_ENTRIES_PER_ROW = 32


def find_triangles(graph: Graph, attributes: Sequence[str]) -> DataFrame:
    """See ``operators.triangles.find_triangles``."""

    def c_edge_attr_sql(vertex: str, attr: str) -> str:
        return f"element_at({vertex}_{attr}, int(array_position({vertex}_head, c))) AS {vertex}c_{attr}"

    id_type = dict(graph.pairs.dtypes)["u"]
    is_long = f"size(b_head) > {_SCAN_LENGTH}"
    attr_exprs = (
        expr
        for attr in attributes
        for expr in (
            f"ab_{attr}",
            c_edge_attr_sql("a", attr),
            c_edge_attr_sql("b", attr),
        )
    )
    return (
        _join_out_lists(graph, attributes)
        .selectExpr(
            "*",
            f"explode(if({is_long}, array_intersect(after_b, b_head), after_b)) AS c",
        )
        .filter(f"{is_long} OR array_contains(b_head, c)")
        .selectExpr(*graph.by, "a", "b", "c", *attr_exprs)
        .withColumns({vertex: col(vertex).cast(id_type) for vertex in "bc"})
    )


def count_triangles(graph: Graph) -> DataFrame:
    """See ``operators.triangles.count_triangles``. Avoids producing a row per triangle."""
    total = F.expr(
        "coalesce(sum(size(array_intersect(b_head, after_b))), 0) AS triangles"
    )
    counts = _join_out_lists(graph, ()).groupBy(*graph.by).agg(total)
    return counts.filter("triangles > 0") if graph.by else counts


def _join_out_lists(graph: Graph, attributes: Sequence[str]) -> DataFrame:
    """Join each arc from ``a`` to ``b`` with both out-lists. ``after_b`` is the rest of ``a``'s list after ``b``."""
    by, fields = graph.by, ("head", *attributes)
    out_lists = _build_out_lists(
        orient_edges(graph, attributes), graph.size, by, fields
    )

    def explode_arcs(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.selectExpr(
            "*", "posexplode(slice(head, 1, size(head) - 1)) AS (place, b)"
        ).selectExpr(
            *extra_cols,
            *by,
            "tail AS a",
            "b",
            "place",
            *(f"{field} AS a_{field}" for field in fields),
        )

    def to_lookup_table(df: DataFrame, *extra_cols: str) -> DataFrame:
        # The size bound holds because each edge is in exactly one list and there are no more lists than edges.
        return df.select(
            *extra_cols,
            *by,
            col("tail").alias("b"),
            *(with_size_bound(col(field), f"b_{field}", 24) for field in fields),
        )

    if has_fixed_width(graph.pairs.select("u", *attributes)) and fits_broadcast(
        to_lookup_table(out_lists), graph.size
    ):
        joined = explode_arcs(out_lists).join(
            broadcast(to_lookup_table(out_lists)), [*by, "b"]
        )
    else:
        probe_side, build_side = _partition_out_lists(out_lists, by, fields)
        lookup_table = to_lookup_table(build_side, "_task", "_copy", "_copies").hint(
            "shuffle_hash"
        )
        joined = (
            explode_arcs(probe_side, "_task")
            .join(lookup_table, ["_task", *by, "b"])
            .filter("pmod(hash(a), _copies) = _copy")
        )
    return joined.selectExpr(
        "*",
        "slice(a_head, place + 2, size(a_head)) AS after_b",
        *(f"a_{attr}[place] AS ab_{attr}" for attr in attributes),
    )


def _partition_out_lists(
    out_lists: DataFrame, by: Sequence[str], fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and build sides of the out-list join, both partitioned by ``_task``.

    The probe side sends each list to the tasks of its heads, and the build side to the task of its tail. To limit skew,
    a hub's list has several ``_copies`` in consecutive tasks, and each list that points to it probes one of them. Heads
    are shuffled as 32-bit integers if they all fit, which also reduces the number of tasks needed to hold the lists.
    """
    spark = out_lists.sparkSession
    hub_threshold = hot_key_threshold(spark)
    has_integer_ids = dict(out_lists.dtypes)["tail"] == "bigint"
    fits_32_bits = (
        f"array_min(head) >= {-(2**31)} AND array_max(head) < {2**31}"
        if has_integer_ids
        else "false"
    )
    # Hubs sort last in a list, so only the trailing ranks are kept.
    materialized = materialize(
        out_lists.selectExpr(
            *by,
            "tail",
            "tail_rank",
            *fields,
            f"filter(head_rank, rank -> rank >= {hub_threshold}) AS hub_ranks",
        ),
        entries="coalesce(sum(size(head)), 0)",
        is_narrow=f"count_if(NOT ({fits_32_bits})) = 0 AND count(*) > 0",
    )
    entry_count = materialized.metrics["entries"]
    can_downcast = materialized.metrics["is_narrow"]
    entry_width = len(fields) - (0.5 if can_downcast else 0)
    num_tasks = task_count(
        spark,
        entry_count,
        materialized.rows + entry_width * entry_count / _ENTRIES_PER_ROW,
    )

    def replica_count_sql(rank: str) -> str:
        return f"int(least({rank} div {hub_threshold} + 1, {num_tasks}))"

    def task_id_sql(vertex: str, replica: str) -> str:
        return f"int((pmod(xxhash64({', '.join([*by, vertex])}), {num_tasks}) + {replica}) % {num_tasks})"

    head_rank = "coalesce(get(hub_ranks, place + size(hub_ranks) - size(head)), 0)"
    target_task = task_id_sql("b", f"pmod(hash(tail), {replica_count_sql(head_rank)})")
    probe_side = (
        materialized.df.selectExpr(
            "*",
            f"transform(slice(head, 1, size(head) - 1), (b, place) -> {target_task}) AS _stops",
        )
        .selectExpr("*", "explode(array_distinct(_stops)) AS _task")
        .selectExpr("*", "int(array_position(_stops, _task)) AS _first")
        .selectExpr(
            "_task",
            *by,
            "tail",
            *(f"slice({field}, _first, size(head)) AS {field}" for field in fields),
        )
    )
    build_side = (
        materialized.df.selectExpr("*", f"{replica_count_sql('tail_rank')} AS _copies")
        .selectExpr("*", "explode(sequence(0, _copies - 1)) AS _copy")
        .selectExpr(
            f"{task_id_sql('tail', '_copy')} AS _task",
            "_copy",
            "_copies",
            *by,
            "tail",
            *fields,
        )
    )
    if can_downcast:
        probe_side, build_side = (
            side.withColumn("head", col("head").cast("array<int>"))
            for side in (probe_side, build_side)
        )
    return probe_side.repartitionById(num_tasks, "_task"), build_side.repartitionById(
        num_tasks, "_task"
    )


def _estimate_degrees(graph: Graph) -> Stored:
    """Estimate the degrees of high-degree vertices from an edge sample, as ``*by, vertex, count``."""
    degree_filters = {
        f"from_{min_count}": f"count >= {min_count * _DEGREE_STRIDE}"
        for min_count in _MIN_SAMPLE_COUNTS
    }
    estimates = materialize(
        graph.edges.filter(f"pmod(hash(v, u), {_DEGREE_STRIDE}) = 0")
        .selectExpr(*graph.by, "explode(array(u, v)) AS vertex")
        .groupBy(*graph.by, "vertex")
        .agg(F.expr(f"count(*) * {_DEGREE_STRIDE} AS count"))
        .filter(f"count >= {_MIN_SAMPLE_COUNTS[0] * _DEGREE_STRIDE}"),
        **{
            name: f"count_if({condition})" for name, condition in degree_filters.items()
        },
    )
    for name, condition in degree_filters.items():
        if fits_broadcast(estimates.df, estimates.metrics[name]):
            return replace(
                estimates,
                df=estimates.df.filter(condition),
                rows=estimates.metrics[name],
            )
    return estimates


def orient_edges(
    graph: Graph, attributes: Sequence[str], may_repeat: bool = False
) -> DataFrame:
    """Orient each edge from its lower-ranked ``tail`` to its higher-ranked ``head``, by estimated degree and then id.

    If ``may_repeat`` is set, skip the deduplication shuffle, unless the joins here would shuffle the edges anyway.
    """
    ranks = _estimate_degrees(graph)
    source_edges = (
        graph.edge_rows
        if may_repeat and fits_broadcast(ranks.df, ranks.rows)
        else graph.edges
    )
    edges = source_edges.select(*graph.by, "u", "v", *attributes)
    for endpoint in "uv":
        join_keys = [*graph.by, endpoint]
        endpoint_ranks = ranks.df.toDF(*join_keys, f"{endpoint}_rank")
        key_counts = ranks.df.toDF(*join_keys, "count")
        edges = lookup_join(
            edges,
            endpoint_ranks,
            join_keys,
            "left",
            table_size=ranks.rows,
            key_counts=key_counts,
        )
    u_rank = "coalesce(u_rank, 0)"
    v_rank = "coalesce(v_rank, 0)"
    return edges.selectExpr(
        *graph.by,
        f"if({u_rank} <= {v_rank}, u, v) AS tail",
        f"least({u_rank}, {v_rank}) AS tail_rank",
        f"greatest({u_rank}, {v_rank}) AS head_rank",
        f"if({u_rank} <= {v_rank}, v, u) AS head",
        *attributes,
    )


def _build_out_lists(
    arcs: DataFrame, arc_count: int, by: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Group arcs by ``*by, tail`` and collect one array per field, in ascending order of head rank and id."""
    # Put the tail first, because sorting is fastest when the leading column has high cardinality.
    group_keys = ["tail", *by]
    # The join infers this filter for one consumer of the lists. Applying it to both lets them reuse a single shuffle.
    non_null_arcs = arcs.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in group_keys)
    )
    return (
        non_null_arcs.repartition(
            max(2, task_count(arcs.sparkSession, arc_count)), *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("max(tail_rank) AS tail_rank"),
            F.expr(
                f"sort_array(collect_list(struct(head_rank, {', '.join(fields)}))) AS arcs"
            ),
        )
        .selectExpr(
            *group_keys,
            "tail_rank",
            *(f"arcs.{name} AS {name}" for name in ("head_rank", *fields)),
        )
    )
