"""Count butterflies, the bipartite counterpart of triangles: two groups that share two accounts.

A butterfly is a pair of wedges (two-edge paths) with the same endpoints. A wedge is enumerated only if its start node
outranks both other nodes by degree (Wang et al., VLDB 2019). This finds each butterfly once and bounds the cost of an
edge by its smaller endpoint degree, so the members of a large group are never paired with each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tricorne.plans.joins import lookup_join, many_to_many_join
from tricorne.plans.materialize import materialize


def count_butterflies(memberships: DataFrame) -> DataFrame:
    """Return ``side, node_id, degree, butterflies`` per ``group`` and ``account`` in a ``group_id, vertex_id`` table.

    Rows are deduplicated and rows with nulls are dropped. A group and an account with the same id are distinct nodes.
    """
    edges = materialize(memberships.select("group_id", "vertex_id").dropna().distinct())
    symmetrize_sql = "stack(2, true, group_id, vertex_id, false, vertex_id, group_id) AS (is_group, via, end)"
    arcs = edges.df.selectExpr(symmetrize_sql)
    degrees = materialize(arcs.groupBy("is_group", col("via").alias("node_id")).count())
    for node_col, side_sql in (("via", "is_group"), ("end", "NOT is_group")):
        counts = degrees.df.selectExpr(
            f"{side_sql} AS is_group", f"node_id AS {node_col}", "count"
        )
        degree_lookup = counts.withColumnRenamed("count", f"{node_col}_degree")
        arcs = lookup_join(
            arcs,
            degree_lookup,
            ["is_group", node_col],
            table_size=degrees.rows,
            key_counts=counts,
        )
    arcs = materialize(arcs).df

    oriented_arcs = arcs.filter(
        "end_degree > via_degree OR end_degree = via_degree AND is_group"
    )
    wedge_starts = oriented_arcs.selectExpr(
        "is_group", "via", "end AS start", "end_degree AS start_degree"
    )
    wedges = materialize(
        many_to_many_join(
            wedge_starts,
            arcs.drop("via_degree"),
            ["is_group", "via"],
            left_size=edges.rows,
        )
        .filter(
            "end_degree > 1 AND (start_degree > end_degree OR start_degree = end_degree AND start > end)"
        )
        .select("is_group", "start", "end", "via")
    ).df
    pairs = materialize(
        wedges.groupBy("is_group", "start", "end").count().filter("count > 1")
    )

    endpoint_counts = pairs.df.selectExpr(
        "NOT is_group AS is_group",
        "explode(array(start, end)) AS node_id",
        "count * (count - 1) div 2 AS found",
    )
    matched_wedges = lookup_join(
        wedges,
        pairs.df,
        ["is_group", "start", "end"],
        table_size=pairs.rows,
        key_counts=pairs.df,
    )
    center_counts = matched_wedges.selectExpr(
        "is_group", "via AS node_id", "count - 1 AS found"
    )
    return (
        degrees.df.unionByName(
            endpoint_counts.unionByName(center_counts), allowMissingColumns=True
        )
        .groupBy(expr("if(is_group, 'group', 'account') AS side"), "node_id")
        .agg(
            expr("max(count) AS degree"), expr("coalesce(sum(found), 0) AS butterflies")
        )
    )
