"""Triangle-based community detection: clique percolation and structural clustering (SCAN)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.functions import patch_arrays as steps
from tricorne.operators.components import component_labels, connected_components
from tricorne.operators.edges import symmetrize
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import (
    edge_triangles,
    find_packed_triangles,
    sort_corners,
)
from tricorne.plans.blocks import TRIANGLE_EDGE_SLOTS, BlockStore
from tricorne.plans.joins import with_join_hint, lookup_join
from tricorne.plans.materialize import materialize


def triangle_communities(graph: Graph) -> DataFrame:
    """Return ``community_u, community_v, vertex, triangles`` for communities of triangles connected by shared edges.

    A community is identified by its smallest edge. Communities overlap where they share only a vertex (Palla et al.,
    2005). Within each block, a task merges triangles that share edges into local components, called patches.
    Communities are the connected components of a graph on the patches. Each edge links its smallest patch to its other
    patches, which avoids enumerating all pairs of them.
    """
    triangles = materialize(sort_corners(find_packed_triangles(graph)))
    blocks = BlockStore(
        triangles.df, TRIANGLE_EDGE_SLOTS, triangles.rows, keep=["a", "b", "c"]
    )
    triangles.release()
    edge_patches = blocks.at_blocks(steps.tell_patches, None)
    patch_links = materialize(
        blocks.at_homes(
            steps.link_patches, edge_patches, schema="u BIGINT, v BIGINT"
        ).distinct()
    )
    patches = materialize(
        blocks.at_blocks(
            steps.least_edges, None, schema=f"patch BIGINT, {blocks.item_schema}"
        )
        .join(
            component_labels(patch_links.df, patch_links.rows).toDF("patch", "label"),
            "patch",
            "left",
        )
        .selectExpr("patch", "coalesce(label, patch) AS component", "u", "v")
    )
    community_ids = materialize(
        patches.df.groupBy("component")
        .agg(expr("min(struct(u, v)) AS edge"), expr("count(*) AS count"))
        .selectExpr(
            "component", "edge.u AS community_u", "edge.v AS community_v", "count"
        )
    )
    patch_communities = lookup_join(
        patches.df.drop("u", "v"),
        community_ids.df,
        ["component"],
        table_size=community_ids.rows,
        key_counts=community_ids.df,
    )
    schema = f"patch BIGINT, vertex {blocks.types['a']}, triangles BIGINT"
    return (
        blocks.at_blocks(steps.count_corners, None, schema=schema)
        .join(
            with_join_hint(
                patch_communities.select("patch", "community_u", "community_v"),
                patches.rows,
            ),
            "patch",
        )
        .groupBy("community_u", "community_v", "vertex")
        .agg(expr("sum(triangles) AS triangles"))
    )


def structural_clusters(
    graph: Graph, min_similarity: float = 0.5, min_strong_edges: int = 3
) -> DataFrame:
    """Return ``vertex, kind, cluster_id`` using SCAN structural clustering (Xu et al., KDD 2007).

    An edge is strong if the closed neighbourhoods of its endpoints have a cosine similarity of at least
    ``min_similarity``. A ``core`` has at least ``min_strong_edges`` strong edges, and cores connected by strong edges
    form a cluster, identified by its smallest core. A ``border`` has a strong edge to a core and joins the lowest-id
    such cluster. Other vertices have no cluster: a ``bridge`` is adjacent to two or more, an ``outlier`` to fewer.
    """
    is_strong = f"pow(triangles + 2, 2) >= {min_similarity**2}D * (u_degree + 1) * (v_degree + 1)"
    strong_edges = materialize(
        graph.with_degrees(edge_triangles(graph), "u", "v")
        .filter(is_strong)
        .select("u", "v")
    ).df
    strong_arcs = symmetrize(strong_edges, ends=("u", "v"))
    cores = materialize(
        strong_arcs.groupBy("vertex")
        .count()
        .filter(f"count >= {min_strong_edges}")
        .select("vertex")
    )

    core_edges = strong_edges
    for endpoint in "uv":
        core_edges = graph.attach(
            core_edges, endpoint, cores.df, cores.rows, "left_semi"
        )
    clusters = materialize(
        cores.df.join(
            connected_components(materialize(core_edges).df), "vertex", "left"
        ).selectExpr("vertex", "coalesce(component, vertex) AS cluster_id")
    )
    candidate_clusters = graph.attach(
        strong_arcs, "neighbor", clusters.df, clusters.rows
    )
    # A core's only candidate is its own cluster, so the minimum is correct for both cores and borders.
    members = materialize(
        candidate_clusters.selectExpr("vertex", "cluster_id", "false AS is_core")
        .unionByName(clusters.df.selectExpr("*", "true AS is_core"))
        .groupBy("vertex")
        .agg(expr("min(cluster_id) AS cluster_id"), expr("bool_or(is_core) AS is_core"))
    )
    bridge_flags = (
        graph.attach(graph.arcs(), "neighbor", members.df.drop("is_core"), members.rows)
        .groupBy("vertex")
        .agg(expr("min(cluster_id) < max(cluster_id) AS spans"))
    )
    kind_sql = "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' WHEN spans THEN 'bridge' ELSE 'outlier' END"
    return (
        graph.degrees.df.join(members.df, "vertex", "left")
        .join(bridge_flags, "vertex", "left")
        .selectExpr("vertex", f"{kind_sql} AS kind", "cluster_id")
    )
