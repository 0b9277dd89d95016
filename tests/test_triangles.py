"""Test the exact triangle operators against known counts and brute-force results."""

from collections import Counter
from itertools import combinations
from math import comb

import pytest

from tests import brute_force
from tests.datasets import (
    clique_edges,
    create_df,
    create_graph,
    make_edge_case_links,
    rows_of,
    wheel_edges,
)
from tricorne import Graph
from tricorne.operators import triangles
from tricorne.operators.components import component_triangles
from tricorne.operators.edges import adjacency_lists, canonical_edges
from tricorne.operators.links import suggest_links
from tricorne.operators.listing import colors
from tricorne.plans.joins import BROADCAST_ROWS_SETTING
from tricorne.sources.tables import read_table


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        pytest.param(clique_edges(range(70)), comb(70, 3), id="clique"),
        pytest.param(wheel_edges(0, range(1, 301)), 300, id="wheel"),
        pytest.param(
            [(u, v) for u in range(3) for v in range(10, 200)], 0, id="bipartite"
        ),
        pytest.param(
            [(1, 2), (2, 1), (2, 3), (3, 1), (3, 1), (3, 3), (None, 1)], 1, id="dirty"
        ),
    ],
)
def test_known_counts(spark, links, expected):
    graph = create_graph(spark, links)
    assert rows_of(triangles.count_triangles(graph)) == [(expected,)]
    assert (
        triangles.find_triangles(graph).count()
        == colors.count_sample_triangles(graph)
        == expected
    )


@pytest.mark.parametrize("id_type", ["INT", "BIGINT", "STRING"])
@pytest.mark.parametrize("size", [37, 10**12], ids=["small", "huge"])
def test_supports_each_id_type_for_small_and_large_graphs(spark, id_type, size):
    edges_df = create_df(spark, [*clique_edges(range(9)), (20, 21)]).selectExpr(
        f"{id_type}(src) AS src", f"{id_type}(dst) AS dst"
    )
    graph = Graph.view(edges_df, size=size)
    cast_id = str if id_type == "STRING" else int
    assert rows_of(triangles.count_triangles(graph)) == [(84,)]
    assert rows_of(component_triangles(graph)) == [
        (cast_id(0), 9, 36, 84),
        (cast_id(20), 2, 1, 0),
    ]


def test_wheel_counts_per_vertex(spark):
    counts_df = triangles.vertex_degree_and_triangles(
        create_graph(spark, [*wheel_edges(0, range(1, 6)), (9, 9)])
    )
    assert rows_of(counts_df) == [
        (0, 5, 5),
        *((vertex, 3, 2) for vertex in range(1, 6)),
        (9, 0, 0),
    ]


def test_counts_triangles_in_skewed_graph_with_billions_of_wedges(spark):
    leaf_count = 100_000
    spokes_df = spark.range(10, 10 + leaf_count).selectExpr(
        "explode(array(1L, 2L, 3L)) AS src", "id AS dst"
    )
    graph = Graph.from_rows(
        spokes_df.unionByName(create_df(spark, clique_edges([1, 2, 3])))
    )
    assert rows_of(triangles.count_triangles(graph)) == [(3 * leaf_count + 1,)]
    assert colors.count_sample_triangles(graph) == 3 * leaf_count + 1


@pytest.mark.parametrize("cell_edges", [10**6, 80])
def test_raw_rows_yield_each_triangle_once_for_any_color_count(
    spark, settings, cell_edges
):
    settings(
        {
            colors.CELL_EDGES_SETTING: str(cell_edges),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    graph = Graph.view(create_df(spark, make_edge_case_links()))
    assert colors.count_sample_triangles(graph) == len(
        brute_force.triangles(make_edge_case_links())
    )
    assert rows_of(triangles.list_triangles(graph)) == brute_force.triangles(
        make_edge_case_links()
    )


def test_plan_prunes_columns_uses_equi_joins_and_avoids_python_udfs(
    spark, small_dir, capsys
):
    triangles.vertex_degree_and_triangles(
        Graph.view(read_table(spark, small_dir, "raw_edges"))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert not any(
        token in plan
        for token in ("created_at", "CartesianProduct", "NestedLoop", "SinglePartition")
    )
    assert not any(token in plan for token in ("Arrow", "Pandas", "Python"))


def test_canonical_edges_is_idempotent(spark):
    canonical_df = canonical_edges(create_df(spark, make_edge_case_links()))
    assert rows_of(canonical_edges(canonical_df.toDF("dst", "src"))) == sorted(
        brute_force.simple_edges(make_edge_case_links())
    )


def test_long_adjacency_lists_are_chunked_without_data_loss(spark, as_if_large):
    links = [link for link in make_edge_case_links() if None not in link]
    edges_df = create_df(
        spark,
        [(row_id, *link) for row_id, link in enumerate(links)],
        "id BIGINT, src BIGINT, dst BIGINT",
    )
    expected = []
    for vertex in sorted(brute_force.vertices(links)):
        neighbors = sorted(
            link[1 - side] for link in links for side in (0, 1) if link[side] == vertex
        )
        expected += [
            (vertex, offset // 6, neighbors[offset : offset + 6], len(neighbors))
            for offset in range(0, len(neighbors), 6)
        ]
    assert rows_of(adjacency_lists(edges_df, "id", piece_size=6)) == expected


@pytest.mark.parametrize("min_score", [0.03, 0.25])
def test_suggest_links_includes_pairs_that_reach_min_score_only_via_hubs(
    spark, min_score
):
    adjacency = brute_force.build_adjacency(make_edge_case_links())
    scores = Counter()
    for neighbors in adjacency.values():
        scores.update(
            dict.fromkeys(combinations(sorted(neighbors), 2), 1 / len(neighbors))
        )
    expected = {
        (u, v): score
        for (u, v), score in scores.items()
        if score >= min_score - 1e-9 and v not in adjacency[u]
    }
    suggestions = suggest_links(
        create_graph(spark, make_edge_case_links()), min_score
    ).collect()
    assert {(row.u, row.v): row.score for row in suggestions} == pytest.approx(expected)
