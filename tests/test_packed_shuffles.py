"""Test the shuffle volume of iterative and incremental operators. All graphs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.datasets import clique_edges, create_df, create_graph, rows_of
from tricorne.models.spam import compute_vertex_features
from tricorne.operators import peeling
from tricorne.operators.communities import triangle_communities
from tricorne.operators.links import suggest_links
from tricorne.operators.modularity import triangle_partition
from tricorne.operators.ranking import triangle_pagerank
from tricorne.operators.triangles import count_triangles, find_triangles
from tricorne.plans import joins
from tricorne.streaming.estimates import LowVarianceEstimate
from tricorne.streaming.exact import ClosedTriangles, LocalTriangles
from tricorne.streaming.stores import DynamicTriangles

VERTEX_IDS = random.Random(0).sample(range(10**6), 1200)
CLIQUES = [
    sorted(VERTEX_IDS[start : start + 12]) for start in range(0, len(VERTEX_IDS), 12)
]
CLIQUE_EDGES = sorted(edge for clique in CLIQUES for edge in combinations(clique, 2))


@pytest.fixture
def bytes_per_link(settings, shuffled_bytes):
    """Return a callable giving cumulative shuffle bytes per edge, with broadcasts disabled and rows in multiple blocks."""
    settings({joins.BROADCAST_BYTES_SETTING: "-1", joins.TASK_ROWS_SETTING: "2000"})
    return lambda: shuffled_bytes() / len(CLIQUE_EDGES)


def test_truss_numbers_does_not_shuffle_triangles(spark, bytes_per_link):
    assert rows_of(peeling.truss_numbers(create_graph(spark, CLIQUE_EDGES))) == [
        (*edge, 12) for edge in CLIQUE_EDGES
    ]
    assert bytes_per_link() < 115


def test_triangle_partition_iteration_does_not_shuffle_edges(spark, bytes_per_link):
    actual = rows_of(triangle_partition(create_graph(spark, CLIQUE_EDGES)))
    assert actual == sorted(
        (vertex, clique[0]) for clique in CLIQUES for vertex in clique
    )
    assert bytes_per_link() < 110


def test_core_numbers_iteration_shuffles_only_changes(spark, bytes_per_link):
    edges = [*CLIQUE_EDGES, (VERTEX_IDS[0], -1), (-1, -2), (-2, -3), (-3, -4)]
    assert rows_of(peeling.core_numbers(create_graph(spark, edges))) == sorted(
        brute_force.core_numbers(edges).items()
    )
    assert bytes_per_link() < 20


def test_pagerank_iteration_does_not_shuffle_edges(spark, bytes_per_link):
    edges = [*CLIQUE_EDGES, *((-1, vertex) for vertex in VERTEX_IDS[::2])]
    scores = dict(triangle_pagerank(create_graph(spark, edges)).collect())
    assert scores == pytest.approx(
        brute_force.pagerank(brute_force.count_edge_triangles(edges)), rel=0.01
    )
    assert bytes_per_link() < 95


def test_closed_triangles_uses_packed_search(spark, bytes_per_link, tmp_path):
    job = ClosedTriangles(spark, str(tmp_path))
    rows = [(arrival_no, *edge) for arrival_no, edge in enumerate(CLIQUE_EDGES)]
    for batch_id, batch in enumerate((rows[:6000], rows[6000:])):
        job.process(
            create_df(spark, batch, "arrival_no BIGINT, src BIGINT, dst BIGINT"),
            batch_id,
        )
    arrival_by_edge = {edge: arrival_no for arrival_no, edge in enumerate(CLIQUE_EDGES)}
    expected = [
        (a, b, c, arrival_by_edge[b, c] // 6000, arrival_by_edge[b, c], a)
        for a, b, c in brute_force.triangles(CLIQUE_EDGES)
    ]
    assert rows_of(job.triangles()) == expected
    assert bytes_per_link() < 120


def test_local_counts_avoid_per_edge_traversal_for_medium_batch(
    spark, bytes_per_link, tmp_path
):
    job = LocalTriangles(spark, str(tmp_path))
    for batch_id, batch in enumerate((CLIQUE_EDGES[:6000], CLIQUE_EDGES[6000:])):
        job.process(create_df(spark, batch), batch_id)
    assert rows_of(job.counts().select("vertex", "triangles")) == [
        (vertex, 55) for vertex in sorted(VERTEX_IDS)
    ]
    assert bytes_per_link() < 110


def test_k_truss_prunes_low_support_edges_without_shuffling_triangles(
    spark, bytes_per_link
):
    low_support_edges = [
        (-1, VERTEX_IDS[0]),
        (-1, VERTEX_IDS[1]),
        (-2, -1),
        (-2, VERTEX_IDS[0]),
    ]
    assert rows_of(
        peeling.k_truss(create_graph(spark, [*CLIQUE_EDGES, *low_support_edges]))
    ) == [(*edge, 10) for edge in CLIQUE_EDGES]
    assert bytes_per_link() < 85


def test_suggest_links_filters_candidates_in_packed_blocks(spark, bytes_per_link):
    missing_edges = sorted(tuple(clique[:2]) for clique in CLIQUES)
    actual = rows_of(
        suggest_links(create_graph(spark, sorted({*CLIQUE_EDGES} - {*missing_edges})))
    )
    assert actual == [(*pair, 10, pytest.approx(10 / 11)) for pair in missing_edges]
    assert bytes_per_link() < 150


def test_low_variance_estimate_shuffles_unpacked_batch_only_once(
    spark, bytes_per_link, tmp_path
):
    job = LowVarianceEstimate(spark, str(tmp_path), capacity=len(CLIQUE_EDGES))
    job.process(create_df(spark, CLIQUE_EDGES), 0)
    assert rows_of(job.report()) == [(0, len(CLIQUE_EDGES), 220 * len(CLIQUES))]
    assert bytes_per_link() < 56


def test_communities_are_merged_across_blocks(spark, bytes_per_link):
    actual = rows_of(triangle_communities(create_graph(spark, CLIQUE_EDGES)))
    assert actual == sorted(
        (*clique[:2], vertex, 55) for clique in CLIQUES for vertex in clique
    )
    assert bytes_per_link() < 90


@pytest.mark.parametrize(("last_id", "is_narrow"), [(2**31 - 1, True), (2**31, False)])
def test_adjacency_lists_are_shuffled_as_int32_only_if_ids_fit(
    spark, as_if_large, capsys, last_id, is_narrow
):
    graph = create_graph(spark, clique_edges([*range(9), last_id]))
    count_df = count_triangles(graph)
    count_df.explain("formatted")
    assert ("as array<int>" in capsys.readouterr().out) == is_narrow
    assert rows_of(count_df) == [(120,)]
    assert find_triangles(graph).dtypes == [(column, "bigint") for column in "abc"]


def test_removed_edges_use_bulk_search_instead_of_per_edge_traversal(
    spark, bytes_per_link, tmp_path
):
    job = DynamicTriangles(spark, str(tmp_path))
    removed_edges = CLIQUE_EDGES[::15]
    job.load(create_df(spark, CLIQUE_EDGES))
    bytes_before = bytes_per_link()
    changes = [
        (change_no, "remove", *edge) for change_no, edge in enumerate(removed_edges)
    ]
    job.process(
        create_df(
            spark, changes, "change_no BIGINT, op STRING, src BIGINT, dst BIGINT"
        ),
        0,
    )
    remaining_count = len(brute_force.triangles({*CLIQUE_EDGES} - {*removed_edges}))
    assert rows_of(job.report()) == [
        (
            0,
            len(CLIQUE_EDGES) - len(removed_edges),
            remaining_count,
            0,
            220 * len(CLIQUES) - remaining_count,
        )
    ]
    assert bytes_per_link() - bytes_before < 48


def test_vertex_feature_join_has_bounded_partition_size(spark, settings):
    settings({joins.TASK_ROWS_SETTING: "1000"})
    features_df = compute_vertex_features(
        spark.range(8000).selectExpr("id AS src", "id + 1 AS dst")
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in features_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 8001 and max(partition_sizes.values()) < 1200
