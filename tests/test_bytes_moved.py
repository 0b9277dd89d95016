"""Tests for the write and shuffle volume of peeling and the streaming jobs. All graphs are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

from tests import brute_force
from tests.datasets import create_df, rows_of
from tricorne.operators import depths, peeling
from tricorne.operators.graph import Graph
from tricorne.plans import joins
from tricorne.streaming.estimates import LowVarianceEstimate
from tricorne.streaming.exact import LocalTriangles


def random_links(num_vertices, num_samples):
    rng = random.Random(0)
    return sorted(
        {tuple(sorted(rng.sample(range(num_vertices), 2))) for _ in range(num_samples)}
    )


def test_pass_with_few_changes_does_not_rewrite_converged_vertices(
    spark, written_bytes, monkeypatch
):
    rng = random.Random(0)
    edges = list(pairwise(range(-9, 0)))
    expected = dict.fromkeys(range(-9, 0), 1)
    ids = iter(rng.sample(range(10**6), 80_000))
    for size in rng.choices(range(2, 9), k=10_000):
        clique = [next(ids) for _ in range(size)]
        edges += combinations(clique, 2)
        expected |= dict.fromkeys(clique, size - 1)
    cumulative_bytes = []
    apply_changes = depths._apply_changes
    monkeypatch.setattr(
        depths,
        "_apply_changes",
        lambda *args: cumulative_bytes.append(written_bytes()) or apply_changes(*args),
    )
    monkeypatch.setattr(joins, "_MIN_TASK_ROWS", 60_000)
    assert (
        dict(peeling.core_numbers(Graph.view(create_df(spark, edges))).collect())
        == expected
    )
    assert cumulative_bytes[-1] - cumulative_bytes[-2] < 20_000


def test_core_numbers_deduplicate_edges_across_partitions(spark, settings):
    settings({joins.HOT_KEY_ROWS_SETTING: "8", joins.TASK_ROWS_SETTING: "200"})
    edges = [*random_links(150, 500), *((-1, vertex) for vertex in range(100))]
    rows = [
        *edges,
        (500, 500),
        (500, 500),
        (3, 3),
        (None, 501),
        *((v, u) for u, v in edges),
    ]
    expected = sorted((brute_force.core_numbers(edges) | {500: 0}).items())
    assert (
        rows_of(peeling.core_numbers(Graph.view(create_df(spark, rows).repartition(3))))
        == expected
    )


def test_batch_shuffles_stored_edges_only_once(spark, tmp_path, shuffled_bytes):
    ids = random.Random(0).sample(range(2**62), 100_000)
    edges = [*zip(ids[::2], ids[1::2]), *combinations(range(3), 2)]
    job = LocalTriangles(spark, str(tmp_path))
    job.process(create_df(spark, edges[:47_000]), 0)
    bytes_before = shuffled_bytes()
    job.process(create_df(spark, edges[47_000:]), 1)
    # Random IDs are incompressible, so each edge takes 16 bytes in any encoding.
    assert shuffled_bytes() - bytes_before < 24 * len(edges)
    assert rows_of(job.counts()) == [(vertex, 1, 1, 1, 1) for vertex in range(3)]


def test_local_counts_aggregate_across_tasks_and_replicated_hubs(
    spark, settings, tmp_path
):
    settings({joins.HOT_KEY_ROWS_SETTING: "8", joins.TASK_ROWS_SETTING: "200"})
    edges = random_links(70, 2000)
    job = LocalTriangles(spark, str(tmp_path))
    for batch_id in range(2):
        job.process(create_df(spark, edges[batch_id::2]), batch_id)
    expected = Counter(
        vertex for triangle in brute_force.triangles(edges) for vertex in triangle
    )
    assert dict(job.counts().select("vertex", "triangles").collect()) == expected


def test_k_truss_deduplicates_edges_without_extra_shuffle(spark, shuffled_bytes):
    ids = random.Random(0).sample(range(2**62), 100_000)
    clique_edges = list(combinations(range(5), 2))
    peripheral_edges = [(0, 9), (1, 9)]
    edges = [
        *clique_edges,
        *peripheral_edges,
        *zip(ids[::2], ids[1::2]),
        *peripheral_edges,
        *((v, u) for u, v in 3 * clique_edges),
    ]
    assert rows_of(peeling.k_truss(Graph.view(create_df(spark, edges)))) == [
        (*edge, 3) for edge in clique_edges
    ]
    assert shuffled_bytes() < 24 * len(edges)


def test_estimator_state_uses_few_bytes_per_edge(spark, tmp_path, written_bytes):
    edges = random_links(10**6, 100_000)
    job = LowVarianceEstimate(spark, str(tmp_path), capacity=100)
    for batch_id in range(2):
        job.process(create_df(spark, edges), batch_id)
    assert rows_of(job.report()) == [(0, len(edges), len(brute_force.triangles(edges)))]
    assert written_bytes() < 7 * len(edges)
