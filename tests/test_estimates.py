"""Test triangle estimates on stored graphs against exact counts and their known variance."""

import statistics
from collections import Counter, defaultdict
from math import comb, sqrt

import pytest

from tests import brute_force
from tests.brute_force import is_plausible_estimate
from tests.datasets import read_rows, rows_of
from tricorne.functions.draws import priority
from tricorne.functions.estimator import scale_factor
from tricorne.queries import sampling


@pytest.fixture(scope="module")
def links(medium_dir):
    return read_rows(medium_dir, "raw_edges", "src", "dst")


def test_estimate_is_plausible_and_matches_last_backfill_row(spark, medium_dir, links):
    row = sampling.triangle_estimate(spark, medium_dir).first()
    assert (row.edges_seen, row.sample_size) == (
        len(brute_force.simple_edges(links)),
        len(links) // 4,
    )
    assert is_plausible_estimate(row.estimate, links, row.sample_size)
    assert (
        max(sampling.estimate_by_batch(spark, medium_dir).collect()).estimate
        == row.estimate
    )


def test_estimate_confidence_uses_ten_different_samples(spark, medium_dir, links):
    row = sampling.estimate_confidence(spark, medium_dir).first()
    assert row.estimates == sorted(row.estimates)
    assert len(row.estimates) == 10
    assert len(set(row.estimates)) > 5
    assert all(
        is_plausible_estimate(row.estimates[index], links, len(links) // 4)
        for index in (0, -1)
    )
    assert row.mean_estimate == pytest.approx(statistics.mean(row.estimates))
    assert row.standard_error == pytest.approx(
        statistics.stdev(row.estimates) / sqrt(10)
    )


def test_final_row_backfill_estimate_matches_predicted_bias(spark, medium_dir):
    predicted = sampling.duplicate_bias(spark, medium_dir).first()
    final = max(sampling.row_estimate_by_batch(spark, medium_dir).collect())
    assert final.edges_seen == predicted.edge_rows
    assert final.estimate == pytest.approx(predicted.expected_estimate, rel=0.15)


def test_capacity_sweep(spark, medium_dir, links):
    report = sorted(sampling.capacity_sweep(spark, medium_dir).collect())
    edge_count = len(brute_force.simple_edges(links))
    exact_count = len(brute_force.triangles(links))
    assert [row.capacity for row in report] == [
        edge_count * percent // 100 for percent in (5, 10, 20, 50, 100)
    ]
    for row in report:
        assert is_plausible_estimate(row.estimate, links, row.capacity)
        assert (row.exact_triangles, row.relative_error) == (
            exact_count,
            pytest.approx(row.estimate / exact_count - 1),
        )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_ego_network_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges_by_ego = defaultdict(set)
    for ego_id, *edge in read_rows(data_dir, "ego_edges", "ego_id", "src", "dst"):
        edges_by_ego[ego_id] |= brute_force.simple_edges([edge])
    report = sampling.ego_network_estimates(spark, data_dir).collect()
    assert {row.ego_id: row.edges for row in report} == {
        ego_id: len(edges) for ego_id, edges in edges_by_ego.items() if edges
    }
    assert all(
        is_plausible_estimate(row.estimate, edges_by_ego[row.ego_id], 100)
        for row in report
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_wedge_sampling_is_within_tolerance_in_every_degree_bucket(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    edges = read_rows(data_dir, "raw_edges", "src", "dst")
    triangle_counts = brute_force.count_vertex_triangles(edges)
    degree_buckets = defaultdict(Counter)
    for vertex, neighbors in brute_force.build_adjacency(edges).items():
        if len(neighbors) >= 2:
            bucket = degree_buckets[2 ** (len(neighbors).bit_length() - 1)]
            bucket.update(
                vertices=1,
                wedges=comb(len(neighbors), 2),
                closed=triangle_counts[vertex],
            )
    assert rows_of(sampling.approx_clustering(spark, data_dir)) == [
        (
            min_degree,
            bucket["vertices"],
            bucket["wedges"],
            pytest.approx(bucket["closed"] / bucket["wedges"], abs=0.02),
        )
        for min_degree, bucket in sorted(degree_buckets.items())
    ]
