"""Tests for the size, uniformity and determinism of edge samples."""

from collections import Counter

import pytest

from tests import brute_force
from tests.brute_force import is_plausible_count
from tests.datasets import create_df, make_edge_case_links, read_rows, rows_of
from tricorne.operators.sampling import (
    Reservoir,
    merge_batch_samples,
    write_batch_samples,
)
from tricorne.queries import sampling


@pytest.fixture(params=["small_dir", "odd_dir"])
def feed(request):
    """Return a data directory, its rows without nulls, and the sample capacity the queries use for it."""
    data_dir = request.getfixturevalue(request.param)
    rows = read_rows(data_dir, "raw_edges", "arrival_no", "batch_id", "src", "dst")
    return data_dir, sorted(row for row in rows if None not in row), len(rows) // 4


def first_batch_by_edge(rows):
    latest_first = sorted(rows, key=lambda row: -row[1])
    return {
        (min(src, dst), max(src, dst)): batch_id
        for _, batch_id, src, dst in latest_first
        if src != dst
    }


def test_bernoulli_sample_matches_probabilities_and_rejected_edges_are_its_complement(
    spark, feed
):
    data_dir, rows, capacity = feed
    admitted = rows_of(sampling.bernoulli_edge_sample(spark, data_dir))
    assert not Counter(row[:4] for row in admitted) - Counter(rows)
    for batch_id, batch_size in Counter(row[1] for row in rows).items():
        probability = min(1, capacity / sum(row[1] <= batch_id for row in rows))
        probabilities = [row[4] for row in admitted if row[1] == batch_id]
        assert set(probabilities) <= {probability}
        assert (
            len(probabilities) == batch_size
            if probability == 1
            else is_plausible_count(len(probabilities), batch_size * probability)
        )

    admitted_keys = {row[1:4] for row in admitted}
    assert rows_of(sampling.rejected_edges(spark, data_dir)) == [
        row for row in rows if row[1:] not in admitted_keys
    ]


def test_reservoir_sample_is_full_and_uniform_across_batches(spark, feed):
    data_dir, rows, capacity = feed
    batch_by_edge = first_batch_by_edge(rows)
    sample = rows_of(sampling.reservoir_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) == capacity
    assert all(batch_by_edge[u, v] == batch_id for u, v, batch_id in sample)
    sample_counts = Counter(batch_id for _, _, batch_id in sample)
    assert all(
        is_plausible_count(sample_counts[b], n * capacity / len(batch_by_edge))
        for b, n in Counter(batch_by_edge.values()).items()
    )


def test_reservoir_update_evicts_one_old_edge_per_admitted_edge(spark, feed):
    data_dir, rows, capacity = feed
    batch_by_edge = first_batch_by_edge(rows)
    last_batch = max(row[1] for row in rows)
    changes = rows_of(sampling.reservoir_update(spark, data_dir))
    assert all(
        (batch_by_edge[u, v] == last_batch) == (outcome == "admitted")
        for u, v, outcome in changes
    )
    outcomes = Counter(outcome for _, _, outcome in changes)
    assert outcomes["admitted"] == outcomes["evicted"] == capacity - outcomes["kept"]
    assert is_plausible_count(
        outcomes["admitted"],
        Counter(batch_by_edge.values())[last_batch] * capacity / len(batch_by_edge),
    )


def test_merged_sample_is_proportional_to_batch_size(spark, feed):
    data_dir, rows, capacity = feed
    merged = rows_of(sampling.merge_reservoirs(spark, data_dir))
    assert len(set(merged) & set(rows)) == len(merged) == capacity
    sample_counts = Counter(row[1] for row in merged)
    assert all(
        is_plausible_count(sample_counts[b], n * capacity / len(rows))
        for b, n in Counter(r[1] for r in rows).items()
    )


def test_merge_matches_single_pass_sample_and_rejects_undersized_samples(
    spark, tmp_path
):
    rows = spark.range(6000).selectExpr("id", "bigint(log10(id + 1)) AS batch_id")
    write_batch_samples(rows, str(tmp_path), 1200, "id")
    merged = merge_batch_samples(spark, str(tmp_path), 1200, "id")
    assert (merged.seen, rows_of(merged.rows)) == (
        6000,
        rows_of(Reservoir.draw(rows, 1200, identity=["id"]).rows),
    )
    with pytest.raises(ValueError, match="too small"):
        merge_batch_samples(spark, str(tmp_path), 1201, "id")


def test_reservoir_depends_on_the_seed_but_not_on_order_or_batching(spark, tmp_path):
    edges = sorted(brute_force.simple_edges(make_edge_case_links()))
    schema = "u BIGINT, v BIGINT"
    single_pass_sample = rows_of(
        Reservoir.draw(
            create_df(spark, edges[::-1], schema).repartition(5), 30, seed=3
        ).rows
    )
    Reservoir.draw(create_df(spark, edges[:10], schema), 30, seed=3).save(str(tmp_path))
    incremental = Reservoir.load(spark, str(tmp_path))
    for batch in (edges[10:200], edges[200:]):
        incremental = incremental.add(create_df(spark, batch, schema), len(batch))
    assert (rows_of(incremental.rows), incremental.seen, incremental.size) == (
        single_pass_sample,
        len(edges),
        30,
    )
    other_seed_sample = rows_of(
        Reservoir.draw(create_df(spark, edges, schema), 30, seed=4).rows
    )
    assert (
        len(
            {row[:2] for row in other_seed_sample}
            & {row[:2] for row in single_pass_sample}
        )
        < 15
    )


def test_shrink_matches_sampling_with_smaller_capacity(spark):
    rows = spark.range(500)
    reservoir = Reservoir.draw(rows, 100, identity=["id"])
    assert rows_of(reservoir.shrink(40).rows) == rows_of(
        Reservoir.draw(rows, 40, identity=["id"]).rows
    )
    with pytest.raises(ValueError, match="cannot grow"):
        reservoir.shrink(101)
