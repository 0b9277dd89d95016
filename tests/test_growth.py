"""Test operator shuffle volume and memory usage when broadcasting is unavailable. All graphs are synthetic."""

import random
import tracemalloc
from datetime import date
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.datasets import clique_edges, create_df, create_graph, rows_of
from tricorne.functions.draws import priority
from tricorne.functions.edge_arrays import local_leaders
from tricorne.operators import triangles
from tricorne.operators.edges import vertex_degrees
from tricorne.operators.graph import Graph
from tricorne.plans import joins
from tricorne.streaming import exact


@pytest.fixture
def no_broadcast(settings):
    settings({joins.BROADCAST_BYTES_SETTING: "-1"})


def random_sorted_ids(count):
    return sorted(random.Random(0).sample(range(10**12), count))


def test_triangles_with_adjacent_hubs_are_listed_exactly_once(
    spark, no_broadcast, settings
):
    settings({joins.HOT_KEY_ROWS_SETTING: "60", joins.TASK_ROWS_SETTING: "20"})
    edges = [
        *clique_edges(range(5)),
        *((hub, x) for x in range(5, 400) for hub in range(x % 6)),
        *clique_edges(range(390, 410)),
    ]
    assert rows_of(triangles.list_triangles(create_graph(spark, edges))) == sorted(
        brute_force.triangles(edges)
    )


def create_timestamped_edges_df(spark, rows):
    return create_df(spark, rows, "src BIGINT, dst BIGINT, created_at TIMESTAMP_NTZ")


def test_vertex_degrees_repartitions_pairs_and_deduplicates_hot_pair(spark, settings):
    settings({"spark.tricorne.taskRows": "100"})
    degrees_df = vertex_degrees(
        create_df(
            spark, [*clique_edges(range(20)), *[(1, 0)] * 300, (30, 30), (None, 31)]
        )
    )
    assert rows_of(degrees_df) == [
        *((x, 19, 19 - x + (x == 1), x + (x == 0)) for x in range(20)),
        (30, 0, 0, 0),
    ]
    assert (
        "REPARTITION_BY_NUM"
        in degrees_df._jdf.queryExecution().executedPlan().toString()
    )


def test_counting_triangles_in_large_batch_does_not_shuffle_wedges(
    spark, no_broadcast, tmp_path, shuffled_bytes
):
    edges = list(clique_edges(random_sorted_ids(100)))
    job = exact.ExactTriangles(spark, str(tmp_path))
    for batch_id in range(2):
        job.process(create_df(spark, edges[batch_id::2]), batch_id)
    assert rows_of(job.report())[-1][-1] == comb(100, 3)
    assert shuffled_bytes() < 200 * len(edges)


@pytest.mark.parametrize("job_type", [exact.ClosedTriangles, exact.LocalTriangles])
def test_listing_triangles_in_large_batch_does_not_shuffle_wedges(
    spark, no_broadcast, tmp_path, shuffled_bytes, job_type
):
    edges = list(clique_edges(random_sorted_ids(100)))
    job_type(spark, str(tmp_path)).process(
        create_df(spark, edges).selectExpr("*", "xxhash64(src, dst) AS arrival_no"), 0
    )
    assert shuffled_bytes() < 200 * len(edges)


@pytest.mark.parametrize("size", [8000, 32_000])
def test_graph_pairs_have_bounded_partition_size(spark, settings, size):
    settings({"spark.tricorne.taskRows": "1000"})
    pairs_df = Graph.view(
        spark.range(size).selectExpr("id AS src", "id + 1 AS dst")
    ).pairs
    partition_sizes = [
        count
        for _, count in pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 1200


def test_edge_chunk_is_freed_before_next_chunk_is_read():
    allocated_bytes = []

    def generate_batches():
        for start in range(0, 150_000, 1000):
            allocated_bytes.append(
                tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
            )
            yield pa.record_batch(
                [np.arange(1000) + start + n % 2 for n in range(4)],
                ["u", "v", "u_draw", "v_draw"],
            )

    list(local_leaders(generate_batches(), 50_000))
    allocated_bytes.clear()
    tracemalloc.start()
    try:
        assert list(map(len, local_leaders(generate_batches(), 50_000))) == [50_001] * 3
    finally:
        tracemalloc.stop()
    assert max(allocated_bytes[::50]) - allocated_bytes[0] < 100_000
