import math

import numpy as np
import pytest

from tests.llm.texts import table
from tricorne.llm.nearest_neighbors import HammingIndex

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def collect_neighbors(result_df):
    neighbors = {}
    for row in sorted(result_df.collect()):
        neighbors.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(neighbors[row.query_id])
    return neighbors


def test_search_reranks_candidates_within_radius_and_meets_recall_target(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(1, 2, size=(30, 24)).repeat(100, axis=0)
    points = rng.normal(centers) * rng.random((3000, 1))
    vectors_df = table(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = HammingIndex.build(vectors_df, sample_rows=1000, shard_rows=250)
    result_df = index.search(vectors_df.filter("vec_id % 10 = 0"))
    neighbors = collect_neighbors(result_df)

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    codes = (unit_vectors - index.center) @ index.projection > 0
    hits = 0
    retrieved = 0
    for query in range(0, 3000, 10):
        ranked_ids = np.argsort(-(unit_vectors @ unit_vectors[query]))[1:]
        candidates = ranked_ids[
            (codes[ranked_ids] != codes[query]).sum(axis=1) <= index.radius
        ]
        assert len(neighbors[query]) == 5 and (
            len(candidates) < 5 or neighbors[query] == candidates[:5].tolist()
        )
        hits = hits + len({*neighbors[query]} & {*ranked_ids[:5]})
        retrieved = retrieved + len(candidates)
    assert hits / 1500 >= 0.95 and index.recall >= 0.98 and retrieved < 0.1 * 300 * 3000
    for row in result_df.collect():
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )


def test_edge_case_vectors_ties_and_radius_expansion(spark):
    rows = [(vec_id, [1.0, 2.0, 0.5]) for vec_id in range(10, 40)] + [
        (10, [1.0, 2.0, 0.5]),
        (11, [9.0, 0.0, 0.0]),
    ]
    rows += [
        (1, [-1e300, 0.0, 0.0]),
        (2, [-1e-300, -1e-301, 0.0]),
        (None, [1.0, 2.0, 0.5]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 2.0],
    ]
    vectors_df = table(
        spark,
        rows + list(enumerate(invalid, 3)),
        VECTORS_SCHEMA,
        clashing=["id", "vector", "code", "score"],
    )
    index = HammingIndex.build(vectors_df, shard_rows=16)
    neighbors = collect_neighbors(
        index.search(vectors_df.filter("vec_id < 12"), k=3, radius=31)
    )
    assert neighbors == {
        1: [2, 10, 11],
        2: [1, 10, 11],
        10: [11, 12, 13],
        11: [10, 12, 13],
    }
    assert collect_neighbors(
        index.search(vectors_df.filter("vec_id = 1"), k=99, radius=127)
    ) == {1: [2, *range(10, 40)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_has_no_neighbors(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert HammingIndex.build(vectors_df).search(vectors_df).collect() == []
