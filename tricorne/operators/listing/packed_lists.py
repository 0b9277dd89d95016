"""The ``out_lists`` search with rows shuffled as packed batches, for jobs that repeat it or do heavy downstream work.

Fixed-size tasks build the out-lists. Each pair of heads in a list forms a wedge, which is sent to the list of its lower
head and is a triangle if that list contains the other head. Wedges are generated and checked in bounded chunks.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from tricorne.functions import wedge_arrays as steps
from tricorne.operators.graph import Graph
from tricorne.operators.listing.out_lists import orient_edges
from tricorne.plans.joins import hot_key_threshold, find_hot_values
from tricorne.plans.relay import max_chunk_rows, run_array_pipeline, pipeline_task_count

_SIDES = ("ab", "ac", "bc")
_PACKED_TYPES = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double"}
# The Bloom filter of new edges is capped at 16 MB and built in a few partitions. More edges would saturate it.
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_MAX_BLOOM_FILTER_EDGES = 100_000_000
_BLOOM_FILTER_PARTITIONS = 4


def supports_packing(graph: Graph, attributes: Sequence[str] = ()) -> bool:
    """Return whether this is a single graph with BIGINT ids and only numeric or boolean attributes."""
    dtypes = dict(graph.pairs.dtypes)
    return (
        not graph.by
        and dtypes["u"] == dtypes["v"] == "bigint"
        and all(dtypes[attr] in _PACKED_TYPES for attr in attributes)
    )


def group_edges_by_tail(graph: Graph) -> DataFrame:
    """Return each edge once as ``tail, head``. Edges of a tail are contiguous, and no tail has a very high degree."""
    edges = graph.edge_rows.select("u", "v")
    partition_edges = partial(
        steps.deal_edges, hubs=np.array(find_hot_values(edges, "u"), np.int64)
    )
    return run_array_pipeline(
        edges,
        pipeline_task_count(graph.spark, graph.size),
        "tail BIGINT, head BIGINT",
        partition_edges,
        steps.list_arcs,
    )


def find_triangles(graph: Graph) -> DataFrame:
    """See ``operators.triangles.find_triangles``."""
    return _search_triangles(graph, (), None)


def find_new_triangles(
    graph: Graph, attributes: Sequence[str], new_edge_count: int
) -> DataFrame:
    """Find triangles with at least one ``is_new`` edge. ``new_edge_count`` is an upper bound on those edges."""
    use_bloom_filter = new_edge_count <= min(graph.size / 2, _MAX_BLOOM_FILTER_EDGES)
    bloom_filter = (
        _build_bloom_filter(
            graph.edges.filter("is_new").select("u", "v"), new_edge_count
        )
        if use_bloom_filter
        else None
    )
    return _search_triangles(graph, attributes, bloom_filter).filter(
        "ab_is_new OR ac_is_new OR bc_is_new"
    )


def _search_triangles(
    graph: Graph, attributes: Sequence[str], sieve: np.ndarray | None
) -> DataFrame:
    arcs, spark = (
        orient_edges(graph, attributes, may_repeat=not attributes),
        graph.spark,
    )
    nullable_attrs = [attr for attr in attributes if arcs.schema[attr].nullable]
    for attr in nullable_attrs:
        zero = lit(0).cast(arcs.schema[attr].dataType)
        arcs = arcs.withColumn(f"{attr}_is_null", isnull(attr)).withColumn(
            attr, coalesce(attr, zero)
        )
    packed_attrs = [*attributes, *(f"{attr}_is_null" for attr in nullable_attrs)]
    dtypes = dict(arcs.dtypes)
    num_tasks = pipeline_task_count(spark, graph.size)
    chunk_rows = max_chunk_rows(spark)
    triangles = run_array_pipeline(
        arcs,
        num_tasks,
        ", ".join(
            [
                "a BIGINT, b BIGINT, c BIGINT",
                *(
                    f"{side}_{attr} {dtypes[attr]}"
                    for attr in packed_attrs
                    for side in _SIDES
                ),
            ]
        ),
        steps.deal_arcs if attributes else steps.deal_distinct_arcs,
        partial(
            steps.send_wedges,
            attributes=packed_attrs,
            sieve=sieve,
            hot=hot_key_threshold(spark),
            tasks=num_tasks,
            rows=chunk_rows,
        ),
        partial(steps.close_wedges, attributes=packed_attrs, rows=chunk_rows),
        read_twice=True,
    )

    def restore_nulls_sql(name: str, attr: str) -> str:
        return (
            f"if({name}_is_null, NULL, {name}) AS {name}"
            if attr in nullable_attrs
            else name
        )

    return triangles.selectExpr(
        "a",
        "b",
        "c",
        *(
            restore_nulls_sql(f"{side}_{attr}", attr)
            for attr in attributes
            for side in _SIDES
        ),
    )


def _build_bloom_filter(edges: DataFrame, edge_count: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(edge_count // 2 + 1, _MAX_BLOOM_FILTER_WORDS), np.uint32
    )
    partial_filters = run_array_pipeline(
        edges.coalesce(_BLOOM_FILTER_PARTITIONS),
        1,
        "sieve BINARY",
        partial(steps.fill_sieve, words=len(bloom_filter)),
    )
    for row in partial_filters.collect():
        bloom_filter |= np.frombuffer(row.sieve, np.uint32)
    return bloom_filter
