"""Task-level NumPy kernels that count triangles per edge and per vertex."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

from tricorne.functions.parcels import (
    RoutedRows,
    Arrays,
    concat_in_chunks,
    concat_arrays,
    factorize_rows,
    any_value_by_index,
    hash_ids,
    sort_arrays_by,
    sum_by_index,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deal_sides(chunks: Iterable[Arrays]) -> Iterator[RoutedRows]:
    """Pre-aggregate each chunk of ``a, b, c`` triangles into per-edge counts, partitioned by edge.

    An edge's ``anchor`` is the minimum ``a`` among the triangles that contain it.
    """
    for a, b, c in (triangles.values() for triangles in chunks):
        src = np.concatenate([a, a, b])
        dst = np.concatenate([b, c, c])
        edges = {"u": np.minimum(src, dst), "v": np.maximum(src, dst)}
        del src, dst
        counts = _sum_side_triangles(
            edges | {"anchor": np.tile(a, 3), "triangles": np.ones(3 * len(a), np.int8)}
        )
        yield hash_ids(counts["u"]) + hash_ids(counts["v"]), counts


def total_sides(parcels: Iterable[Arrays], rows: int) -> Iterator[RoutedRows]:
    """Sum the partial triangle counts for each edge in a task and partition the totals by anchor."""
    totals: Arrays = {}
    for chunk in concat_in_chunks(parcels, rows):
        totals = _sum_side_triangles(concat_arrays([totals, chunk]))
    if totals:
        totals = sort_arrays_by(totals, "anchor", "u")
        yield hash_ids(totals["anchor"]), totals


def order_by_anchor(parcels: Iterable[Arrays], rows: int) -> Iterator[Arrays]:
    return (
        sort_arrays_by(edges, "anchor", "u")
        for edges in concat_in_chunks(parcels, rows)
    )


def deal_corners(chunks: Iterable[Arrays]) -> Iterator[RoutedRows]:
    """Pre-aggregate each chunk of ``a, b, c`` triangles into per-vertex counts, partitioned by vertex."""
    for triangles in chunks:
        vertices, counts = np.unique(
            np.concatenate([*triangles.values()]), return_counts=True
        )
        yield hash_ids(vertices), {"vertex": vertices, "triangles": counts}


def total_corners(parcels: Iterable[Arrays], rows: int) -> Iterator[Arrays]:
    """Sum the partial triangle counts for each vertex in a task."""
    totals: Arrays = {}
    for chunk in concat_in_chunks(parcels, rows):
        counts = concat_arrays([totals, chunk])
        (vertices,), group_ids = factorize_rows(counts["vertex"])
        totals = {
            "vertex": vertices,
            "triangles": sum_by_index(group_ids, counts["triangles"], len(vertices)),
        }
    if totals:
        yield totals


def _sum_side_triangles(edges: Arrays) -> Arrays:
    (u, v), group_ids = factorize_rows(edges["u"], edges["v"])
    anchor = any_value_by_index(group_ids, edges["anchor"], len(u))
    np.minimum.at(anchor, group_ids, edges["anchor"])
    return {
        "u": u,
        "v": v,
        "anchor": anchor,
        "triangles": sum_by_index(group_ids, edges["triangles"], len(u)),
    }
