"""NumPy step functions that prune the link prediction candidates of ``operators.links`` within a single task.

An arc has ``vertex`` and ``neighbor`` columns, plus ``<endpoint>_hub`` for each: its degree if it is a hub, otherwise 0.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from tricorne.functions.edge_arrays import run_start_mask
from tricorne.functions.parcels import (
    RoutedRows,
    Arrays,
    concat_in_chunks,
    factorize_rows,
    pairs_within_runs,
    hash_ids,
    sort_arrays_by,
    sum_by_index,
    take,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deal_by_neighbor(chunks: Iterable[Arrays]) -> Iterator[RoutedRows]:
    return (_route_arcs(arcs, "neighbor", "vertex") for arcs in chunks)


def add_degrees(parcels: Iterable[Arrays]) -> Iterator[RoutedRows]:
    """Add the neighbor's ``degree`` to each arc, drop neighbors of degree 1, and repartition by vertex."""
    for arcs in concat_in_chunks(parcels):
        (_, codes), hub_degree = factorize_rows(arcs["neighbor"]), arcs.pop(
            "neighbor_hub"
        )
        arcs["degree"] = np.where(hub_degree > 0, hub_degree, np.bincount(codes)[codes])
        yield _route_arcs(take(arcs, arcs["degree"] > 1), "vertex", "neighbor")


def set_aside(
    parcels: Iterable[Arrays], min_score: float, aside: float
) -> Iterator[RoutedRows]:
    """Prune each vertex's lowest-weight arcs, totaling less than ``aside``, and repartition the rest by neighbor.

    A vertex whose total weight is below ``min_score`` is dropped. Hubs are never pruned, as their arcs span many tasks.
    """
    for arcs in (
        sort_arrays_by(x | {"weight": 1 / x["degree"]}, "vertex", "weight", "neighbor")
        for x in concat_in_chunks(parcels)
    ):
        weights = pd.Series(arcs.pop("weight")).groupby(
            np.cumsum(run_start_mask(arcs["vertex"]))
        )
        is_retained = (
            (weights.cumsum() >= aside) & (weights.transform("sum") >= min_score)
        ).to_numpy()
        retained_arcs = sort_arrays_by(
            take(arcs, is_retained | (arcs["vertex_hub"] > 0)), "neighbor"
        )
        yield hash_ids(retained_arcs["neighbor"]), retained_arcs


def list_members(parcels: Iterable[Arrays]) -> Iterator[Arrays]:
    """Group the retained arcs by neighbor, yielding its ``degree`` and its vertices as ``members``, with hubs last."""
    for arcs in (
        sort_arrays_by(chunk, "neighbor", "vertex_hub", "vertex")
        for chunk in concat_in_chunks(parcels)
    ):
        starts = np.flatnonzero(run_start_mask(arcs["neighbor"]))
        offsets = np.append(starts, len(arcs["vertex"])).astype(np.int32)
        yield {
            "degree": arcs["degree"][starts],
            "members": pa.ListArray.from_arrays(offsets, arcs["vertex"]),
        }


def pair_members(chunks: Iterable[Arrays], rows: int) -> Iterator[RoutedRows]:
    """Generate all pairs within each member list, partitioned by the first member, which is a hub only if both are."""
    for chunk in chunks:
        sizes = np.array(list(map(len, chunk["members"])))
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // rows)) + 1
        for list_idx in np.split(np.arange(len(sizes)), split_points):
            parent_idx = np.repeat(list_idx, sizes[list_idx])
            members = np.concatenate(chunk["members"][list_idx])
            partition_keys = hash_ids(members)
            degree = chunk["degree"][parent_idx]
            for left, right in pairs_within_runs(parent_idx, rows):
                yield partition_keys[left], {
                    "src": members[left],
                    "dst": members[right],
                    "degree": degree[left],
                }


def add_up_pairs(parcels: Iterable[Arrays], min_sum: float) -> Iterator[Arrays]:
    for pairs in concat_in_chunks(parcels):
        (src, dst), codes = factorize_rows(pairs["src"], pairs["dst"])
        yield take(
            {"src": src, "dst": dst},
            sum_by_index(codes, 1 / pairs["degree"], len(src)) >= min_sum,
        )


def _route_arcs(arcs: Arrays, key_col: str, fallback_col: str) -> RoutedRows:
    """Partition arcs by ``key_col``. Arcs of a hub are partitioned by ``fallback_col`` instead, to avoid skew."""
    arcs = sort_arrays_by(arcs, key_col)
    return (
        hash_ids(
            np.where(arcs[f"{key_col}_hub"] > 0, arcs[fallback_col], arcs[key_col])
        ),
        arcs,
    )
