"""NumPy step functions for ``triangle_communities``.

A *patch* is a block-local connected component of triangles, where triangles are connected if they share an edge.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tricorne.functions.edge_arrays import label_components, run_start_mask
from tricorne.functions.parcels import (
    Arrays,
    factorize_rows,
    any_value_by_index,
    sort_arrays_by,
    take,
)
from tricorne.functions.shard_arrays import build_link_messages, build_step_output

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tell_patches(block: Arrays, _: Arrays) -> pa.Table:
    return build_step_output(
        block, mail=build_link_messages(block, patch=_label_patches(block))
    )


def link_patches(home: Arrays, told: Arrays) -> Arrays:
    """Return ``u, v`` rows connecting the smallest patch ID on each edge to the other patches on that edge."""
    edge_idx = home["places"]
    patch_ids = told["patch"]
    min_patch_ids = any_value_by_index(edge_idx, patch_ids, edge_idx.max() + 1)
    np.minimum.at(min_patch_ids, edge_idx, patch_ids)
    return take(
        {"u": min_patch_ids[edge_idx], "v": patch_ids},
        min_patch_ids[edge_idx] < patch_ids,
    )


def least_edges(block: Arrays, _: Arrays) -> Arrays:
    edges = {
        "patch": _label_patches(block)[block["members"][0]],
        "u": block["a"],
        "v": block["b"],
    }
    sorted_edges = sort_arrays_by(edges, "patch", "u", "v")
    return take(sorted_edges, run_start_mask(sorted_edges["patch"]))


def count_corners(block: Arrays, _: Arrays) -> Arrays:
    patch_ids = np.tile(_label_patches(block)[block["members"][0]], 3)
    (patch, vertex), codes = factorize_rows(
        patch_ids, np.concatenate([block[vertex_col] for vertex_col in "abc"])
    )
    return {"patch": patch, "vertex": vertex, "triangles": np.bincount(codes)}


def _label_patches(block: Arrays) -> np.ndarray:
    """Label each link of a block with the globally unique ID of its patch."""
    triangle_edges = block["members"]
    return block["shard"] << 32 | label_components(
        np.tile(triangle_edges[0], 2), triangle_edges[1:].ravel(), block["bounds"][-1]
    )
