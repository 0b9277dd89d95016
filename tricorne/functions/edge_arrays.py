"""Vectorized operations on one task's bounded subset of the edges. Spark handles partitioning and shuffling."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "color_pair INT, edges BINARY"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

RecordBatches = Iterable[pa.RecordBatch]


def pack_blocks(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch of edges and pack it into one binary block per ``color_pair``.

    Blocks are much cheaper to replicate and shuffle than individual rows.
    """
    for batch in batches:
        rows = np.stack([batch[name].to_numpy() for name in ("u", "v", "color_pair")])
        rows = rows[:, np.lexsort(rows)]
        rows = rows[
            :, np.logical_or.reduce([run_start_mask(column) for column in rows])
        ]
        starts = np.flatnonzero(run_start_mask(rows[2]))
        blocks = [block.tobytes() for block in np.split(rows[:2], starts[1:], axis=1)]
        yield pa.record_batch(
            {"color_pair": rows[2, starts].astype(np.int32), "edges": blocks}
        )


def count_cell(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    """Count the triangles in the blocks of one cell."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    blocks = [np.frombuffer(row["edges"], np.int64).reshape(2, -1) for row in rows]
    sizes = [block.shape[1] for block in blocks]
    color_pair, copy_no = (
        np.repeat([row[name] for row in rows], sizes)
        for name in ("color_pair", "copy_no")
    )
    total = 0
    for ab, ac, bc in _enumerate_triangles(_dense_codes(np.hstack(blocks).ravel())):
        # A single-color triangle appears in several cells, so count it only in the first.
        is_mixed = (color_pair[ab] != color_pair[ac]) | (
            color_pair[ab] != color_pair[bc]
        )
        total += np.count_nonzero(is_mixed | (copy_no[ab] == 0))
    yield pa.record_batch({"triangles": [total]})


def local_leaders(batches: RecordBatches, chunk_edges: int) -> Iterator[pa.RecordBatch]:
    """Find the connected components within each chunk of ``u, v, u_draw, v_draw`` rows.

    Each ``vertex`` gets a ``leader``, the vertex with the lowest draw in its component, and a ``count``, its degree
    within the chunk.
    """
    return map(_consume_chunk_leaders, chunk_batches(batches, chunk_edges))


def _consume_chunk_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Compute ``local_leaders`` for one chunk, clearing it to free its memory before the next chunk is read."""
    vertices, endpoints = _factorize_ids(
        pa.concat_arrays([batch[endpoint] for endpoint in "uv" for batch in chunk])
    )
    priorities = np.empty(len(vertices), np.int64)
    priorities[endpoints] = np.concatenate(
        [batch[f"{endpoint}_draw"] for endpoint in "uv" for batch in chunk]
    )
    chunk.clear()
    order = np.argsort(priorities)
    leader = order[
        label_components(*np.split(np.argsort(order)[endpoints], 2), len(vertices))
    ]
    columns = [
        vertices.take(order),
        vertices.take(leader),
        priorities[leader],
        np.bincount(endpoints)[order],
    ]
    return pa.record_batch(columns, ["vertex", "leader", "draw", "count"])


def _factorize_ids(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct IDs and each ID's index into them. Sorting uses far less memory than a hash table."""
    codes = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    representative_idx = np.empty(codes.max() + 1, np.int32)
    representative_idx[codes] = np.arange(len(codes))
    return ids.take(representative_idx), codes


def chunk_batches(batches: RecordBatches, rows: int) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into chunks, ending each chunk once it has at least ``rows`` rows."""
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        if (size := size + len(batch)) >= rows:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk


def label_components(src: np.ndarray, dst: np.ndarray, num_vertices: int) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the smallest vertex in its connected component."""
    parent = np.arange(num_vertices)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _enumerate_triangles(
    endpoints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of triangles as edge indices. ``endpoints`` holds all sources followed by all destinations.

    Edges are oriented toward the higher-degree vertex and sorted by tail. Two edges with the same tail form a triangle
    if their heads are adjacent. Each chunk checks the edge pairs ``gap`` positions apart, so it is never larger than
    the edge list.
    """
    degree_order = np.argsort(np.bincount(endpoints))
    src, dst = np.split(np.argsort(degree_order).astype(np.int32)[endpoints], 2)
    keys = _composite_key(np.minimum(src, dst), np.maximum(src, dst))
    edge_idx = np.argsort(keys)
    edge_idx = edge_idx[run_start_mask(keys[edge_idx])]
    keys = keys[edge_idx]
    tail = np.append(keys >> 32, -1).astype(np.int32)
    head = keys.astype(np.int32)

    # Most pairs of heads are not adjacent, and a single-hash Bloom filter rejects them much faster than a binary search.
    bits = len(keys).bit_length() + 2
    bloom_filter = np.zeros(1 << bits, bool)
    bloom_filter[_multiplicative_hash(keys, bits)] = True

    active_edges, gap = np.arange(len(keys)), 1
    while (
        active_edges := active_edges[tail[active_edges] == tail[gap:][active_edges]]
    ).size:
        probe_keys = _composite_key(head[active_edges], head[gap:][active_edges])
        candidates = np.flatnonzero(
            bloom_filter[_multiplicative_hash(probe_keys, bits)]
        )
        candidates = candidates[np.argsort(probe_keys[candidates])]
        positions = np.searchsorted(keys[:-1], probe_keys[candidates])
        is_match = keys[positions] == probe_keys[candidates]
        ab = active_edges[candidates[is_match]]
        bc = positions[is_match]
        yield edge_idx[ab], edge_idx[ab + gap], edge_idx[bc]
        gap += 1


def _dense_codes(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as 32-bit codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _composite_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _multiplicative_hash(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - bits)).view(
        np.int64
    )
