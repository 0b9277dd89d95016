"""Task-level NumPy kernels for ``operators.listing.packed_lists``."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from tricorne.functions.edge_arrays import run_start_mask
from tricorne.functions.parcels import (
    RoutedRows,
    Arrays,
    concat_aranges,
    concat_in_chunks,
    concat_arrays,
    pairs_within_runs,
    hash_ids,
    sort_arrays_by,
    take,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deal_edges(chunks: Iterable[Arrays], hubs: np.ndarray) -> Iterator[RoutedRows]:
    """Deduplicate the edges in each chunk and partition them by ``u``, or by ``v`` if ``u`` is a hub."""
    for u, v in (edges.values() for edges in chunks):
        is_hub = np.isin(u, hubs)
        arcs = _deduplicate_arcs(
            sort_arrays_by(
                {"tail": np.where(is_hub, v, u), "head": np.where(is_hub, u, v)},
                "tail",
                "head",
            )
        )
        yield hash_ids(arcs["tail"]), arcs


def list_arcs(parcels: Iterable[Arrays]) -> Iterator[Arrays]:
    return (
        _deduplicate_arcs(sort_arrays_by(partition, "tail", "head"))
        for partition in concat_in_chunks(parcels)
    )


def deal_arcs(chunks: Iterable[Arrays]) -> Iterator[RoutedRows]:
    for arcs in (sort_arrays_by(chunk, "tail") for chunk in chunks):
        yield hash_ids(arcs["tail"]), arcs


def deal_distinct_arcs(chunks: Iterable[Arrays]) -> Iterator[RoutedRows]:
    """Partition arcs by tail, deduplicating each chunk first so a heavily duplicated arc does not cause skew."""
    for arcs in (
        _deduplicate_arcs(sort_arrays_by(chunk, "tail", "head")) for chunk in chunks
    ):
        yield hash_ids(arcs["tail"]), arcs


def send_wedges(
    parcels: Iterable[Arrays],
    attributes: Sequence[str],
    sieve: np.ndarray | None,
    hot: int,
    tasks: int,
    rows: int,
) -> Iterator[RoutedRows]:
    """Emit a wedge for each pair of heads ``b, c`` of a tail ``a``, routed to a task with the adjacency list of ``b``.

    Adjacency lists stay in their partitions, but a hub's list is first replicated to the following tasks. If ``sieve``,
    a Bloom filter of the ``is_new`` edges, is given, a wedge is skipped when none of its triangle's edges can be new.
    """
    for arcs in (
        _deduplicate_arcs(sort_arrays_by(partition, "tail", "head_rank", "head"))
        for partition in concat_in_chunks(parcels)
    ):
        tail_replicas, head_replicas = (
            np.minimum(arcs.pop(f"{end}_rank") // hot + 1, tasks)
            for end in ("tail", "head")
        )
        tail_hash = hash_ids(arcs["tail"])
        head_hash = hash_ids(arcs["head"])
        replicated_idx = np.repeat(np.arange(len(tail_hash)), tail_replicas - 1)
        yield tail_hash[replicated_idx] + 1 + concat_aranges(tail_replicas - 1), take(
            arcs, replicated_idx
        )

        partition_keys = head_hash + tail_hash % head_replicas
        for ab, ac in pairs_within_runs(arcs["tail"], rows):
            if sieve is not None:
                word_idx, bitmask = _bloom_filter_positions(
                    head_hash[ab] + head_hash[ac], len(sieve)
                )
                may_be_new = (
                    arcs["is_new"][ab]
                    | arcs["is_new"][ac]
                    | (sieve[word_idx] & bitmask == bitmask)
                )
                ab, ac = ab[may_be_new], ac[may_be_new]
            wedges = {
                "a": arcs["tail"][ab],
                "b": arcs["head"][ab],
                "c": arcs["head"][ac],
            }
            for attr in attributes:
                wedges |= {f"ab_{attr}": arcs[attr][ab], f"ac_{attr}": arcs[attr][ac]}
            yield partition_keys[ab], wedges


def close_wedges(
    parcels: Iterable[Arrays], attributes: Sequence[str], rows: int
) -> Iterator[Arrays]:
    """Yield the wedges that form triangles, i.e. those whose ``c`` is in the adjacency list of ``b``."""
    arcs = None
    for is_adjacency, batches in groupby(parcels, lambda batch: "tail" in batch):
        if is_adjacency:
            arcs = concat_arrays(
                {name: batch[name] for name in ("tail", "head", *attributes)}
                for batch in batches
            )
            endpoint_codes, vertices = pd.Index(
                np.append(arcs.pop("tail"), arcs.pop("head"))
            ).factorize()
            tail, head = np.split(endpoint_codes, 2)
            edge_index = pd.Index(tail << 32 | head)
            if not edge_index.is_unique:
                is_first = ~edge_index.duplicated()
                edge_index, arcs = edge_index[is_first], take(arcs, is_first)
        elif arcs is not None:
            for wedges in concat_in_chunks(batches, rows):
                bc = edge_index.get_indexer(
                    vertices.get_indexer(wedges["b"]) << 32
                    | vertices.get_indexer(wedges["c"])
                )
                closed_idx = np.flatnonzero(bc >= 0)
                yield take(wedges, closed_idx) | {
                    f"bc_{attr}": arcs[attr][bc[closed_idx]] for attr in attributes
                }


def fill_sieve(
    chunks: Iterable[Arrays], words: int
) -> Iterator[dict[str, list[bytes]]]:
    """Build a Bloom filter of a task's ``u, v`` rows."""
    bloom_filter = np.zeros(words, np.uint32)
    for edges in chunks:
        np.bitwise_or.at(
            bloom_filter,
            *_bloom_filter_positions(
                hash_ids(edges["u"]) + hash_ids(edges["v"]), words
            ),
        )
    yield {"sieve": [bloom_filter.tobytes()]}


def _deduplicate_arcs(arcs: Arrays) -> Arrays:
    """Remove duplicates from sorted arcs."""
    return take(arcs, run_start_mask(arcs["tail"]) | run_start_mask(arcs["head"]))


def _bloom_filter_positions(
    edge_keys: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bitmask for each edge key."""
    hashes = hash_ids(edge_keys)
    low = hashes.astype(np.uint32)
    return (hashes >> 32) * words >> 30, 1 << (low & 31) | 1 << (low >> 5 & 31) | 1 << (
        low >> 10 & 31
    )
