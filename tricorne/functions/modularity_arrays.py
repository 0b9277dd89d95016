"""The steps of ``operators.modularity`` on the arrays of one block or home.

A home keeps the ``label``, ``strength`` and ``loop`` weight of its vertices. The ``volume`` of a community, which is
the strength of all its members, is added up by a *keeper* that the hash of the label selects.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tricorne.functions.edge_arrays import run_start_mask
from tricorne.functions.parcels import (
    Arrays,
    factorize_rows,
    any_value_by_index,
    hash_ids,
    sum_by_index,
    take,
)
from tricorne.functions.shard_arrays import build_link_messages, build_step_output

# The functions travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def weigh(block: Arrays, _: Arrays) -> pa.Table:
    (vertex, neighbor, weight), links = _arcs(block), block["bounds"][-1]
    strength = sum_by_index(vertex, weight, links)
    loop = sum_by_index(vertex, weight * (vertex == neighbor), links)
    return build_step_output(
        block, mail=build_link_messages(block, strength=strength, loop=loop)
    )


def start_alone(home: Arrays, told: Arrays, keepers: int) -> pa.Table:
    """Every vertex in a community of its own, labelled by its id if that is a whole number."""
    ids = told["vertex"]
    home |= {
        name: sum_by_index(home["places"], told[name], len(ids))
        for name in ("strength", "loop")
    }
    label = (
        ids.astype(np.int64)
        if ids.dtype.kind == "i"
        else home["shard"] << 32 | np.arange(len(ids))
    )
    return _store_labels_and_request_volumes(home, label, keepers)


def add_up_volumes(keeper: Arrays, asked: Arrays) -> pa.Table:
    (labels,), places = factorize_rows(asked["label"])
    return build_step_output(
        keeper,
        mail=_group_messages_by_recipient(
            asked["home"],
            volume=sum_by_index(places, asked["strength"], len(labels))[places],
        ),
    )


def tell_communities(home: Arrays, answers: Arrays, keepers: int) -> pa.Table:
    label, _, community = _index_communities(home["label"], keepers)
    per_link = take(
        {"label": label, "volume": answers["volume"]}, community[home["places"]]
    )
    return build_step_output(home, mail=build_link_messages(home, **per_link))


def add_up_pulls(block: Arrays, told: Arrays) -> pa.Table:
    """The weight of each vertex's edges ``inside`` its community, and the ``pull`` of each other ``target``."""
    (vertex, neighbor, weight), label, volume = (
        _arcs(block),
        told["label"],
        told["volume"],
    )
    is_cut = label[vertex] != label[neighbor]
    inside = sum_by_index(vertex, weight * (~is_cut & (vertex != neighbor)), len(label))
    link, pulls = _build_target_rows(
        vertex[is_cut],
        label[neighbor[is_cut]],
        volume[neighbor[is_cut]],
        weight[is_cut],
    )
    own = build_link_messages(block, inside=inside, volume=volume)
    others = build_link_messages(block, link, **pulls)
    return build_step_output(
        block,
        mail={home: letter | others.get(home, {}) for home, letter in own.items()},
    )


def move(
    home: Arrays,
    told: Arrays,
    total: float,
    stride: int,
    seeds: tuple[int, int],
    keepers: int,
) -> pa.Table:
    """The best allowed move of one vertex in ``stride``. Figures: the quality before, the best gains, the moves."""
    label = home["label"]
    strength = home["strength"]
    places = home["places"]
    size = len(home["label"])
    inside = sum_by_index(places, told["inside"], size)
    volume = any_value_by_index(places, told["volume"], size)
    stay = inside - strength * ((volume - strength) / total)
    quality = np.sum(inside + home["loop"] - strength * (volume / total))

    vertex, pulls = _build_target_rows(
        places[told["link"]], told["target"], told["target_volume"], told["pull"]
    )
    score = pulls["pull"] - strength[vertex] * (pulls["target_volume"] / total)
    is_better = score > stay[vertex]
    vertex = vertex[is_better]
    target = pulls["target"][is_better]
    score = score[is_better]
    top_score = stay.copy()
    np.maximum.at(top_score, vertex, score)

    may_move = _murmur3(home["id"][vertex], seeds[0]) % stride == 0
    allowed = np.flatnonzero(
        may_move & (_xxhash64(target, seeds[1]) < _xxhash64(label[vertex], seeds[1]))
    )
    best_first = allowed[np.lexsort((target[allowed], score[allowed]))[::-1]]
    movers, choice = np.unique(vertex[best_first], return_index=True)
    label[movers] = target[best_first[choice]]
    return _store_labels_and_request_volumes(
        home, label, keepers, quality, np.sum(top_score - stay), len(movers)
    )


def list_labels(home: Arrays, items: Arrays) -> Arrays:
    return {"vertex": items["vertex"], "label": home["label"]}


def tell_labels(home: Arrays, _: Arrays) -> pa.Table:
    return build_step_output(
        home, mail=build_link_messages(home, label=home["label"][home["places"]])
    )


def contract(block: Arrays, told: Arrays) -> Arrays:
    """The block's weight between each two communities, and within each."""
    ends = told["label"][block["members"]]
    (u, v), places = factorize_rows(ends.min(axis=0), ends.max(axis=0))
    return {"u": u, "v": v, "weight": sum_by_index(places, block["weight"], len(u))}


def _store_labels_and_request_volumes(
    home: Arrays, label: np.ndarray, keepers: int, *figures: float
) -> pa.Table:
    """Keep the labels, and ask their keepers for the volumes. The first label of a vertex stays its ``id``."""
    labels, keeper, community = _index_communities(label, keepers)
    strength = sum_by_index(community, home["strength"], len(labels))
    mail = _group_messages_by_recipient(
        keeper,
        label=labels,
        strength=strength,
        home=np.full(len(labels), home["shard"]),
    )
    state = {
        "id": home.get("id", label),
        "label": label,
        "strength": home["strength"],
        "loop": home["loop"],
    }
    return build_step_output(home, state, mail, figures)


def _index_communities(
    label: np.ndarray, keepers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct labels in the order of their keepers, those keepers, and the place of every label among them."""
    (keeper, labels), places = factorize_rows(hash_ids(label) % keepers, label)
    return labels, keeper, places


def _group_messages_by_recipient(
    recipient: np.ndarray, **values: np.ndarray
) -> dict[int, Arrays]:
    """Mail of rows that come in the order of their recipients."""
    starts = np.flatnonzero(run_start_mask(recipient))
    return build_link_messages(
        {"peers": recipient[starts], "bounds": np.append(starts, len(recipient))},
        **values
    )


def _arcs(block: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        block["members"].ravel(),
        block["members"][::-1].ravel(),
        np.tile(block["weight"], 2),
    )


def _build_target_rows(
    vertex: np.ndarray, target: np.ndarray, volume: np.ndarray, pull: np.ndarray
) -> tuple[np.ndarray, Arrays]:
    (vertex, target), places = factorize_rows(vertex, target)
    volume = any_value_by_index(places, volume, len(target))
    pull = sum_by_index(places, pull, len(target))
    return vertex, {"target": target, "target_volume": volume, "pull": pull}


def _xxhash64(ids: np.ndarray, seed: int) -> np.ndarray:
    """The draws of SQL's ``xxhash64(..., id)``, given ``xxhash64(...)`` as the seed."""
    one, two, three, four, five = _XXHASH_PRIMES
    state = (
        _rotate_left(ids.view(np.uint64) * two, 31) * one ^ (seed + five + 8) % 2**64
    )
    state = _rotate_left(state, 27) * one + four
    for shift, factor in ((33, two), (29, three), (32, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int64)


def _murmur3(ids: np.ndarray, seed: int) -> np.ndarray:
    """The same for SQL's ``hash``, without a sign."""
    state = seed % 2**32
    for half in (ids, ids >> 32):
        state = (
            _rotate_left(
                state
                ^ _rotate_left(half.astype(np.uint32) * 0xCC9E2D51, 15) * 0x1B873593,
                13,
            )
            * 5
            + 0xE6546B64
        )
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor
    return state.astype(np.int64)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 8 * words.itemsize - bits
