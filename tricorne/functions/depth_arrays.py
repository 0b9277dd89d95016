"""NumPy step functions for ``operators.depths``, each run on a single block or home shard."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tricorne.functions.edge_arrays import label_components
from tricorne.functions.parcels import Arrays, sum_by_index, take
from tricorne.functions.shard_arrays import build_link_messages, build_step_output

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In the chain search, an item's ID encodes its home shard and local index. Under-supported items share this sentinel.
BELOW_FLOOR = -1
_UNKNOWN = 2**31 - 1


def first_caps(home: Arrays, items: Arrays, only_depth: int | None) -> pa.Table:
    """Initialize each item's cap (the upper bound on its depth) from the number of units that contain it."""
    cap = (
        np.where(items["degree"] >= only_depth, only_depth, 0)
        if only_depth
        else items["degree"]
    )
    return _send_cap_updates(
        home, np.minimum(cap, _UNKNOWN - 1), np.zeros_like(cap), np.ones(len(cap), bool)
    )


def lower_levels(block: Arrays, lowered: Arrays) -> pa.Table:
    """Update unit levels from the lowered caps and notify the affected items.

    A lowered item receives the levels of all its units. Any other item receives the previous levels of its units
    whose level decreased.
    """
    caps = np.full(block["bounds"][-1], _UNKNOWN, np.int32)
    caps[lowered["link"]] = lowered["cap"]
    levels = (
        block["level"]
        if "level" in block
        else np.full(block["members"].shape[1], _UNKNOWN)
    )
    affected = np.flatnonzero(
        (caps < _UNKNOWN)[block["members"]].any(axis=0) & (levels > 0)
    )
    members = block.pop("members").take(affected, axis=1)
    old_levels = levels[affected]
    caps = caps[members]
    levels[affected] = new_levels = np.minimum(old_levels, caps.min(axis=0))
    reported_levels = np.where(
        caps < _UNKNOWN, new_levels, old_levels * (new_levels < old_levels)
    )
    keys, count = np.unique(
        (members << 32 | reported_levels)[reported_levels > 0], return_counts=True
    )
    return build_step_output(
        block,
        {"level": levels},
        build_link_messages(
            block, keys >> 32, level=keys.astype(np.int32), count=count
        ),
    )


def lower_caps(home: Arrays, told: Arrays, floor: int) -> pa.Table:
    """Lower the caps that exceed their support."""
    return _lower_caps(home, *_count(home, told), floor)


def offer_tight_items(home: Arrays, told: Arrays) -> pa.Table:
    """Update support as ``lower_caps`` does, but leave the caps and send the blocks the tight items (support <= cap)."""
    (support, bound), cap = _count(home, told), home["cap"]
    link_idx = np.flatnonzero(((cap > 0) & (support <= cap))[home["places"]])
    item_idx = home["places"][link_idx]
    item_ids = np.where(
        support[item_idx] < cap[item_idx], BELOW_FLOOR, home["shard"] << 32 | item_idx
    )
    messages = build_link_messages(home, link_idx, cap=cap[item_idx], number=item_ids)
    return build_step_output(
        home,
        {
            "cap": cap,
            "support": support,
            "is_fresh": home["is_fresh"],
            "excess": cap - bound,
        },
        messages,
    )


def chain_links(block: Arrays, tight: Arrays) -> Arrays:
    """Return ``u, v`` edges connecting tight items that share a unit whose level equals their cap."""
    item_ids, codes = np.unique(tight["number"], return_inverse=True)
    cap_by_link, code_by_link = np.full((2, block["bounds"][-1]), -1, np.int32)
    cap_by_link[tight["link"]], code_by_link[tight["link"]] = tight["cap"], codes
    member_codes = np.where(
        cap_by_link[block["members"]] == block["level"],
        code_by_link[block["members"]],
        -1,
    )
    max_codes = np.broadcast_to(member_codes.max(axis=0), member_codes.shape)
    is_edge = (member_codes >= 0) & (member_codes < max_codes)
    roots = item_ids[
        label_components(member_codes[is_edge], max_codes[is_edge], len(item_ids))
    ]
    return take({"u": roots, "v": item_ids}, roots < item_ids)


def mail_doomed(key: tuple[pa.Scalar], doomed: pa.Table) -> pa.Table:
    """Build a message to one home shard with the local indices of its items whose caps must be lowered."""
    shard_id = key[0].as_py()
    return build_step_output(
        {"shard": shard_id},
        mail={shard_id: {"place": doomed["vertex"].to_numpy().astype(np.int32)}},
    )


def lower_doomed(home: Arrays, doomed: Arrays, floor: int) -> pa.Table:
    """Apply the bounds from ``offer_tight_items``, also decrementing the caps of items in under-supported chains."""
    home["excess"][doomed["place"]] += 1
    return _lower_caps(home, home["support"], home["cap"] - home["excess"], floor)


def list_depths(home: Arrays, items: Arrays) -> Arrays:
    return items | {"depth": home["cap"], "support": home["support"]}


def _count(home: Arrays, told: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Compute the support and next cap of each item.

    An item that was just lowered is recounted and gets its h-index: the largest k such that k of its units have a level
    of at least k. Any other item subtracts the units it lost, and its cap is decremented if too few remain.
    """
    cap = home["cap"]
    is_fresh = home["is_fresh"]
    item_idx = home["places"][told["link"]]
    units_reaching_cap = sum_by_index(
        item_idx, told["count"] * (told["level"] >= cap[item_idx]), len(cap)
    )
    support = np.where(
        is_fresh, units_reaching_cap, home["support"] - units_reaching_cap
    )
    bound = np.where(support >= cap, cap, np.where(is_fresh, 0, cap - 1))

    row_idx = np.flatnonzero((is_fresh & (support < cap))[item_idx])
    row_idx = row_idx[np.argsort((item_idx[row_idx] << 32) - told["level"][row_idx])]
    item_idx = item_idx[row_idx]
    level = told["level"][row_idx]
    count = told["count"][row_idx]
    totals = sum_by_index(item_idx, count, len(cap))
    np.maximum.at(
        bound,
        item_idx,
        np.minimum(level, np.cumsum(count) - (np.cumsum(totals) - totals)[item_idx]),
    )
    return support, bound


def _lower_caps(
    home: Arrays, support: np.ndarray, bound: np.ndarray, floor: int
) -> pa.Table:
    cap = np.where(bound >= floor, bound, 0)
    return _send_cap_updates(home, cap, support, cap < home["cap"])


def _send_cap_updates(
    home: Arrays, cap: np.ndarray, support: np.ndarray, is_fresh: np.ndarray
) -> pa.Table:
    link_idx = np.flatnonzero(is_fresh[home["places"]])
    messages = build_link_messages(home, link_idx, cap=cap[home["places"][link_idx]])
    state = {
        "cap": cap,
        "support": support,
        "is_fresh": is_fresh,
        "excess": np.zeros_like(cap),
    }
    return build_step_output(home, state, messages, [is_fresh.sum()])
