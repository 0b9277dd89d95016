"""NumPy step functions for ``operators.ranking``, each run on a single block or home shard.

A vertex's rank is ``share * strength``. Only the change in its share (``step``) is shuffled, as a 32-bit float. The
same rounded delta is applied to the share and all sums are 64-bit, so the residuals match the actual ranks.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tricorne.functions.parcels import Arrays, sum_by_index
from tricorne.functions.shard_arrays import build_link_messages, build_step_output

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weigh(block: Arrays, _: Arrays) -> pa.Table:
    return flow(block, {"step": np.ones(block["bounds"][-1])})


def start(home: Arrays, weights: Arrays) -> pa.Table:
    """Initialize each rank to 0, with a first delta that raises it to 1. The metric is the vertex count."""
    strength = np.bincount(home["places"], weights["inflow"])
    zeros = np.zeros(len(strength))
    state = {
        "strength": strength,
        "share": zeros,
        "inflow": zeros,
        "step": (1 / strength).astype(np.float32),
    }
    return build_step_output(home, state, figures=[len(strength)])


def tell_steps(home: Arrays, _: Arrays) -> pa.Table:
    return build_step_output(
        home, mail=build_link_messages(home, step=home["step"][home["places"]])
    )


def flow(block: Arrays, told: Arrays) -> pa.Table:
    """Sum the weighted deltas that each vertex receives from its neighbors along the block's edges."""
    contributions = block["weight"] * told["step"].astype(float)[block["members"][::-1]]
    inflow = sum_by_index(
        block["members"].ravel(), contributions.ravel(), len(told["step"])
    )
    return build_step_output(block, mail=build_link_messages(block, inflow=inflow))


def advance(
    home: Arrays,
    flows: Arrays,
    damping: float,
    momentum: float,
    gain: float,
    mean_strength: float,
) -> pa.Table:
    """Apply the current delta and compute the next one.

    The metrics are the maximum normalized residual and the minimum ratio of rank to relative strength.
    """
    home["share"] += home["step"]
    home["inflow"] += np.bincount(home["places"], flows["inflow"])
    rank = home["share"] * home["strength"]
    relative_strength = home["strength"] / mean_strength
    residual = _apply_damping(home, damping) - rank
    home["step"] = (
        momentum * home["step"].astype(float) + gain * residual / home["strength"]
    ).astype(np.float32)
    metrics = np.max(abs(residual) / (1 + relative_strength)) / (1 - damping), np.min(
        rank / relative_strength
    )
    return build_step_output(
        home,
        {name: home[name] for name in ("strength", "share", "inflow", "step")},
        figures=metrics,
    )


def list_ranks(home: Arrays, items: Arrays, damping: float) -> Arrays:
    return {"vertex": items["vertex"], "walked": _apply_damping(home, damping)}


def _apply_damping(home: Arrays, damping: float) -> np.ndarray:
    return 1 - damping + damping * home["inflow"]
