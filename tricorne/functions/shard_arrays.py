"""Serialize the shard state and messages of ``plans.blocks`` to Spark rows, and deserialize them inside a task."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from tricorne.functions.edge_arrays import RecordBatches, chunk_batches
from tricorne.functions.parcels import (
    Arrays,
    as_arrays,
    to_arrow_table,
    concat_arrays,
    factorize_rows,
    any_value_by_index,
    serialize_arrays,
    sum_by_index,
    take,
    unpack,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_SCHEMA = (
    "shard INT, state BINARY, figures ARRAY<DOUBLE>, recipient INT, mail BINARY"
)
_ARROW_SCHEMA = pa.schema(
    {
        "shard": "int32",
        "state": "binary",
        "figures": pa.list_(pa.float64()),
        "recipient": "int32",
        "mail": "binary",
    }
)

# Maps each item field to its source columns, one per slot of a unit.
SlotMapping = Mapping[str, Sequence[str]]
# Takes a shard's state and incoming messages, and returns a ``build_step_output`` table or plain result columns.
StepFunction = Callable[[Arrays, Arrays], pa.Table | Arrays]


def cut_blocks(
    batches: RecordBatches,
    slots: SlotMapping,
    keep: Sequence[str],
    homes: int,
    block_units: int,
) -> Iterator[pa.RecordBatch]:
    """Split a task's units into blocks. Each block indexes its items by home shard and sends every home its items."""
    for chunk_idx, chunk in enumerate(chunk_batches(batches, block_units)):
        shard = chunk_idx * homes + TaskContext.get().partitionId()
        yield from _build_block_shard(
            as_arrays(chunk), shard, slots, keep, homes
        ).to_batches()


def _build_block_shard(
    units: Arrays, shard: int, slots: SlotMapping, keep: Sequence[str], homes: int
) -> pa.Table:
    fields, members = factorize_rows(
        *(np.concatenate([units[name] for name in names]) for names in slots.values())
    )
    homes_by_slot = [
        values for name, values in units.items() if name.startswith("_home")
    ]
    home_ids = any_value_by_index(
        members,
        np.concatenate(homes_by_slot).astype(np.min_scalar_type(homes)),
        len(fields[0]),
    )
    home_order = np.argsort(home_ids, kind="stable")
    block = {
        "shard": np.array(shard),
        "members": any_value_by_index(
            home_order, np.arange(len(home_ids)), len(home_ids)
        )[members].reshape(len(homes_by_slot), -1),
        "peers": np.arange(homes),
        "bounds": np.append(0, np.cumsum(np.bincount(home_ids, minlength=homes))),
        **{name: units[name] for name in keep},
    }
    items = take(dict(zip(slots, fields), degree=np.bincount(members)), home_order)
    return build_step_output(block, block, build_link_messages(block, **items))


def build_home_shard(shard: int, mail: pa.Table, fields: Sequence[str]) -> pa.Table:
    """Build a home shard from the items that the blocks sent to it."""
    senders, messages = _deserialize_messages(mail)
    received = concat_arrays(messages)
    ids, codes = factorize_rows(*(received[name] for name in fields))
    home = {
        "shard": np.array(shard),
        "places": codes,
        "peers": np.array(senders),
        "bounds": np.cumsum([0, *(len(message["degree"]) for message in messages)]),
    }
    # Few steps need the IDs, so store them as a self-addressed message that the other steps do not have to read.
    return build_step_output(
        home,
        home,
        {
            shard: dict(
                zip(fields, ids),
                degree=sum_by_index(codes, received["degree"], len(ids[0])),
            )
        },
    )


def run_step(
    step: StepFunction,
    schema: pa.Schema | None,
    number: int,
    kept: pa.Table | None,
    mail: pa.Table | None,
) -> pa.Table:
    """Call a step with a shard's deserialized state and its incoming messages, concatenated in sender order."""
    shard = {"shard": np.array(number)}
    for state in kept["state"] if kept else ():
        shard |= unpack(state)
    senders, messages = _deserialize_messages(mail) if mail else ([], [])
    for sender, message in zip(senders, messages):
        if "link" in message:
            message["link"] += shard["bounds"][np.searchsorted(shard["peers"], sender)]
    received = defaultdict(lambda: np.empty(0, np.int64), concat_arrays(messages))
    messages.clear()
    return (
        to_arrow_table(step(shard, received), schema)
        if schema
        else step(shard, received)
    )


def on_layers(
    shard: Arrays, told: Arrays, step: StepFunction, layers: int, keep: int
) -> pa.Table | Arrays:
    """Call a step on integer state stored as a full snapshot (layer 0) plus delta layers named ``array@layer``.

    ``build_step_output`` writes the new state as a delta on the lowest ``keep`` layers, or as a snapshot if ``keep`` is 0.
    """
    names = shard["layered"].tolist() if layers else []
    for layer in range(layers):
        for name in names if layer else ():
            indices, values = shard.pop(f"{name}@{layer}")
            shard[name][indices] = values
        if layer == keep - 1:
            shard |= {f"{name}@kept": shard[name].copy() for name in names}
    shard["layer"] = np.array(keep)
    return step(shard, told)


def build_step_output(
    shard: Arrays,
    state: Arrays | None = None,
    mail: dict[int, Arrays] | None = None,
    figures: Sequence[float] = (),
) -> pa.Table:
    """Build a step's output rows: the shard's state, its messages by recipient, and metrics for Spark to aggregate."""
    rows = [
        {"recipient": recipient, "mail": serialize_arrays(message)}
        for recipient, message in (mail or {}).items()
    ]
    if state:
        stored_state = _to_delta_layer(shard, state) if "layer" in shard else state
        rows.append(
            {
                "state": serialize_arrays(stored_state),
                "figures": list(map(float, figures)),
            }
        )
    return pa.Table.from_pylist(
        [{"shard": int(shard["shard"]), **row} for row in rows], _ARROW_SCHEMA
    )


def build_link_messages(
    shard: Arrays, link_idx: np.ndarray | None = None, **values: np.ndarray
) -> dict[int, Arrays]:
    """Build per-peer messages with one value per link. ``link_idx`` must be ascending and defaults to all links."""
    bounds, messages = shard["bounds"], {}
    offsets = bounds if link_idx is None else np.searchsorted(link_idx, bounds)
    for peer in np.flatnonzero(np.diff(offsets)):
        peer_slice = slice(offsets[peer], offsets[peer + 1])
        messages[int(shard["peers"][peer])] = message = take(values, peer_slice)
        if link_idx is not None:
            message["link"] = link_idx[peer_slice] - bounds[peer]
    return messages


def _to_delta_layer(shard: Arrays, state: Arrays) -> Arrays:
    if not shard["layer"]:
        return state | {"layered": np.array(list(state))}
    changed = {
        name: np.flatnonzero(values != shard[f"{name}@kept"])
        for name, values in state.items()
    }
    return {
        f"{name}@{shard['layer']}": np.stack([indices, state[name][indices]])
        for name, indices in changed.items()
    }


def _deserialize_messages(mail: pa.Table) -> tuple[list[int], list[Arrays]]:
    sorted_messages = mail.sort_by("sender")
    return sorted_messages["sender"].to_pylist(), list(
        map(unpack, sorted_messages["mail"])
    )
