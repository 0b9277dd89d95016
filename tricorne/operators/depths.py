"""Hypergraph peeling, shared by the k-core and k-truss decompositions.

A *hyperedge* is a row of *items*: an edge with its two vertices, or a triangle with its three edges. The depth of an
item is the largest k for which it belongs to a set of hyperedges in which every item occurs at least k times.

All depths are computed together (Sariyuce et al., VLDB 2018). Every item has a *cap*, an upper bound on its depth. The
*level* of a hyperedge is the minimum cap of its items, and the *support* of an item is the number of its hyperedges
whose level is at least its cap. Each iteration lowers caps that exceed their support. At convergence, caps are depths.

Most iterations change very little. Hyperedges are materialized once, in ``plans.blocks``, and are then scanned but
never shuffled or rewritten. An iteration shuffles only the updated caps and the counts of the affected hyperedges. It
writes only the caps, supports and levels that changed, so extra iterations do not create extra copies of the graph.

Along a chain, such as a path or a strip of triangles, updates propagate only one hop per iteration. When convergence
stalls, a connected-components search is therefore used to update entire chains at once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tricorne.functions import depth_arrays as steps
from tricorne.functions.shard_arrays import SHARD_SCHEMA, SlotMapping
from tricorne.operators.components import component_labels
from tricorne.plans.blocks import BlockStore, LayeredState
from tricorne.plans.materialize import materialize

# Search for chains if the update count has not halved in this many iterations. Doubles after an unproductive search.
_PATIENCE = 6


def peeling_depths(
    hyperedges: DataFrame,
    slots: SlotMapping,
    hyperedge_count: int,
    only_depth: int | None = None,
) -> DataFrame:
    """Return the fields, ``depth`` and ``support`` of every item in the ``slots`` of the hyperedges.

    If ``only_depth`` is set, return only the items in the set for that k, which takes fewer iterations.
    """
    blocks = BlockStore(hyperedges, slots, hyperedge_count)
    floor = only_depth or 1
    caps = LayeredState(blocks, blocks.at_homes)
    levels = LayeredState(blocks, blocks.at_blocks)
    caps.advance(partial(steps.first_caps, only_depth=only_depth), blocks.items)
    patience, update_history = _PATIENCE, []
    while True:
        _apply_changes(caps, levels)
        if (
            is_stalled := len(update_history) > patience
            and 2 * update_history[-1] > update_history[-1 - patience]
        ):
            update_count = _cascade_cap_updates(caps, levels, floor)
        else:
            update_count = caps.advance(
                partial(steps.lower_caps, floor=floor), levels.mail
            )
        if is_stalled and update_count < sum(update_history[-patience:]):
            patience *= 2
        update_history = [] if is_stalled else [*update_history, update_count]
        if not update_count:
            levels.release()
            schema = f"{blocks.item_schema}, depth BIGINT, support BIGINT"
            return caps.read(steps.list_depths, blocks.items, schema).filter(
                f"depth >= {floor}"
            )


def _apply_changes(caps: LayeredState, levels: LayeredState) -> None:
    """Lower the hyperedge levels to match the updated caps and send messages to the affected items."""
    levels.advance(steps.lower_levels, caps.mail)


def _cascade_cap_updates(caps: LayeredState, levels: LayeredState, floor: int) -> float:
    """Propagate removals along entire chains in one iteration and return the number of caps lowered.

    An item whose support equals its cap is lowered as soon as one supporting hyperedge is. If such items share
    hyperedges and a cap with each other and with an item that already lacks support, all of them must be lowered.
    """
    caps.advance(steps.offer_tight_items, levels.mail)
    chain_edges = materialize(
        levels.read(steps.chain_links, caps.mail, "u BIGINT, v BIGINT")
    )
    components = materialize(component_labels(chain_edges.df, chain_edges.rows)).df
    unsupported_labels = components.filter(f"vertex = {steps.BELOW_FLOOR}").select(
        "label"
    )
    items_to_lower = components.join(
        broadcast(unsupported_labels), "label", "left_semi"
    ).filter(f"vertex <> {steps.BELOW_FLOOR}")
    by_partition = items_to_lower.selectExpr(
        "shiftright(vertex, 32) AS home", "vertex"
    ).groupBy("home")
    return caps.advance(
        partial(steps.lower_doomed, floor=floor),
        by_partition.applyInArrow(steps.mail_doomed, SHARD_SCHEMA),
    )
