"""PageRank with edges weighted by their triangle counts."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from tricorne.functions import rank_arrays as steps
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import edge_triangles
from tricorne.plans.blocks import EDGE_ENDPOINT_SLOTS, BlockStore
from tricorne.plans.materialize import materialize


def triangle_pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``vertex, score`` for each vertex in a triangle. Scores sum to 1 and are accurate to within ``tolerance``.

    Convergence is determined by a proven error bound rather than a fixed iteration count. Ranks are normalized to a
    mean of 1, as is ``size``, a vertex's weighted degree, which is stationary under the random walk. If no residual
    exceeds ``slack * (1 - damping) * (1 + size)``, the error of each rank is at most ``slack * (true rank + size)``.

    The edges are stored once, using ``plans.blocks``, so each iteration shuffles only the rank deltas and their sums.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    edges = materialize(
        edge_triangles(graph, include_zero=False), total="2 * sum(triangles)"
    )
    if not edges.rows:
        return edges.df.selectExpr("u AS vertex", "0D AS score")
    blocks = BlockStore(
        edges.df.selectExpr("u", "v", "triangles AS weight"),
        EDGE_ENDPOINT_SLOTS,
        edges.rows,
        keep=["weight"],
    )
    edges.release()
    state = blocks.store(
        blocks.at_homes(steps.start, blocks.at_blocks(steps.weigh, None)),
        count="sum(figures[0])",
    )
    vertex_count = int(state.metrics["count"])

    update_ranks = partial(
        steps.advance,
        damping=damping,
        mean_strength=edges.metrics["total"] / vertex_count,
    )
    for momentum, gain in _chebyshev_weights(damping):
        contributions = blocks.at_blocks(
            steps.flow, blocks.at_homes(steps.tell_steps, None, state)
        )
        updated = blocks.at_homes(
            partial(update_ranks, momentum=momentum, gain=gain), contributions, state
        )
        previous = state
        state = blocks.store(
            updated, slack="max(figures[0])", rank_per_size="min(figures[1])"
        )
        previous.release()
        slack = state.metrics["slack"]
        rank_per_size = state.metrics["rank_per_size"]
        if rank_per_size > slack and slack * (rank_per_size + 1) <= tolerance * (
            rank_per_size - slack
        ):
            break
    schema = f"{blocks.item_schema}, walked DOUBLE"
    ranks = blocks.at_homes(
        partial(steps.list_ranks, damping=damping), blocks.items, state, schema=schema
    )
    return ranks.selectExpr("vertex", f"walked / {vertex_count} AS score")


def _chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's Chebyshev acceleration weights for the previous update and the residual.

    Acceleration cuts the iteration count to about a quarter. The random walk is a sum of walks on triangles, so its
    eigenvalues lie between -1/2 and 1.
    """
    low, high = 1 - damping, 1 + damping / 2
    center = (high + low) / 2
    radius = (high - low) / 2
    yield 0.0, 1 / center
    ratio = radius / center
    while True:
        previous = ratio
        ratio = 1 / (2 * center / radius - ratio)
        yield ratio * previous, 2 * ratio / radius
