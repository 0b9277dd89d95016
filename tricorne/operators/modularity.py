"""Disjoint community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Vertices move simultaneously to the neighbouring community with the highest modularity gain. Once the gain is too small,
each community is contracted to one vertex and the process repeats on the smaller graph. Each sweep orders communities
randomly and only allows moves down that order, which stops two neighbours from swapping indefinitely. Concurrent moves
can still conflict; a sweep that lowers modularity is rolled back, and half as many vertices move in the next one.

Each level's edges are materialized once, in ``plans.blocks``. A sweep shuffles only labels, volumes and weight sums.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tricorne.functions import modularity_arrays as steps
from tricorne.functions.draws import DEFAULT_SEED
from tricorne.operators.components import flatten_merges
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import edge_triangles
from tricorne.plans.blocks import EDGE_ENDPOINT_SLOTS, BlockStore
from tricorne.plans.materialize import Stored, materialize


def triangle_partition(
    graph: Graph, min_gain: float = 0.005, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``vertex, community`` for every vertex, weighting edges by triangle count so that few triangles are cut.

    A vertex that is not in any triangle has no weight and remains a singleton community.
    """
    weighted_edges = edge_triangles(graph, include_zero=False).withColumnRenamed(
        "triangles", "weight"
    )
    vertices = graph.pair_rows.selectExpr("explode(array(u, v)) AS vertex").distinct()
    assignments = vertices.join(
        modularity_communities(weighted_edges, min_gain, seed), "vertex", "left"
    )
    return assignments.selectExpr("vertex", "coalesce(community, vertex) AS community")


def modularity_communities(
    edges: DataFrame, min_gain: float = 0.005, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``vertex, community`` for the endpoints of ``u, v, weight`` edges.

    Each community is labelled with its smallest vertex id. Sweeps and contractions continue while they increase
    modularity by at least ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    weight_sql = (
        "weight" if dict(edges.dtypes)["weight"] == "bigint" else "double(weight)"
    )
    weighted_edges = edges.selectExpr(
        "u", "v", f"coalesce({weight_sql}, 0) AS weight"
    ).dropna(subset=["u", "v"])
    level_edges = materialize(weighted_edges, total="2D * sum(weight)")
    total_volume = level_edges.metrics["total"] or 1.0
    merges: list[Stored] = []
    while True:
        blocks = BlockStore(
            level_edges.df, EDGE_ENDPOINT_SLOTS, level_edges.rows, keep=["weight"]
        )
        level_edges.release()
        best_state, gain = _move_vertices(
            blocks, total_volume, min_gain, f"{seed}, {len(merges)}"
        )
        labels = blocks.at_homes(
            steps.list_labels,
            blocks.items,
            best_state,
            schema=f"{blocks.item_schema}, label BIGINT",
        )
        merges.append(materialize(labels))
        if gain < min_gain:
            return flatten_merges(merges, "community")
        level_edges = materialize(_contract_communities(blocks, best_state))
        blocks.release()
        best_state.release()


def _move_vertices(
    blocks: BlockStore, total: float, min_gain: float, seed_sql: str
) -> tuple[Stored, float]:
    """Run the local moving phase. Return the best vertex state and its modularity gain over singleton communities."""
    weights = blocks.at_blocks(steps.weigh, None).unionByName(blocks.items)
    state = best_state = blocks.store(
        blocks.at_homes(partial(steps.start_alone, keepers=blocks.home_count), weights)
    )
    initial_modularity, move_fraction = None, 1.0
    for sweep in count():
        # A sweep measures the modularity of its input state, so that of its output is only known one sweep later.
        next_state = blocks.store(
            _run_move_sweep(
                blocks, state, total, move_fraction, f"{seed_sql}, {sweep}"
            ),
            quality=f"coalesce(sum(figures[0]), 0) / {total}D",
            potential=f"coalesce(sum(figures[1]), 0) * 2 / {total}D",
            moves="coalesce(sum(figures[2]), 0)",
        )
        modularity = next_state.metrics["quality"]
        if initial_modularity is None:
            initial_modularity = best_modularity = modularity
        has_changed = state is not best_state and state.metrics["moves"] > 0
        if has_changed and modularity < best_modularity + min_gain:
            move_fraction /= 2
        tables = best_state, state, next_state
        if has_changed and modularity < best_modularity:
            state = best_state
        else:
            best_state = state
            state = next_state
            best_modularity = modularity
            potential_gain = next_state.metrics["potential"]
        for table in tables:
            if table is not best_state and table is not state:
                table.release()
        if move_fraction * potential_gain < min_gain:
            break
    return best_state, best_modularity - initial_modularity


def _run_move_sweep(
    blocks: BlockStore, state: Stored, total: float, move_fraction: float, seed_sql: str
) -> DataFrame:
    """Apply each vertex's best allowed move and return the updated vertex state."""
    num_partitions = blocks.home_count
    seeds = tuple(
        state.df.sparkSession.sql(
            f"SELECT hash({seed_sql}), xxhash64({seed_sql}) FROM VALUES (0)"
        ).first()
    )
    volumes = blocks.at_recipients(steps.add_up_volumes, state.df)
    communities = blocks.at_homes(
        partial(steps.tell_communities, keepers=num_partitions), volumes, state
    )
    apply_moves = partial(
        steps.move,
        total=total,
        stride=round(1 / move_fraction),
        seeds=seeds,
        keepers=num_partitions,
    )
    return blocks.at_homes(
        apply_moves, blocks.at_blocks(steps.add_up_pulls, communities), state
    )


def _contract_communities(blocks: BlockStore, state: Stored) -> DataFrame:
    """Return the edges between communities, sorted by ``u``. Intra-community weight becomes a self-loop."""
    labels = blocks.at_homes(steps.tell_labels, None, state)
    partial_edges = blocks.at_blocks(
        steps.contract,
        labels,
        schema=f"u BIGINT, v BIGINT, weight {blocks.types['weight']}",
    )
    edges = (
        partial_edges.repartitionByRange("u", "v")
        .groupBy("u", "v")
        .agg(expr("sum(weight) AS weight"))
    )
    return edges.sortWithinPartitions("u")
