"""Single-shuffle triangle counting for fixed-size samples, used by streams that recount after every batch.

Each vertex is hashed to one of a few colours. Each set of two or three colours is a cell, processed by one task, and an
edge is replicated to every cell in which it can be part of a triangle (Park and Chung, CIKM 2013). No precomputed
degrees are needed, and a hub's edges are partitioned by the colour of their other endpoint.

The replication factor is the number of colours minus one, and that number grows with the square root of the edge count
to keep cell size constant. This suits samples, whose size is independent of the input. Full graphs use ``out_lists``.
"""

import math
from collections.abc import Sequence
from itertools import combinations, product

from tricorne.functions import edge_arrays
from tricorne.operators.graph import Graph

CELL_EDGES_SETTING = "spark.tricorne.cellEdges"
DEFAULT_CELL_EDGES = 1_000_000

_MIN_COLORS = 4


def count_sample_triangles(sample: Graph) -> int:
    """Count the triangles in a single graph with integer ids and a bounded number of edges."""
    num_colors = _color_count(sample)
    cells = [*combinations(range(num_colors), 3), *combinations(range(num_colors), 2)]
    colors_sql = ", ".join(f"pmod(hash({endpoint}), {num_colors})" for endpoint in "uv")
    cell_counts = (
        sample.edge_rows.selectExpr("bigint(u) AS u", "bigint(v) AS v")
        .selectExpr(
            f"least({colors_sql}) * {num_colors} + greatest({colors_sql}) AS color_pair",
            "u",
            "v",
        )
        .mapInArrow(edge_arrays.pack_blocks, edge_arrays.BLOCK_SCHEMA)
        .selectExpr(
            "*",
            f"posexplode({_target_cells_sql(num_colors, cells)}[color_pair]) AS (copy_no, cell)",
        )
        .repartitionById(len(cells), "cell")
        .mapInArrow(edge_arrays.count_cell, "triangles BIGINT")
    )
    return sum(row.triangles for row in cell_counts.collect())


def _color_count(graph: Graph) -> int:
    """Choose the number of colours c, given that the largest cells hold ``6 / c^2`` of the edges."""
    edges_per_cell = int(
        graph.spark.conf.get(CELL_EDGES_SETTING, str(DEFAULT_CELL_EDGES))
    )
    return max(_MIN_COLORS, math.ceil(math.sqrt(6 * graph.size / edges_per_cell)))


def _target_cells_sql(num_colors: int, cells: Sequence[tuple[int, ...]]) -> str:
    """Build a SQL array that maps each pair of endpoint colours to the cells that need such an edge."""

    def cell_ids_sql(u_color: int, v_color: int) -> str:
        # A three-colour cell only counts triangles with all three colours, so it needs no monochromatic edges.
        cell_ids = (
            i
            for i, cell in enumerate(cells)
            if {u_color, v_color} <= {*cell} and (u_color != v_color or len(cell) == 2)
        )
        return f"array({', '.join(map(str, cell_ids))})"

    return f"array({', '.join(cell_ids_sql(*pair) for pair in product(range(num_colors), repeat=2))})"
