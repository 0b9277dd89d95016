"""Triangle analytics based on edge direction, multiplicity and time, plus four-clique counting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tricorne.functions.columns import aliased_exprs
from tricorne.functions.times import MICROS_PER_SECOND, epoch_micros
from tricorne.operators.graph import Graph
from tricorne.operators.triangles import find_triangles, list_triangles, sort_corners
from tricorne.plans.joins import lookup_join
from tricorne.plans.materialize import materialize
from tricorne.plans.ordering import top_n_with_rank, with_position

PATTERNS = (
    "cycle",
    "transitive",
    "third_sends",
    "third_receives",
    "third_relays",
    "two_mutual",
    "all_mutual",
)

_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# Log-scale bins: wait times in one bin differ by about 0.5% at most, and each day has fewer than 8,200 bins.
_WAIT_BIN_SQL = f"int(log2(wait * {MICROS_PER_SECOND} + 1) * 128)"


def closing_edge_counts(rows: DataFrame) -> DataFrame:
    """Count the raw rows, including duplicates, that connect two neighbours of each vertex.

    Returns ``vertex, closing_rows``. Vertices with a count of 0 are omitted.
    """
    return (
        find_triangles(Graph.view(rows, copies="count(*)"), "copies")
        .selectExpr(
            "stack(3, a, bc_copies, b, ac_copies, c, ab_copies) AS (vertex, copies)"
        )
        .groupBy("vertex")
        .agg(expr("sum(copies) AS closing_rows"))
    )


def strongest_triangles(rows: DataFrame, limit: int = 100) -> DataFrame:
    """Return ``place, a, b, c, weight`` for the top triangles, ranked by the product of their edge multiplicities."""
    triangles = find_triangles(Graph.view(rows, copies="count(*)"), "copies")
    weighted = sort_corners(triangles, "ab_copies * ac_copies * bc_copies AS weight")
    return top_n_with_rank(weighted, [desc("weight"), "a", "b", "c"], limit)


def directed_census(rows: DataFrame) -> DataFrame:
    """Return ``pattern, triangles``: the triangle count for each directed triad type in ``PATTERNS``.

    A one-way edge has a flow of 1 out of its source, and a mutual edge has a flow of 0. The number of one-way edges
    and the net flow at each vertex distinguish all seven patterns.
    """
    graph = Graph.view(rows, flow="int(bool_or(src < dst)) - int(bool_or(src > dst))")
    flows = find_triangles(graph, "flow").selectExpr(
        *(
            f"if({x} < {y}, {x}{y}_flow, -{x}{y}_flow) AS {x}{y}"
            for x, y in ("ab", "ac", "bc")
        )
    )
    net_flows = "ab + ac, bc - ab, -ac - bc"
    classified = flows.selectExpr(f"""CASE abs(ab) + abs(ac) + abs(bc)
            WHEN 0 THEN 'all_mutual'
            WHEN 1 THEN 'two_mutual'
            WHEN 3 THEN if(greatest({net_flows}) = 0, 'cycle', 'transitive')
            ELSE CASE
                WHEN greatest({net_flows}) = 2 THEN 'third_sends'
                WHEN least({net_flows}) = -2 THEN 'third_receives'
                ELSE 'third_relays'
            END
        END AS pattern""")
    totals = classified.selectExpr(
        *(f"count_if(pattern = '{name}') AS {name}" for name in PATTERNS)
    )
    return totals.unpivot([], list(PATTERNS), "pattern", "triangles")


def four_clique_counts(graph: Graph) -> DataFrame:
    """Return ``vertex, cliques`` for each vertex in at least one four-clique.

    The edges opposite a vertex in its triangles form its neighbourhood graph, whose triangles correspond to the
    four-cliques containing that vertex. Using only the smallest vertex of each triangle finds every clique once.
    """
    neighbourhoods = Graph.from_pairs(
        list_triangles(graph).toDF("smallest", "u", "v"), by=["smallest"]
    )
    members = find_triangles(neighbourhoods).selectExpr(
        "explode(array(smallest, a, b, c)) AS vertex"
    )
    return members.groupBy("vertex").agg(expr("count(*) AS cliques"))


def closure_times(rows: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Return the ``triangles`` closed per UTC day ``closed_on``, with the mean, median and max wait time in seconds.

    An edge's timestamp is that of its earliest row. A triangle's wait time runs from its second edge to its third. The
    median is exact: a histogram locates each day's median bins, and only their rows are ranked, in a distributed sort.
    """
    timestamped = rows.filter(col(time_col).isNotNull()).withColumn(
        "micros", epoch_micros(col(time_col))
    )
    third_edge_time = "greatest(ab_time, ac_time, bc_time)"
    second_edge_time = (
        "greatest(least(ab_time, ac_time), least(greatest(ab_time, ac_time), bc_time))"
    )
    wait_times = materialize(
        find_triangles(Graph.view(timestamped, time="min(micros)"), "time").selectExpr(
            f"date_from_unix_date(int(({third_edge_time} - pmod({third_edge_time}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})) AS closed_on",
            f"({third_edge_time} - {second_edge_time}) / {MICROS_PER_SECOND} AS wait",
            "hash(a, b, c) AS tie_breaker",
        )
    ).df.withColumn("bin", expr(_WAIT_BIN_SQL))
    median_positions = materialize(_median_positions(wait_times))
    bin_key = ["closed_on", "bin"]
    bin_counts = median_positions.df.select(*bin_key, "count").distinct()
    candidates = lookup_join(
        wait_times,
        bin_counts.select(*bin_key),
        bin_key,
        "left_semi",
        table_size=median_positions.rows,
        key_counts=bin_counts,
    )
    ranked = with_position(candidates, ["wait", "tie_breaker"], within=bin_key)
    return (
        lookup_join(
            ranked,
            median_positions.df,
            [*bin_key, "position"],
            table_size=median_positions.rows,
        )
        .groupBy("closed_on", "triangles", "mean_wait")
        .agg(*aliased_exprs(median_wait="avg(wait)", max_wait="max(max_wait)"))
    )


def _median_positions(wait_times: DataFrame) -> DataFrame:
    """Locate each day's one or two median rows as a ``position`` in a ``bin`` of ``count`` rows, with daily totals."""
    day_window = "PARTITION BY closed_on"
    return (
        wait_times.groupBy("closed_on", "bin")
        .agg(*aliased_exprs(count="count(*)", total="sum(wait)", longest="max(wait)"))
        .selectExpr(
            "* EXCEPT (total, longest)",
            f"sum(count) OVER ({day_window}) AS triangles",
            f"sum(total) OVER ({day_window}) / sum(count) OVER ({day_window}) AS mean_wait",
            f"max(longest) OVER ({day_window}) AS max_wait",
            f"sum(count) OVER ({day_window} ORDER BY bin) - count AS earlier",
        )
        .selectExpr(
            "*",
            "explode(sequence((triangles - 1) div 2 - earlier, triangles div 2 - earlier)) AS position",
        )
        .filter("position BETWEEN 0 AND count - 1")
    )
