"""DuckDB reference SQL for the queries in ``feeds``."""

from tricorne.queries.inputs_sql import EDGES_CTE, FEED_CAPACITY, scale_factor_sql

ASSIGN_BATCHES = """
SELECT arrival_no, src, dst, row_number() OVER (ORDER BY arrival_no) - 1 AS position, position // 40000 AS new_batch_id
FROM raw_edges
"""

BATCH_PROGRESS = f"""
WITH {EDGES_CTE},
totals AS (
    SELECT batch_id, count(*) AS b, (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS t, {FEED_CAPACITY} AS m
    FROM usable GROUP BY batch_id
)
SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS batch_no, b AS batch_edges, t AS edges_seen,
    least(t, m) AS sample_size, CASE WHEN t <= m THEN 'fill' WHEN t - b >= m THEN 'replace' ELSE 'top_up' END AS phase,
    {scale_factor_sql("t", "m")} AS xi
FROM totals
"""

EDGE_FEED_PROFILE = """
WITH classified AS (
    SELECT batch_id,
        CASE
            WHEN src IS NULL OR dst IS NULL THEN 'null_end'
            WHEN src = dst THEN 'loop'
            WHEN row_number() OVER as_written > 1 THEN 'repeat'
            WHEN row_number() OVER either_way > 1 THEN 'reversal'
            ELSE 'new'
        END AS kind
    FROM raw_edges
    WINDOW as_written AS (PARTITION BY src, dst ORDER BY batch_id, arrival_no),
        either_way AS (PARTITION BY least(src, dst), greatest(src, dst) ORDER BY batch_id, arrival_no)
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (kind = 'null_end') AS null_ends,
    count(*) FILTER (kind = 'loop') AS loops, count(*) FILTER (kind = 'repeat') AS repeats,
    count(*) FILTER (kind = 'reversal') AS reversals, count(*) FILTER (kind = 'new') AS new_edges
FROM classified GROUP BY batch_id
"""

CANONICAL_EDGES = f"WITH {EDGES_CTE} SELECT u, v FROM edges"

VERTICES = f"WITH {EDGES_CTE} SELECT vertex FROM vertices"

VERTEX_DEGREES = f"""
WITH {EDGES_CTE}
SELECT vertex, degree,
    (SELECT count(DISTINCT dst) FROM links WHERE src = vertex) AS out_degree,
    (SELECT count(DISTINCT src) FROM links WHERE dst = vertex) AS in_degree
FROM degrees
"""

ADJACENCY_LISTS = f"""
WITH {EDGES_CTE},
entries AS (
    SELECT *, (row_number() OVER (PARTITION BY vertex ORDER BY neighbor) - 1) // 40000 AS piece_no,
        count(*) OVER (PARTITION BY vertex) AS list_size
    FROM (SELECT src AS vertex, dst AS neighbor FROM usable UNION ALL SELECT dst, src FROM usable)
)
SELECT vertex, piece_no, list(neighbor ORDER BY neighbor) AS neighbors, list_size
FROM entries GROUP BY vertex, piece_no, list_size
"""
