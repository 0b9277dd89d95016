"""DuckDB reference SQL for the exact queries in ``streams``, giving their results after the final batch."""

from tricorne.queries.inputs_sql import (
    CHANGES_CTE,
    EDGES_CTE,
    TRIANGLES_CTE,
    parsed_lines_sql,
    triangle_join_sql,
)

_FIRST_ROWS = """
first_rows AS (
    SELECT u, v, batch_id, arrival_no FROM links
    QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY batch_id, arrival_no) = 1
)"""

STREAM_DISTINCT_EDGES = f"WITH {EDGES_CTE}, {_FIRST_ROWS} SELECT * FROM first_rows"

STREAM_EXACT_TRIANGLES = f"""
WITH {TRIANGLES_CTE}
SELECT id AS batch_id,
    (SELECT count(*) FROM edges e WHERE e.batch_id = id) AS new_edges,
    (SELECT count(*) FROM edges e WHERE e.batch_id <= id) AS edges_seen,
    (SELECT count(*) FROM triples t WHERE t.batch_id = id) AS new_triangles,
    (SELECT count(*) FROM triples t WHERE t.batch_id <= id) AS triangles
FROM (SELECT DISTINCT batch_id AS id FROM raw_edges)
"""

STREAM_LOCAL_TRIANGLES = f"""
WITH {TRIANGLES_CTE}
SELECT vertex, sum(gain)::BIGINT AS triangles, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    arg_max(gain, batch_id) AS last_gain
FROM (SELECT vertex, batch_id, count(*) AS gain FROM corners GROUP BY ALL) GROUP BY vertex
"""

STREAM_CLOSED_TRIANGLES = f"""
WITH {TRIANGLES_CTE}, {_FIRST_ROWS},
sides AS (SELECT a, b, c, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v, unnest([c, b, a]) AS apex FROM triples)
SELECT a, b, c, batch_id, arrival_no, apex FROM sides JOIN first_rows USING (u, v)
QUALIFY row_number() OVER (PARTITION BY a, b, c ORDER BY batch_id DESC, arrival_no DESC) = 1
"""

STREAM_SLIDING_TRIANGLES = f"""
WITH {EDGES_CTE},
windowed AS (
    SELECT DISTINCT created_at::DATE - unnest([0, 1, 2, 3]) AS window_start, u, v
    FROM links WHERE created_at IS NOT NULL
),
triples AS ({triangle_join_sql("windowed", key="window_start")})
SELECT window_start, count(*) AS edges,
    (SELECT count(*) FROM triples t WHERE t.window_start = w.window_start) AS triangles
FROM windowed w GROUP BY window_start
"""

STREAM_WINDOW_TRIANGLES = f"""
WITH {parsed_lines_sql("stream_lines")},
usable AS (
    SELECT time_bucket(INTERVAL 16 SECOND, landed_at, TIMESTAMP 'epoch') AS w, src, dst FROM parsed WHERE is_edge
),
ends AS (SELECT DISTINCT w, unnest([src, dst]) FROM usable),
edges AS (SELECT DISTINCT w, least(src, dst) AS u, greatest(src, dst) AS v FROM usable WHERE src <> dst),
triples AS ({triangle_join_sql("edges", key="w")})
SELECT *,
    (SELECT count(*) FROM ends WHERE w = window_start) AS vertices,
    (SELECT count(*) FROM edges WHERE w = window_start) AS edges,
    (SELECT count(*) FROM triples WHERE w = window_start) AS triangles
FROM (SELECT w AS window_start, count(*) AS edge_rows FROM usable GROUP BY w)
"""

UPSERT_EDGE_STORE = f"""
WITH {EDGES_CTE}
SELECT u, v, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS copies,
    min(created_at) AS first_created_at
FROM links GROUP BY u, v
"""

APPLY_EDGE_CHANGES = f"WITH {EDGES_CTE}, {CHANGES_CTE} SELECT * FROM changed_edges"

STREAM_DYNAMIC_TRIANGLES = f"""
WITH {EDGES_CTE}, {CHANGES_CTE},
batches AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n FROM edge_changes GROUP BY batch_id),
history AS (
    SELECT u, v, 0 AS n, NULL AS change_no, 'add' AS op FROM edges
    UNION ALL SELECT u, v, n, change_no, op FROM changes JOIN batches USING (batch_id)
),
graphs AS (
    SELECT step, u, v FROM (SELECT 0 AS step UNION ALL SELECT n FROM batches) JOIN history ON n <= step
    GROUP BY step, u, v HAVING first(op ORDER BY change_no DESC NULLS LAST) = 'add'
),
triples AS ({triangle_join_sql("graphs", key="step")}),
marked AS (
    SELECT step, lag(step) OVER life IS DISTINCT FROM step - 1 AS came,
        lead(step) OVER life IS DISTINCT FROM step + 1 AS goes
    FROM triples WINDOW life AS (PARTITION BY a, b, c ORDER BY step)
)
SELECT batch_id,
    (SELECT count(*) FROM graphs WHERE step = n) AS edges,
    (SELECT count(*) FROM triples WHERE step = n) AS triangles,
    (SELECT count(*) FROM marked WHERE step = n AND came) AS gained,
    (SELECT count(*) FROM marked WHERE step = n - 1 AND goes) AS lost
FROM batches
"""
