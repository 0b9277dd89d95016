"""DuckDB reference SQL for the queries in ``sampling`` whose results do not depend on Spark's hash function."""

from tricorne.queries.inputs_sql import (
    COPURCHASES_CTE,
    EDGES_CTE,
    FEED_CAPACITY,
    MD5_PRIORITY,
    TRIANGLES_CTE,
    scale_factor_sql,
    triangle_join_sql,
)

COORDINATED_EDGE_SAMPLE = f"""
WITH {EDGES_CTE}
SELECT u, v, {MD5_PRIORITY} AS priority FROM edges
QUALIFY row_number() OVER (ORDER BY priority, u, v) <= {FEED_CAPACITY}
"""

COPURCHASE_ESTIMATE_BY_BATCH = f"""
WITH {COPURCHASES_CTE},
batches AS (
    SELECT DISTINCT batch_id AS upto, (SELECT greatest(3, 2 * count(*) // 3) FROM lineitem) AS m FROM copurchases
),
so_far AS (
    SELECT *, row_number() OVER (PARTITION BY upto ORDER BY {MD5_PRIORITY}, u, v) <= m AS sampled
    FROM batches JOIN copurchases ON batch_id <= upto
),
triples AS ({triangle_join_sql("so_far", "ab.sampled AND ac.sampled AND bc.sampled AS sampled", key="upto")}),
found AS (SELECT upto, count(*) FILTER (sampled) AS in_sample, count(*) AS in_all FROM triples GROUP BY upto),
totals AS (
    SELECT upto, m, count(*) AS edges_seen, count(*) FILTER (sampled AND batch_id = upto) AS admitted
    FROM so_far GROUP BY upto, m
)
SELECT row_number() OVER (ORDER BY upto) - 1 AS batch_no, edges_seen, admitted,
    coalesce(in_sample, 0) AS sample_triangles,
    {scale_factor_sql("edges_seen", "m")} AS xi, round(xi * sample_triangles)::BIGINT AS estimate,
    round(xi)::BIGINT * sample_triangles AS estimate_rounded_xi, coalesce(in_all, 0) AS exact_triangles
FROM totals LEFT JOIN found USING (upto)
"""

CAPACITY_ADVICE = f"""
WITH {TRIANGLES_CTE},
support AS (
    SELECT count(*) AS n FROM (SELECT unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triples) GROUP BY u, v
),
totals AS (
    SELECT (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM triples) AS triangles,
        coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS sharing_pairs
    FROM support
),
options AS (
    SELECT m, triangles * (pow(edges / m, 3) - 1) + 2 * sharing_pairs * (edges / m - 1) AS predicted
    FROM (SELECT *, unnest(range(3, edges + 1)) AS m FROM totals WHERE triangles > 0)
)
SELECT error_percent, totals.*,
    (SELECT min(m) FROM options WHERE predicted <= pow(triangles * error_percent / 100, 2)) AS capacity
FROM (SELECT unnest([1, 2, 5, 10])::BIGINT AS error_percent), totals
"""

DUPLICATE_BIAS = f"""
WITH {TRIANGLES_CTE},
feed AS (SELECT count(*) AS edge_rows, least(1, {FEED_CAPACITY} / greatest(count(*), 1)) AS p FROM usable)
SELECT edge_rows, p AS chance, count(a) AS triangles,
    coalesce(sum(ab_copies * ac_copies * bc_copies), 0)::BIGINT AS multigraph_triangles,
    coalesce(
        sum((1 - pow(1 - p, ab_copies)) * (1 - pow(1 - p, ac_copies)) * (1 - pow(1 - p, bc_copies)) / pow(p, 3)), 0
    ) AS expected_estimate,
    expected_estimate / nullif(triangles, 0) AS bias_factor
FROM feed LEFT JOIN triples ON true GROUP BY edge_rows, p
"""
