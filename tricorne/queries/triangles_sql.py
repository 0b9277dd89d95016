"""DuckDB reference SQL for the queries in ``triangles``."""

from tricorne.queries.inputs_sql import (
    CHANGES_CTE,
    COPURCHASES_CTE,
    EDGES_CTE,
    TRIANGLES_CTE,
    triangle_join_sql,
)

TRIANGLE_COUNT = f"WITH {TRIANGLES_CTE} SELECT count(*) AS triangles FROM triples"

LIST_TRIANGLES = f"WITH {TRIANGLES_CTE} SELECT a, b, c FROM triples"

LOCAL_TRIANGLE_COUNTS = f"WITH {TRIANGLES_CTE} SELECT vertex, triangles FROM counts"

CLOSING_EDGE_COUNTS = f"""
WITH {TRIANGLES_CTE}
SELECT vertex, sum(copies)::BIGINT AS closing_rows
FROM (SELECT unnest([a, b, c]) AS vertex, unnest([bc_copies, ac_copies, ab_copies]) AS copies FROM triples)
GROUP BY vertex
"""

EDGE_SUPPORT = f"""
WITH {TRIANGLES_CTE},
sides AS (SELECT unnest([a, a, b]) AS u, unnest([b, c, c]) AS v, 1 AS one FROM triples),
support AS (SELECT u, v, count(one) AS triangles FROM edges LEFT JOIN sides USING (u, v) GROUP BY u, v)
SELECT u, v, triangles, triangles / nullif(x.degree + y.degree - 2 - triangles, 0) AS overlap
FROM support JOIN degrees x ON x.vertex = u JOIN degrees y ON y.vertex = v
"""

LOCAL_CLUSTERING = f"WITH {TRIANGLES_CTE} SELECT * FROM counts"

GLOBAL_CLUSTERING = f"""
WITH {TRIANGLES_CTE}
SELECT count(*) AS vertices, (SELECT count(*) FROM edges) AS edges, coalesce(max(degree), 0) AS max_degree,
    coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges, (SELECT count(*) FROM triples) AS triangles,
    sum(counts.triangles) / nullif(wedges, 0) AS transitivity, avg(clustering) AS mean_clustering
FROM counts
"""

CLUSTERING_BY_DEGREE = f"""
WITH {TRIANGLES_CTE}
SELECT degree, count(*) AS vertices, count(*) FILTER (triangles > 0) AS vertices_in_triangles,
    sum(triangles)::BIGINT AS triangle_corners, avg(clustering) AS mean_clustering
FROM counts GROUP BY degree
"""

TOP_TRIANGLE_VERTICES = f"""
WITH {TRIANGLES_CTE}
SELECT row_number() OVER (ORDER BY triangles DESC, vertex) AS place, vertex, degree, triangles,
    triangles / (SELECT count(*) FROM triples) AS triangle_share
FROM counts WHERE triangles > 0 QUALIFY place <= 100
"""

TRIANGLE_OUTLIERS = f"""
WITH {TRIANGLES_CTE},
points AS (SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM counts WHERE degree >= 2),
fit AS (SELECT if(min(degree) = max(degree), 0, regr_slope(y, x)) AS b, avg(y) - b * avg(x) AS a FROM points)
SELECT vertex, degree, triangles, exp(a + b * x) AS fitted, (1 + triangles) / fitted AS outlier_ratio FROM points, fit
"""

_ARCS = (
    "ab.up AS xy, ab.down AS yx, ac.up AS xz, ac.down AS zx, bc.up AS yz, bc.down AS zy"
)

DIRECTED_TRIANGLE_CENSUS = f"""
WITH {EDGES_CTE},
pairs AS (SELECT u, v, bool_or(src = u) AS up, bool_or(src = v) AS down FROM links GROUP BY u, v),
triples AS ({triangle_join_sql("pairs", _ARCS)}),
classified AS (
    SELECT a,
        CASE (xy AND yx)::INT + (xz AND zx)::INT + (yz AND zy)::INT
            WHEN 3 THEN 'all_mutual'
            WHEN 2 THEN 'two_mutual'
            WHEN 0 THEN if((xy AND yz AND zx) OR (yx AND zy AND xz), 'cycle', 'transitive')
            ELSE ['third_receives', 'third_relays', 'third_sends'][1 + CASE
                WHEN xy AND yx THEN zx::INT + zy::INT WHEN xz AND zx THEN yx::INT + yz::INT ELSE xy::INT + xz::INT
            END]
        END AS pattern
    FROM triples
),
patterns AS (
    SELECT unnest(
        ['cycle', 'transitive', 'third_sends', 'third_receives', 'third_relays', 'two_mutual', 'all_mutual']
    ) AS pattern
)
SELECT pattern, count(a) AS triangles FROM patterns LEFT JOIN classified USING (pattern) GROUP BY pattern
"""

STRONGEST_TRIANGLES = f"""
WITH {TRIANGLES_CTE}
SELECT row_number() OVER (ORDER BY weight DESC, a, b, c) AS place, *
FROM (SELECT a, b, c, ab_copies * ac_copies * bc_copies AS weight FROM triples) QUALIFY place <= 100
"""

FOUR_CLIQUE_COUNTS = f"""
WITH {TRIANGLES_CTE},
members AS (
    SELECT unnest([x.a, x.b, x.c, y.c]) AS vertex
    FROM triples x JOIN triples y USING (a, b) JOIN edges ON u = x.c AND v = y.c
)
SELECT vertex, count(*) AS cliques FROM members GROUP BY vertex
"""

TRIANGLE_CLOSURE_TIMES = f"""
WITH {EDGES_CTE},
timed AS (SELECT u, v, min(created_at) AS made FROM links WHERE created_at IS NOT NULL GROUP BY u, v),
triples AS ({triangle_join_sql("timed", "list_sort([ab.made, ac.made, bc.made]) AS times")}),
waits AS (SELECT times[3]::DATE AS closed_on, (epoch_us(times[3]) - epoch_us(times[2])) / 1e6 AS wait FROM triples)
SELECT closed_on, count(*) AS triangles, avg(wait) AS mean_wait, median(wait) AS median_wait, max(wait) AS max_wait
FROM waits GROUP BY closed_on
"""

TRIANGLE_SNAPSHOT_DIFF = f"""
WITH {EDGES_CTE}, {CHANGES_CTE},
earlier AS ({triangle_join_sql("edges", "1 AS was")}),
later AS ({triangle_join_sql("changed_edges", "1 AS now")}),
corners AS (SELECT unnest([a, b, c]) AS vertex, was, now FROM earlier FULL JOIN later USING (a, b, c))
SELECT vertex, count(was) AS triangles_before, count(now) AS triangles_after,
    count(*) - count(was) AS gained, count(*) - count(now) AS lost
FROM corners GROUP BY vertex HAVING gained + lost > 0
"""

EGO_NETWORK_TRIANGLES = f"""
WITH edges AS (
    SELECT ego_id, least(src, dst) AS u, greatest(src, dst) AS v, count(DISTINCT src) AS directions
    FROM ego_edges WHERE src <> dst GROUP BY ALL
),
ends AS (SELECT DISTINCT ego_id, unnest([src, dst]) FROM ego_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
triples AS ({triangle_join_sql("edges", key="ego_id")}),
counts AS (SELECT *, count(*) AS n FROM (SELECT ego_id, unnest([a, b, c]) AS vertex FROM triples) GROUP BY ALL)
SELECT ego AS ego_id,
    (SELECT count(*) FROM ends WHERE ego_id = ego) AS vertices,
    (SELECT count(*) FROM edges WHERE ego_id = ego) AS edges,
    (SELECT count(*) FROM edges WHERE ego_id = ego AND directions = 1) AS one_way_edges,
    (SELECT count(*) FROM triples WHERE ego_id = ego) AS triangles,
    (SELECT vertex FROM counts WHERE ego_id = ego ORDER BY n DESC, vertex LIMIT 1) AS top_vertex
FROM (SELECT DISTINCT ego_id AS ego FROM ego_edges)
"""

GROUP_COHESION = f"""
WITH {EDGES_CTE},
joined AS (SELECT DISTINCT * FROM group_members),
inside AS (
    SELECT x.group_id, u, v
    FROM edges JOIN joined x ON x.vertex_id = u JOIN joined y ON y.vertex_id = v AND y.group_id = x.group_id
),
triples AS ({triangle_join_sql("inside", key="group_id")}),
corners AS (SELECT DISTINCT group_id, unnest([a, b, c]) FROM triples),
totals AS (
    SELECT id AS group_id, members,
        (SELECT count(*) FROM inside WHERE inside.group_id = id) AS inner_edges,
        (SELECT count(*) FROM triples WHERE triples.group_id = id) AS inner_triangles,
        (SELECT count(*) FROM corners WHERE corners.group_id = id) AS members_in_triangles
    FROM (SELECT group_id AS id, count(vertex_id) AS members FROM joined GROUP BY id)
)
SELECT *, members_in_triangles / nullif(members, 0) AS participation FROM totals
"""

SCORE_CANDIDATE_PAIRS = f"""
WITH {EDGES_CTE},
pairs AS (SELECT pair_id, src, dst FROM candidate_pairs WHERE src <> dst),
around AS (
    SELECT pair_id, neighbor, count(*) AS ends, bool_or(vertex = src AND neighbor = dst) AS is_link
    FROM (SELECT *, unnest([src, dst]) AS vertex FROM pairs) JOIN arcs USING (vertex) GROUP BY ALL
),
scores AS (
    SELECT pair_id, coalesce(bool_or(is_link), false) AS linked, count(*) FILTER (ends = 2) AS common_neighbors,
        common_neighbors / greatest(count(neighbor), 1) AS jaccard,
        coalesce(sum(1 / ln(degree)) FILTER (ends = 2), 0) AS adamic_adar
    FROM pairs LEFT JOIN around USING (pair_id) LEFT JOIN degrees ON vertex = neighbor GROUP BY pair_id
)
SELECT pair_id, linked, common_neighbors, jaccard, adamic_adar FROM candidate_pairs LEFT JOIN scores USING (pair_id)
"""

SUGGEST_CLOSING_LINKS = f"""
WITH {EDGES_CTE},
scores AS (
    SELECT x.neighbor AS u, y.neighbor AS v, count(*) AS common_neighbors, sum(1 / degree) AS score
    FROM arcs x JOIN arcs y USING (vertex) JOIN degrees USING (vertex)
    WHERE x.neighbor < y.neighbor GROUP BY ALL HAVING score >= 0.5 - 1e-9
)
SELECT * FROM scores ANTI JOIN edges USING (u, v)
"""

COPURCHASE_TRIANGLE_COUNT = f"""
WITH {COPURCHASES_CTE}
SELECT (SELECT count(DISTINCT l_partkey) FROM lineitem) AS vertices, (SELECT count(*) FROM copurchases) AS edges,
    count(*) AS triangles
FROM ({triangle_join_sql("copurchases")})
"""
