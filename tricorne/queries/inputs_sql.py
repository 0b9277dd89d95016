"""DuckDB common table expressions shared by the reference queries. They favour readability over performance."""

SPACE = r"[ \t\n\x0B\f\r]"
TOKEN = r"[^ \t\n\x0B\f\r]+"
INTEGER = "[+-]?[0-9]+"

FEED_CAPACITY = "(SELECT greatest(3, least(400000, count(*) // 4)) FROM raw_edges)"
MD5_PRIORITY = "concat('0x', substr(md5(concat_ws(':', 42, u, v)), 1, 15))::BIGINT"


def scale_factor_sql(edges_seen: str, capacity: str) -> str:
    """Return SQL for the scale factor ``xi`` of a sample of ``capacity`` out of ``edges_seen`` edges."""
    t = f"({edges_seen})::DOUBLE"
    m = f"({capacity})::DOUBLE"
    return f"greatest(1, {t} * ({t} - 1) * ({t} - 2) / ({m} * ({m} - 1) * ({m} - 2)))"


def triangle_join_sql(
    edge_table: str, columns: str = "", key: str | None = None
) -> str:
    """Return a self-join listing triangles ``a < b < c``. ``columns`` may use the aliases ``ab``, ``ac`` and ``bc``."""
    key_condition = f"AND ab.{key} = bc.{key} AND ab.{key} = ac.{key}" if key else ""
    return f"""
    SELECT ab.u AS a, ab.v AS b, bc.v AS c, {f"ab.{key}," if key else ""} {columns}
    FROM {edge_table} ab, {edge_table} bc, {edge_table} ac
    WHERE ab.v = bc.u AND ac.u = ab.u AND ac.v = bc.v {key_condition}"""


def parsed_lines_sql(table: str) -> str:
    """Return CTEs defining ``parsed``, which adds ``tokens``, ``src``, ``dst`` and ``is_edge`` to the table's lines."""
    return f"""
tokenized AS (SELECT *, regexp_extract_all(coalesce(line_text, ''), '{TOKEN}') AS tokens FROM {table}),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(tokens[1], '{INTEGER}') THEN try_cast(tokens[1] AS BIGINT) END AS src,
        CASE WHEN regexp_full_match(tokens[2], '{INTEGER}') THEN try_cast(tokens[2] AS BIGINT) END AS dst,
        src IS NOT NULL AND dst IS NOT NULL AS is_edge
    FROM tokenized
)"""


EDGES_CTE = """
usable AS (SELECT * FROM raw_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
links AS (SELECT *, least(src, dst) AS u, greatest(src, dst) AS v FROM raw_edges WHERE src <> dst),
edges AS (SELECT u, v, count(*) AS copies, min(batch_id) AS batch_id FROM links GROUP BY u, v),
arcs AS (SELECT u AS vertex, v AS neighbor FROM edges UNION ALL SELECT v, u FROM edges),
vertices AS (SELECT src AS vertex FROM usable UNION SELECT dst FROM usable),
degrees AS (SELECT vertex, count(neighbor) AS degree FROM vertices LEFT JOIN arcs USING (vertex) GROUP BY vertex)"""

_TRIANGLE_EDGE_COLUMNS = """ab.copies AS ab_copies, ac.copies AS ac_copies, bc.copies AS bc_copies,
    greatest(ab.batch_id, ac.batch_id, bc.batch_id) AS batch_id"""

TRIANGLES_CTE = f"""{EDGES_CTE},
triples AS ({triangle_join_sql("edges", _TRIANGLE_EDGE_COLUMNS)}),
corners AS (SELECT unnest([a, b, c]) AS vertex, batch_id FROM triples),
counts AS (
    SELECT vertex, degree, count(batch_id) AS triangles,
        CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END AS clustering
    FROM degrees LEFT JOIN corners USING (vertex) GROUP BY vertex, degree
)"""

CHANGES_CTE = """
changes AS (
    SELECT *, least(src, dst) AS u, greatest(src, dst) AS v FROM edge_changes
    WHERE op IN ('add', 'remove') AND src <> dst
),
changed_edges AS (
    SELECT u, v, last_change_no
    FROM edges FULL JOIN (
        SELECT u, v, max(change_no) AS last_change_no, arg_max(op, change_no) AS op FROM changes GROUP BY u, v
    ) USING (u, v)
    WHERE op IS DISTINCT FROM 'remove'
)"""

COPURCHASES_CTE = """
copurchases AS (
    SELECT x.l_partkey AS u, y.l_partkey AS v, min((x.l_orderkey % 4 + 4) % 4) AS batch_id
    FROM lineitem x JOIN lineitem y ON x.l_orderkey = y.l_orderkey AND x.l_partkey < y.l_partkey GROUP BY u, v
)"""
