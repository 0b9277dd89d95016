"""DuckDB reference SQL for the queries in ``files``."""

from tricorne.queries.inputs_sql import (
    INTEGER,
    SPACE,
    parsed_lines_sql,
    triangle_join_sql,
)

PARSE_EDGES = f"WITH {parsed_lines_sql('edge_lines')} SELECT line_no, src, dst FROM parsed WHERE is_edge"

INGEST_EDGE_LIST = f"""
WITH {parsed_lines_sql("edge_lines")}
SELECT
    CASE
        WHEN len(tokens) = 0 THEN 'blank'
        WHEN starts_with(tokens[1], '#') THEN 'comment'
        WHEN len(tokens) = 1 THEN 'one_token'
        WHEN NOT regexp_full_match(tokens[1] || ' ' || tokens[2], '{INTEGER} {INTEGER}') THEN 'not_integer'
        WHEN NOT is_edge THEN 'out_of_range'
        ELSE 'edge'
    END AS status,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM parsed GROUP BY status
"""

VALIDATE_EDGE_FILES = f"""
WITH {parsed_lines_sql("stream_lines")},
checked AS (
    SELECT file_name, NOT is_edge OR regexp_matches(line_text, '^{SPACE}') AS is_bad,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
    FROM parsed
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
    min(place) FILTER (is_bad) AS first_bad_line, bad_lines = 0 AS passes
FROM checked GROUP BY file_name
"""

SPLIT_EDGE_FILE = """
SELECT 'file_' || piece AS file_name, count(*) AS line_count, min(line_no) AS first_line_no,
    max(line_no) AS last_line_no, sum(strlen(coalesce(line_text, '')) + 1)::BIGINT AS byte_count
FROM (SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // 40000 AS piece FROM edge_lines)
GROUP BY piece
"""

EDGE_LIST_ROUNDTRIP = """
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY src, dst) - 1 AS position, src, dst
FROM raw_edges WHERE src IS NOT NULL AND dst IS NOT NULL
"""

EDGE_FILE_TRIANGLE_COUNT = f"""
WITH {parsed_lines_sql("edge_lines")},
edges AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM parsed WHERE src <> dst),
triples AS ({triangle_join_sql("edges")}),
counts AS (SELECT count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS vertex FROM triples) GROUP BY vertex)
SELECT
    (SELECT count(*) FROM parsed WHERE is_edge) AS edge_rows,
    (SELECT count(DISTINCT vertex) FROM (SELECT unnest([src, dst]) AS vertex FROM parsed WHERE is_edge)) AS vertices,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT count(*) FROM triples) AS triangles,
    (SELECT coalesce(max(triangles), 0) FROM counts) AS max_vertex_triangles
"""
