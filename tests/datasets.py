"""Small synthetic test tables and helpers for converting between Python rows and Spark DataFrames."""

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tricorne import Graph
from tricorne.sources.tables import SCHEMAS

MIN_ID, MAX_ID = -(2**63), 2**63 - 1
HUB_VERTEX = 7

# Synthetic, deliberately malformed input lines, each paired with its expected parse status.
DIRTY_LINES = [
    ("\ufeff1 2", "not_integer"),
    ("# header", "comment"),
    ("  #1 2", "comment"),
    ("", "blank"),
    (" \t", "blank"),
    (None, "blank"),
    ("1 2", "edge"),
    ("1 2", "edge"),
    ("2 1\r", "edge"),
    ("2\t3", "edge"),
    ("  3 1", "edge"),
    ("4 4", "edge"),
    ("3 5 0.5 zöl 🔺", "edge"),
    ("+5\x0b0000000000000000000000001", "edge"),
    ("5\n2\n8 9", "edge"),
    (f"{MIN_ID}\x0c{MAX_ID}", "edge"),
    ("-1 4294967296 " + "9 " * 30_000, "edge"),
    ("7", "one_token"),
    ("1,2", "one_token"),
    ("1\xa02", "one_token"),
    ("% note", "not_integer"),
    ("1.5 2", "not_integer"),
    ("1 2L", "not_integer"),
    ("0x1 1e3", "not_integer"),
    ("1 2\u2028", "not_integer"),
    ("١ ٢", "not_integer"),
    ("99999999999999999999 x", "not_integer"),
    (f"{MAX_ID + 1} 1", "out_of_range"),
    (f"1 {MIN_ID - 1}", "out_of_range"),
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def clique_edges(ids):
    return list(combinations(ids, 2))


def wheel_edges(hub, rim):
    rim = list(rim)
    return [(hub, vertex) for vertex in rim] + list(pairwise([*rim, rim[0]]))


def make_edge_case_links(seed=1):
    """Build raw edges with two hubs, cliques, a path, extreme IDs, a heavily duplicated edge, self-loops and nulls."""
    rng = random.Random(seed)
    hub_neighbors = range(10, 70)
    links = [(HUB_VERTEX, vertex) for vertex in hub_neighbors] + [
        (vertex, 40) for vertex in hub_neighbors if vertex % 5
    ]
    links += [tuple(rng.sample(hub_neighbors, 2)) for _ in range(110)]
    links += (
        clique_edges([MIN_ID, MAX_ID, -3, 0, 2**40, HUB_VERTEX])
        + clique_edges(range(100, 105))
        + clique_edges(range(110, 115))
    )
    links += [
        (104, 120),
        (120, 110),
        *((120, leaf) for leaf in range(121, 126)),
        *pairwise(range(200, 212)),
    ]
    links += (
        [(dst, src) for src, dst in rng.sample(links, 120)]
        + rng.sample(links, 40)
        + [(HUB_VERTEX, 40)] * 150
    )
    links += [
        (HUB_VERTEX, HUB_VERTEX),
        (300, 300),
        (300, 300),
        (None, 301),
        (10, None),
        (None, None),
    ]
    rng.shuffle(links)
    return links


def make_edge_case_tables():
    """Build all tables with conflicting sort orders, negative keys, pre-1970 timestamps and batches with no valid rows."""
    rng = random.Random(2)
    links = make_edge_case_links()
    endpoints = [endpoint for link in links for endpoint in link]

    def random_timestamp():
        start = rng.choice(
            [datetime(1969, 12, 31), datetime(2025, 3, 8), datetime(2025, 3, 8), None]
        )
        return start and start + timedelta(
            hours=rng.randrange(48), microseconds=rng.choice([0, 0, 1])
        )

    seq_nums = rng.sample(range(-1000, 5000), len(links))
    raw_edges = [
        (seq, rng.choice([-2, 0, 2**33]), *link, random_timestamp())
        for seq, link in zip(seq_nums, links, strict=True)
    ]
    raw_edges += [(MIN_ID, 5, None, 1, None), (MAX_ID, 5, 302, 302, None)]

    texts = [text for text, _ in DIRTY_LINES] + [f"{src} {dst}" for src, dst in links]
    file_arrivals = [
        (-0.000001, "b"),
        (-0.000001, "B"),
        (0, "a"),
        (17, "a"),
        (17.5, "c "),
    ]
    stream_lines = []
    for i, text in enumerate(texts):
        seconds, file_name = (
            file_arrivals[0] if i < len(DIRTY_LINES) else rng.choice(file_arrivals)
        )
        stream_lines.append(
            (
                3 * i - 50,
                file_name,
                datetime(1970, 1, 1) + timedelta(seconds=seconds),
                text,
            )
        )
    stream_lines.append((9000, "idle", datetime(1970, 1, 1, 0, 0, 9), "# nothing"))
    stream_lines.append((9001, "ok", datetime(1970, 1, 1), "1 2"))

    target_edges = rng.sample(links, 120) + [
        (rng.choice(endpoints), rng.choice(endpoints)) for _ in range(80)
    ]
    operations = ["add"] * 8 + ["remove"] * 5 + ["ADD", "remove ", "", None]
    changes = [
        (seq, rng.choice([1, 4]), rng.choice(operations), *rng.choice(target_edges))
        for seq in range(-20, 300)
    ]
    changes += [*rng.sample(changes, 20), (999, 2, None, 1, 2)]

    tables = {
        "raw_edges": raw_edges,
        "stream_lines": stream_lines,
        "edge_lines": [(2 * i - 9, text) for i, text in enumerate(texts)],
        "edge_changes": changes,
        "ego_edges": [(rng.choice([-1, 1, 1, 1, 2]), *link) for link in links]
        + [(3, None, 1), (4, 5, 5)],
        "group_members": [
            (rng.choice([1, 1, 1, 2, 3]), rng.choice(endpoints)) for _ in range(500)
        ]
        + [(group, HUB_VERTEX) for group in range(10, 40)]
        + [(4, None), (5, 999)],
        "candidate_pairs": [
            (
                pair_id,
                rng.choice([*endpoints, 999]),
                rng.choice(endpoints),
                rng.choice([True, False, False, None]),
            )
            for pair_id in range(-10, 200)
        ]
        + [
            (200, None, HUB_VERTEX, True),
            (201, 998, 999, None),
            (202, None, None, False),
        ],
        "vertex_labels": [
            (vertex, rng.choice([True, False, False, None]))
            for vertex in [MIN_ID, *range(-5, 130)]
        ],
        "lineitem": [
            (
                rng.choice([-5, -5, rng.randrange(-9, 30)]),
                rng.choice([*range(25), None]),
            )
            for _ in range(120)
        ]
        + [(50, 99)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def parametrize_query(query, *dataset_names):
    """Parametrize a test so that ``result`` holds the output of a predefined query on each named dataset."""
    return pytest.mark.parametrize(
        ("query", "data"), [(query, name) for name in dataset_names]
    )


def write_tables(folder, tables):
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_parquet(path, rows, schema):
    pq.write_table(_to_arrow(rows, schema), path)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def create_df(spark, rows, schema="src BIGINT, dst BIGINT"):
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def create_graph(spark, links):
    return Graph.from_rows(create_df(spark, links))


def rows_of(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow(rows, schema):
    fields = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in (field.split() for field in schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )
