"""Integration tests for the interval log, tumbling windows and timeline on directories of text files."""

import json
import os
import time
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests import brute_force
from tests.datasets import clique_edges, read_rows, rows_of, parametrize_query
from tricorne import jobs
from tricorne.queries import streams

START_EPOCH_SECONDS = 1_600_000_000
INPUT_FILES = [
    (1, "1 2\n2 3\n"),
    (3.5, "3 1\n1 1\nx\n"),
    (5, "# note\n"),
    (14, "2 1\n1 4\n4 2\n"),
    (16, "1 2\n"),
]


def timestamp_at(offset_seconds, start=START_EPOCH_SECONDS):
    return datetime(1970, 1, 1) + timedelta(seconds=start + offset_seconds)


def write_file_atomically(path, text, mtime=None):
    temp_path = path.with_name("_draft")
    temp_path.parent.mkdir(exist_ok=True)
    temp_path.write_text(text)
    os.utime(temp_path, mtime and (mtime, mtime))
    temp_path.rename(path)


def test_idle_intervals_are_reported_without_waiting_for_the_next_file(spark, tmp_path):
    def wait_for_report(statuses):
        report_path = tmp_path / "job" / "report" / "rows_000000.json"
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            rows = (
                [json.loads(line) for line in report_path.read_text().splitlines()]
                if report_path.exists()
                else []
            )
            if [row["status"] for row in rows] == statuses:
                return rows
            query.awaitTermination(0.2)
        pytest.fail(f"the report never came to {statuses}")

    write_file_atomically(
        tmp_path / "in" / "first",
        "".join(f"{u} {v}\n" for u, v in clique_edges(range(4))),
    )
    query = jobs.watch_timeline(
        spark, f"{tmp_path}/in", f"{tmp_path}/job", interval_seconds=1, window_seconds=2
    )
    try:
        wait_for_report(["active", "idle"])
        write_file_atomically(tmp_path / "in" / "second", "# nothing\n")
        rows = wait_for_report(["active", "idle", "empty", "idle"])
    finally:
        query.stop()
    assert rows[0]["window_triangles"] == 4
    assert [row["period_end"] for row in rows[:-1]] == [
        row["period_start"] for row in rows[1:]
    ]


@parametrize_query(streams.watch_folder_timeline, "small", "odd")
def test_timeline_of_replayed_stream_matches_brute_force(result):
    files, links = defaultdict(set), defaultdict(list)
    for name, landed_at, text in read_rows(
        result.data_dir, "stream_lines", "file_name", "landed_at", "line_text"
    ):
        interval = (landed_at - timestamp_at(0, 0)) // timedelta(seconds=4)
        files[interval].add((name, landed_at))
        links[interval] += filter(None, [brute_force.parse_edge_line(text)])
    expected = []
    for interval in sorted(files):
        start = timestamp_at(4 * interval, 0)
        if expected and expected[-1][1] < start:
            expected.append((expected[-1][1], start, "idle", 0, 0, None, None))
        window_links = [
            link for i in range(interval // 4 * 4, interval + 1) for link in links[i]
        ]
        counts = map(
            len,
            [files[interval], links[interval], brute_force.simple_edges(window_links)],
        )
        status = "active" if links[interval] else "empty"
        expected.append(
            (
                start,
                timestamp_at(4 * interval + 4, 0),
                status,
                *counts,
                len(brute_force.triangles(window_links)),
            )
        )
    assert result.rows == expected
