"""Tests for parsing, ingesting, splitting and exporting edge-list text files."""

import pytest
from pyspark.errors import PySparkException

from tests.datasets import DIRTY_LINES, MAX_ID, MIN_ID, create_df, rows_of
from tricorne.functions.text import MALFORMED_STATUSES
from tricorne.sources import edge_list
from tricorne.sources.ingest import MalformedLineError, ingest_edge_list
from tricorne.sources.splitter import split_file, split_lines

RAW_LINES = [text for text, _ in DIRTY_LINES]
EXPECTED_EDGES = [
    (1, 2),
    (1, 2),
    (2, 1),
    (2, 3),
    (3, 1),
    (4, 4),
    (3, 5),
    (5, 1),
    (5, 2),
    (MIN_ID, MAX_ID),
    (-1, 2**32),
]


def create_lines_df(spark, lines):
    return create_df(spark, list(enumerate(lines)), "line_no BIGINT, line_text STRING")


def read_visible_files(folder):
    return {
        path.name: path.read_text()
        for path in folder.iterdir()
        if not path.name.startswith((".", "_"))
    }


def test_classify_lines_assigns_expected_status(spark):
    classified_df = edge_list.classify_lines(create_lines_df(spark, RAW_LINES)).select(
        "line_no", "line_text", "status"
    )
    assert [row[1:] for row in rows_of(classified_df)] == DIRTY_LINES


def test_parsing_drops_or_fails_on_malformed_lines(spark):
    assert [
        row[1:]
        for row in rows_of(
            edge_list.parse_edges(create_lines_df(spark, RAW_LINES), on_error="drop")
        )
    ] == EXPECTED_EDGES
    assert rows_of(
        edge_list.parse_edges(create_lines_df(spark, ["# note", "", None, " 1 2"]))
    ) == [(3, 1, 2)]
    with pytest.raises(PySparkException, match="malformed edge line: 1,2"):
        edge_list.parse_edges(create_lines_df(spark, ["1 2", "1,2"])).collect()


def test_read_edges_accepts_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "edges.txt").write_bytes(b"# links\r\n1 2\r\n2\t3")
    assert rows_of(edge_list.read_edges(spark, str(tmp_path / "edges.txt"))) == [
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("split_bytes", ["300", "40"])
def test_lines_are_numbered_across_splits_and_files(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = [f"line {number}" for number in range(400)]
    for name, chunk in {
        "file_2": lines[:30],
        "file_9": lines[30:300],
        "file_10": lines[300:],
    }.items():
        (tmp_path / name).write_text("\n".join(chunk))
    assert rows_of(edge_list.read_numbered_lines(spark, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_ingest_writes_edges_and_quarantine_and_overwrites_on_rerun(spark, tmp_path):
    def read_output(name):
        return rows_of(spark.read.parquet(str(tmp_path / name)))

    ingest_edge_list(create_lines_df(spark, RAW_LINES), str(tmp_path))
    assert [row[1:] for row in read_output("edges")] == EXPECTED_EDGES
    assert read_output("quarantine") == [
        (line_no, *line)
        for line_no, line in enumerate(DIRTY_LINES)
        if line[1] in MALFORMED_STATUSES
    ]

    ingest_edge_list(create_lines_df(spark, ["8 9"]), str(tmp_path), strict=True)
    with pytest.raises(
        MalformedLineError, match="2 malformed lines, the first at line 1"
    ):
        ingest_edge_list(
            create_lines_df(spark, ["1 2", "x", "y"]), str(tmp_path), strict=True
        )
    assert (read_output("edges"), read_output("quarantine")) == ([(0, 8, 9)], [])


def test_concatenated_split_files_match_input(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    manifest = split_lines(
        create_lines_df(spark, RAW_LINES).repartition(5),
        str(tmp_path),
        lines_per_file=2,
    ).collect()
    file_names = [f"file_{number}" for number in range((len(RAW_LINES) + 1) // 2)]
    assert read_visible_files(tmp_path).keys() == set(file_names)
    assert b"".join(
        (tmp_path / name).read_bytes() for name in file_names
    ).decode() == "".join(f"{t or ''}\n" for t in RAW_LINES)
    assert all(
        (tmp_path / row.file_name).stat().st_size == row.byte_count for row in manifest
    )
    mtimes = [(tmp_path / name).stat().st_mtime_ns for name in file_names]
    assert mtimes == sorted(set(mtimes))


def test_split_rerun_replaces_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    input_path = tmp_path / "edges.txt"
    output_dir = tmp_path / "pieces"
    unrelated_files = {"notes": "# keep\n", "file_7": "# from elsewhere\n"}
    output_dir.mkdir()
    for name, text in unrelated_files.items():
        (output_dir / name).write_text(text)
    for line_count in (3, 7, 2, 0, 5):
        input_path.write_text(
            "".join(f"{line_count} {number}\n" for number in range(line_count))
        )
        assert (
            split_file(
                spark, str(input_path), str(output_dir), lines_per_file=2
            ).count()
            == (line_count + 1) // 2
        )
        files = read_visible_files(output_dir)
        assert {name: files.pop(name) for name in unrelated_files} == unrelated_files
        assert "".join(files[name] for name in sorted(files)) == input_path.read_text()
        assert edge_list.read_edges(spark, str(output_dir)).count() == line_count


def test_export_is_globally_sorted_and_overwrites_previous_export(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    schema = "row_id BIGINT, batch_id BIGINT, src BIGINT, dst BIGINT"
    folder = tmp_path / "export"
    links = (
        [(10, 9)] * 40
        + [(-number, number) for number in range(40)]
        + [(9, 10), (MAX_ID, MIN_ID)]
    )
    rows = [(row_id, 3, *link) for row_id, link in enumerate([*links, (None, 1)])]
    edge_list.write_edge_batches(
        create_df(spark, [(0, 1, 5, 6)], schema), str(folder), "row_id"
    )
    edge_list.write_edge_batches(create_df(spark, rows, schema), str(folder), "row_id")

    part_files = sorted(folder.glob("batch_id=*/part-*"))
    assert len(part_files) > 4
    assert "".join(file.read_text() for file in part_files) == "".join(
        f"{src} {dst}\n" for src, dst in sorted(links)
    )
    read_back = rows_of(edge_list.read_edge_batches(spark, str(folder)))
    assert read_back == [
        (3, position, *link) for position, link in enumerate(sorted(links))
    ]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").write_text("keep")
    edges_df = create_df(
        spark, [(0, 1, 5, 6)], "row_id BIGINT, batch_id BIGINT, src BIGINT, dst BIGINT"
    )
    with pytest.raises(FileExistsError):
        edge_list.write_edge_batches(edges_df, str(tmp_path), "row_id")
    assert read_visible_files(tmp_path) == {"notes": "keep"}
