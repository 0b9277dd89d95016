"""Tests for reading and writing WARC files. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import random

import pytest

from tests.llm.texts import table
from tricorne.llm.kernels.warc_records import WarcArchive
from tricorne.llm.warc import DAMAGED, describe_payloads, read_warc, write_warc

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(target_uri: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n {target_uri}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_revisits(spark, tmp_path, as_if_large, compress):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (page_id, f"http://example.com/{page_id}", large_html) for page_id in range(30)
    ]
    pages += [
        (40, None, small_html),
        (41, "", small_html),
        (42, "http://example.com/a b\r\nX: y", None),
        (43, "u", ""),
    ]
    pages += [
        (None, "u", large_html),
        (29, "u", large_html),
        (44, "u", "\r\n\r\n" + "long " * 200_000),
    ]
    output_dir = tmp_path / "new archives"
    written_df = write_warc(
        table(spark, pages, PAGES_SCHEMA, ["payload", "count"]),
        str(output_dir),
        compress=compress,
    )
    assert sum(row.records for row in written_df.collect()) == len(pages)

    records_df = read_warc(spark, str(output_dir))
    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert [records_by_id[page_id].payload for page_id in (0, 29, 44)] == [
        b"",
        large_html.encode(),
        pages[-1][2].encode(),
    ]
    assert [records_by_id[page_id].url for page_id in (40, 42)] == [
        "about:invalid",
        "http://example.com/a%20b%0D%0AX:%20y",
    ]

    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 29
        type_and_reference = ("revisit", 29) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    result_df = describe_payloads(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        (expected_row(*page) for page in pages), key=str
    )
    if compress:
        assert all(
            gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
            for file in output_dir.iterdir()
        )


def test_records_nested_in_payloads_are_ignored_regardless_of_split_boundaries(
    spark, tmp_path
):
    rng, expected = random.Random(0), []
    for file_name, encode in [
        ("a.warc", bytes),
        ("b.warc.gz", lambda data: gzip.compress(data, compresslevel=0)),
    ]:
        nested = encode(make_warc_record("false", b"inner"))
        # The last nested record ends exactly where its enclosing record does, so it links to the next real record.
        blocks = [
            nested * 12,
            b"",
            b"WARC/1.0\r\n" * 9,
            make_warc_record("false", b"x" * 900)[:99],
            nested * 3 + nested[:-4],
        ] * 3
        blocks += [rng.randbytes(rng.randrange(400)) for _ in range(10)]
        content = b"".join(encode(make_warc_record("true", block)) for block in blocks)
        (tmp_path / file_name).write_bytes(content)
        with open(tmp_path / file_name, "rb") as file:
            candidates = list(
                WarcArchive(file, len(content), file_name.endswith(".gz")).candidates(
                    0, len(content)
                )
            )
        assert len(candidates) > 2 * len(blocks)
        expected += [("true", block) for block in blocks]
    for split_bytes in (157, 1 << 20):
        actual = (
            read_warc(spark, str(tmp_path), split_bytes)
            .orderBy("path", "offset")
            .collect()
        )
        assert [(row.url, row.payload) for row in actual] == expected


def test_corrupt_records_are_reported(spark, tmp_path):
    record = make_warc_record("true", b"x" * 100)
    files = {
        "cut.warc": record * 2 + record[:-9],
        "empty.warc": b"",
        "noise.warc": record + b"?" + record * 3,
    }
    for file_name, content in {
        **files,
        "plain.warc.gz": record,
        "notes.txt": record,
    }.items():
        (tmp_path / file_name).write_bytes(content)
    actual = (
        read_warc(spark, str(tmp_path), split_bytes=300)
        .orderBy("path", "offset")
        .collect()
    )
    assert [
        (row.path.rpartition("/")[2], row.offset // len(record), row.record_type)
        for row in actual
    ] == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", 1, "resource"),
        ("cut.warc", 2, DAMAGED),
        ("noise.warc", 0, "resource"),
        ("noise.warc", 1, DAMAGED),
        ("plain.warc.gz", 0, DAMAGED),
    ]


def test_empty_input_and_non_empty_output_directory(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert describe_payloads(read_warc(spark, str(tmp_path))).collect() == []
    (tmp_path / "old.warc").touch()
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))
