import random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    encode_document,
    random_text,
    table,
    unpack_token_ids,
)
from tricorne.llm import token_files
from tricorne.llm.kernels.planes import ShardReader
from tricorne.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        *(random_text(rng, size) for size in range(50)),
    ]
    return [
        (None, "no id"),
        (-(2**63), "twice"),
        (-(2**63), "twice"),
        *((7 * n, text) for n, text in enumerate(texts)),
    ]


def read_all_tokens(folder):
    shards = [
        ShardReader(pa.OSFile(str(path))) for path in sorted(folder.glob("*.planes"))
    ]
    assert len(shards) > 1
    return [token for shard in shards for token in shard.read(0, shard.size).tolist()]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_round_trip_orders_tokens_by_doc_id(
    spark, settings, tmp_path, rows, plane_bits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = table(spark, rows, clashing=["start", "shard", "ids"])
    write_token_files(docs_df, str(tmp_path), chunk_ids=5001, plane_bits=plane_bits)

    all_tokens, expected = [], []
    for doc_id, text in rows:
        ids = encode_document(text)
        expected.append((doc_id, len(all_tokens), len(ids), ids))
        all_tokens += ids
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected
    assert read_all_tokens(tmp_path) == all_tokens
    assert sum(path.stat().st_size for path in tmp_path.glob("*.planes")) < 2 * len(
        all_tokens
    )
    assert read_token_files(spark, str(tmp_path), where="doc_id = 70").collect() == [
        actual[13]
    ]


def test_task_retries_do_not_duplicate_output(
    spark, settings, tmp_path, monkeypatch, rows
):
    original_write_shard = token_files._write_shard

    def fail_first_attempt(batches, **options):
        yield from original_write_shard(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt)
    assert write_token_files(table(spark, rows), str(tmp_path)).count() == len(rows)
    assert read_all_tokens(tmp_path) == [
        token for _, text in rows for token in encode_document(text)
    ]


def test_truncated_shard_fails_the_job(spark, tmp_path):
    write_token_files(table(spark, [(1, "some text")]), str(tmp_path))
    (shard,) = tmp_path.glob("*.planes")
    # Simulate corruption by truncating the shard.
    shard.write_bytes(shard.read_bytes()[:-3])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_and_non_empty_output_directory(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path))
