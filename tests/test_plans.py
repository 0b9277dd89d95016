"""Test the shared query plan utilities: scratch tables, skew-safe joins, row numbering and bottom-k selection."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.datasets import create_df, rows_of
from tricorne.functions.draws import PRIORITY_RANGE
from tricorne.plans import joins
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.materialize import (
    CHECKPOINT_SETTING,
    frees_scratch,
    materialize,
    scratch_scope,
)
from tricorne.plans.ordering import with_position
from tricorne.plans.selection import (
    PriorityHistogram,
    lowest,
    lowest_per_group,
    preselect_lowest,
)
from tricorne.sources.filesystem import Folder


def local_path(table):
    return Path(urlparse(table.folder.child(table.name)).path)


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_materialize_writes_to_checkpoint_dir_and_collects_metrics(spark):
    table = materialize(spark.range(10), total="sum(id)")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (table.rows, table.metrics, table.df.count()) == (10, {"total": 45}, 10)
    assert local_path(table).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(1))
    with scratch_scope():
        inner_table = materialize(spark.range(1))
        assert local_path(inner_table).exists()
    assert local_path(outer_table).exists()
    assert not local_path(inner_table).exists()


def test_frees_scratch_keeps_only_tables_referenced_by_result(spark):
    tables = []

    @frees_scratch
    def materialize_twice():
        tables.append(materialize(spark.range(5)))
        tables.append(materialize(tables[0].df.filter("id > 2")))
        return tables[1].df.selectExpr("sum(id)")

    with scratch_scope():
        assert rows_of(materialize_twice()) == [(7,)]
        assert [local_path(table).exists() for table in tables] == [False, True]
    assert not local_path(tables[1]).exists()


def test_concurrent_steps_share_scratch_scope_and_propagate_errors(spark):
    with scratch_scope():
        tables = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
    assert [(table.rows, local_path(table).exists()) for table in tables] == [
        (1, False),
        (2, False),
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_folder_rejects_removal_of_preexisting_files(spark, tmp_path):
    (tmp_path / "notes").write_text("old")
    folder = Folder(spark, str(tmp_path))
    folder.write_text("notes", "newer")
    with pytest.raises(PermissionError):
        folder.remove("notes")
    assert folder.read_text("notes") == "newer"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = create_df(
        spark,
        list(enumerate([1] * 70 + [2] * 40 + [None] * 20 + [3, 4, 4])),
        "id BIGINT, k BIGINT",
    )
    lookup_df = create_df(
        spark, [(1, "a"), (3, "b"), (9, "c")], "k BIGINT, name STRING"
    )
    assert rows_of(
        joins.lookup_join(df, lookup_df, ["k"], how, table_size=3)
    ) == rows_of(df.join(lookup_df, "k", how))


def test_skewed_many_to_many_join_matches_plain_join(spark, as_if_large):
    left_df = create_df(
        spark, list(enumerate([1] * 20 + [2] * 20 + [3, 5])), "x BIGINT, k BIGINT"
    )
    right_df = create_df(
        spark, list(enumerate([1] * 20 + [3] * 20 + [2, 6])), "y BIGINT, k BIGINT"
    )
    assert rows_of(joins.many_to_many_join(left_df, right_df, ["k"])) == rows_of(
        left_df.join(right_df, "k")
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, settings
):
    settings(
        {
            joins.HOT_KEY_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(100_000).selectExpr("id", "if(id < 50000, 0, id) AS k")
    lookup_df = spark.range(100_000).selectExpr("id AS k", "-id AS value")
    assert largest_task_share(df.join(lookup_df, "k")) > 0.5
    assert largest_task_share(joins.lookup_join(df, lookup_df, ["k"])) < 0.2


@pytest.mark.parametrize("filter_words", [1 << 20, 50])
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", filter_words)
    df = spark.range(20_000).selectExpr("id AS u", "-id AS v")
    keys_df = spark.range(-300, 100).selectExpr("int(id) AS k")
    retained_ids = [
        row.u
        for row in joins.prefilter_by_keys(df, keys_df, 400, ["u"], ["v"]).collect()
    ]
    assert (
        set(range(301)) <= set(retained_ids)
        and len(set(retained_ids)) == len(retained_ids) < 2500
    )


def test_broadcast_requires_known_row_count_within_limit(spark, settings):
    settings({joins.BROADCAST_ROWS_SETTING: "10"})
    assert [
        joins.fits_broadcast(spark.range(1), row_count) for row_count in (10, 11, None)
    ] == [True, False, False]


def test_broadcast_respects_session_byte_threshold(spark, settings):
    settings({joins.BROADCAST_BYTES_SETTING: "1KB"})
    ids_df = spark.range(1)
    wide_df = ids_df.selectExpr("id", "id AS x")
    string_df = ids_df.selectExpr("string(id)")
    bounded_string_df = ids_df.select(
        joins.with_size_bound(col("id").cast("string"), "name", 24)
    )
    for df, max_rows in [(ids_df, 128), (wide_df, 64), (bounded_string_df, 32)]:
        assert joins.fits_broadcast(df, max_rows) and not joins.fits_broadcast(
            df, max_rows + 1
        )
    assert not joins.fits_broadcast(string_df, 1)


def test_skewed_lookup_join_on_string_key_matches_plain_join(spark, as_if_large):
    df = create_df(
        spark,
        list(enumerate(["hot"] * 70 + [None] * 20 + ["a", "b"])),
        "id BIGINT, k STRING",
    )
    lookup_df = create_df(spark, [("hot", 1), ("a", 2)], "k STRING, value BIGINT")
    assert rows_of(joins.lookup_join(df, lookup_df, ["k"], "left")) == rows_of(
        df.join(lookup_df, "k", "left")
    )


@pytest.mark.parametrize("within", [(), ("k",)])
def test_positions_are_dense_across_partitions(spark, settings, within):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (rng.choice([0, 0, 0, 1, 2]), value)
        for value in rng.sample(range(-(10**12), 10**12), 500)
    ]
    numbered_df = with_position(
        create_df(spark, rows, "k BIGINT, value BIGINT"), ["value"], within
    )
    expected = [
        (k, x, sum(y < x and (j == k or not within) for j, y in rows))
        for k, x in sorted(rows)
    ]
    assert rows_of(numbered_df) == expected


@pytest.fixture(scope="module")
def drawn(spark):
    rng = random.Random(0)
    priorities = (
        [rng.randrange(PRIORITY_RANGE) for _ in range(3000)]
        + [0, PRIORITY_RANGE - 1]
        + [2**59] * 400
    )
    rows = sorted(
        (priority, row_id, int(row_id < 50))
        for row_id, priority in enumerate(priorities)
    )
    return rows, create_df(
        spark, rng.sample(rows, len(rows)), "priority BIGINT, id BIGINT, k BIGINT"
    )


@pytest.mark.parametrize("count", [0, 1, 1700, 3402, 5000])
def test_lowest_is_exact_with_tied_priorities(drawn, count):
    rows, df = drawn
    assert rows_of(lowest(df, count, ["id"])) == rows[:count]


@pytest.mark.parametrize("count", [5, 1700])
def test_lowest_per_group(drawn, count):
    rows, df = drawn
    group_counts = Counter()
    expected = []
    for row in rows:
        group_counts[row[2]] += 1
        if group_counts[row[2]] <= count:
            expected.append(row)
    assert rows_of(lowest_per_group(df, count, ["id"], ["k"])) == expected


@pytest.mark.parametrize(
    "floor",
    [0, PRIORITY_RANGE // 5, PRIORITY_RANGE - 10**6],
    ids=["uniform", "high", "highest"],
)
def test_preselect_keeps_bottom_k_per_group_regardless_of_priority_range(spark, floor):
    rng = random.Random(0)
    groups = [
        sorted((k, rng.randrange(low, PRIORITY_RANGE)) for _ in range(2000))
        for k, low in enumerate([0, floor])
    ]
    df = create_df(spark, groups[0] + groups[1], "k BIGINT, priority BIGINT")
    candidates = rows_of(preselect_lowest(df, 50, ["k"], groups=2, group_size=2000))
    assert set(groups[0][:50] + groups[1][:50]) <= set(candidates)
    assert floor or len(candidates) < 450


def test_cutoffs_are_lowest_excluded_priorities(drawn):
    rows, df = drawn
    assert PriorityHistogram(df).cutoffs([0, 77, len(rows) - 1, len(rows)]) == [
        rows[0][0],
        rows[77][0],
        rows[-1][0],
        None,
    ]
