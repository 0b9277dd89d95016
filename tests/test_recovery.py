"""Results under failed tasks, and exactly-once behaviour of the streaming jobs under crashes, replays and restarts."""

import os
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.datasets import (
    clique_edges,
    create_df,
    make_edge_case_tables,
    rows_of,
    write_parquet,
)
from tricorne import Graph
from tricorne.operators.sampling import Reservoir
from tricorne.operators.triangles import count_triangles
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.materialize import materialize
from tricorne.queries.replay import Replay
from tricorne.sources.filesystem import Folder
from tricorne.sources.tables import SCHEMAS
from tricorne.streaming import state
from tricorne.streaming.estimates import DistinctEdgeEstimate, WindowEstimate
from tricorne.streaming.exact import (
    ClosedTriangles,
    DistinctEdges,
    ExactTriangles,
    LocalTriangles,
)
from tricorne.streaming.stores import ChangingGraph, DynamicTriangles, EdgeStore

FEED_SCHEMA = "arrival_no BIGINT, batch_id BIGINT, src BIGINT, dst BIGINT"
GROWING_CLIQUE_ROWS = [
    (100 * size + no, size, *link)
    for size in (3, 4, 5)
    for no, link in enumerate(clique_edges(range(size)))
]
EXPECTED_TOTALS = [(3, 3, 3, 1, 1), (4, 3, 6, 3, 4), (5, 4, 10, 6, 10)]


def inject_commit_failure(monkeypatch, after_writing):
    """Make a batch fail just before or just after its commit record is written."""
    write_text = Folder.write_text

    def failing(folder, name, text):
        if "commits" not in name or after_writing:
            write_text(folder, name, text)
        if "commits" in name:
            raise OSError("simulated crash")

    monkeypatch.setattr(Folder, "write_text", failing)


@pytest.mark.parametrize(
    "after_writing", [False, True], ids=["before commit", "after commit"]
)
def test_a_batch_that_crashes_is_counted_once(
    spark, tmp_path, monkeypatch, after_writing
):
    replay = Replay.of_rows(create_df(spark, GROWING_CLIQUE_ROWS, FEED_SCHEMA))
    job = ExactTriangles(spark, str(tmp_path))
    replay.feed(job, [3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_commit_failure(patch, after_writing)
        replay.feed(job, [4])

    resumed = ExactTriangles(spark, str(tmp_path))
    replay.feed(resumed, [5])
    assert rows_of(resumed.report()) == EXPECTED_TOTALS


def test_output_of_an_uncommitted_batch_is_hidden_and_then_written_over(
    spark, tmp_path, monkeypatch
):
    job = DistinctEdges(spark, str(tmp_path))
    rows = create_df(spark, GROWING_CLIQUE_ROWS, FEED_SCHEMA)
    job.process(rows.filter("batch_id = 3"), 3)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        inject_commit_failure(patch, after_writing=False)
        job.process(rows.filter("batch_id = 4"), 4)
    assert rows_of(job.edges().select("u", "v")) == clique_edges(range(3))
    job.process(rows.filter("batch_id = 4"), 4)
    assert rows_of(job.edges().select("u", "v")) == clique_edges(range(4))


def test_a_replayed_batch_changes_no_count(spark, tmp_path):
    for _ in range(2):
        job = LocalTriangles(spark, str(tmp_path))
        job.process(create_df(spark, clique_edges(range(3))), 7)
    assert rows_of(job.counts()) == [(vertex, 1, 7, 7, 1) for vertex in range(3)]


def test_a_backlog_is_applied_in_order_and_a_straggler_counts_towards_the_latest_batch(
    spark, tmp_path
):
    straggler = (999, 4, 8, 9)
    rows = create_df(spark, [*GROWING_CLIQUE_ROWS, straggler], FEED_SCHEMA)
    job = ExactTriangles(spark, str(tmp_path))
    Replay.of_rows(rows, delivery=(rows.arrival_no == straggler[0]).cast("int")).feed(
        job
    )
    assert rows_of(job.report()) == [*EXPECTED_TOTALS[:2], (5, 5, 11, 6, 10)]


def write_files_and_run_job(spark, open_job, folder, schema, files):
    """Add Parquet files to a folder, and let a new job object take them one per trigger."""
    folder.mkdir(parents=True, exist_ok=True)
    for number, rows in enumerate(files, len(list(folder.iterdir()))):
        write_parquet(folder / f"{number}.parquet", rows, schema)
        os.utime(folder / f"{number}.parquet", (1000 + number,) * 2)
    job = open_job()
    job.start(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    ).awaitTermination()
    return job


def test_a_clique_in_two_files_of_one_batch_is_counted_in_full(spark, tmp_path):
    rows = [(number, 7, *link) for number, link in enumerate(clique_edges(range(9)))]
    for half in (rows[:18], rows[18:]):
        job = write_files_and_run_job(
            spark,
            lambda: ExactTriangles(spark, f"{tmp_path}/job"),
            tmp_path / "in",
            FEED_SCHEMA,
            [half],
        )
    assert rows_of(job.report()) == [(7, 36, 36, 84, 84)]


def test_batches_that_span_triggers_and_a_restart_give_the_rows_of_whole_batches(
    spark, tmp_path
):
    def compare(job_type, result, table="raw_edges", **settings):
        schema = SCHEMAS[table]
        folder = tmp_path / job_type.__name__
        rows = sorted(make_edge_case_tables()[table], key=lambda row: row[0])
        first, second = (
            [(row[0], n, *row[2:]) for row in part]
            for n, part in enumerate([rows[:80], rows[80:]])
        )
        whole = job_type(spark, f"{folder}/whole", **settings)
        for batch_id, batch in enumerate([first, second]):
            whole.process(create_df(spark, batch, schema), batch_id)
        for files in ([first + second[:90]], [second[90:]]):
            open_job = partial(job_type, spark, f"{folder}/job", **settings)
            split = write_files_and_run_job(
                spark, open_job, folder / "in", schema, files
            )
        times = ("started_at", "sampled_at", "finished_at")
        expected, found = (
            rows_of(getattr(job, result)().drop(*times)) for job in (whole, split)
        )
        assert found == expected != []

    run_concurrently(
        spark,
        lambda: compare(ClosedTriangles, "triangles"),
        lambda: compare(LocalTriangles, "counts"),
        lambda: compare(EdgeStore, "edges"),
        lambda: compare(DistinctEdgeEstimate, "report", capacity=120),
        lambda: compare(WindowEstimate, "report", capacity=60),
        lambda: compare(DynamicTriangles, "report", "edge_changes"),
    )


def test_a_report_shows_only_committed_rows_and_many_to_a_file(
    spark, tmp_path, monkeypatch
):
    def report(batch_id):
        with job_state.transaction(batch_id):
            job_state.write_report({"batch_id": batch_id})

    monkeypatch.setattr(state, "_REPORT_ROWS_PER_FILE", 4)
    job_state = state.JobState(spark, str(tmp_path), {}, {})
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        report(batch_id)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        inject_commit_failure(patch, after_writing=False)
        report(6)
    assert rows_of(job_state.read_report("batch_id BIGINT")) == [
        (number,) for number in range(6)
    ]
    assert len(list((tmp_path / "report").glob("*.json"))) == 2


@pytest.mark.parametrize(
    "job_type",
    [DistinctEdges, EdgeStore, ChangingGraph, ExactTriangles, DynamicTriangles],
)
def test_a_batch_shuffles_no_more_when_the_store_has_grown_tenfold(
    spark, settings, tmp_path, shuffled_bytes, job_type
):
    def shuffled_by(batch_id, start, stop):
        rows = spark.range(start, stop, numPartitions=2).selectExpr(
            "id AS arrival_no",
            "id AS change_no",
            "'add' AS op",
            "xxhash64(id) AS src",
            "xxhash64(id + 1) AS dst",
            "CAST(NULL AS TIMESTAMP_NTZ) AS created_at",
        )
        before = shuffled_bytes()
        job.process(rows, batch_id)
        return shuffled_bytes() - before

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = job_type(spark, str(tmp_path))
    bounds = [0, 10_000, 11_000, 110_000, 111_000]
    _, early, _, late = (
        shuffled_by(number, *bounds[number : number + 2]) for number in range(4)
    )
    assert 0 < late < 1.1 * early


def test_resuming_with_other_settings_is_refused(spark, tmp_path):
    DistinctEdgeEstimate(spark, str(tmp_path), capacity=10, seed=1).process(
        create_df(spark, [(1, 2)]), 0
    )
    for other in ({"capacity": 11, "seed": 1}, {"capacity": 10, "seed": 2}):
        with pytest.raises(ValueError, match="cannot resume"):
            DistinctEdgeEstimate(spark, str(tmp_path), **other)
    with pytest.raises(ValueError, match="cannot resume"):
        ExactTriangles(spark, str(tmp_path))
    with pytest.raises(ValueError, match="at least 3"):
        DistinctEdgeEstimate(spark, str(tmp_path / "new"), capacity=2)


def test_compaction_keeps_the_rows_and_leaves_earlier_runs_files_alone(
    spark, tmp_path, monkeypatch
):
    def merge(job, batch_id):
        rows = [(1, 2, None), (batch_id, 100, None)]
        job.process(
            create_df(spark, rows, "src BIGINT, dst BIGINT, created_at TIMESTAMP_NTZ"),
            batch_id,
        )

    monkeypatch.setattr(state, "_MAX_PARTS", 2)
    merge(EdgeStore(spark, str(tmp_path)), 0)
    (inherited,) = (tmp_path / "_state" / "edges").iterdir()
    job = EdgeStore(spark, str(tmp_path))
    for batch_id in range(1, 6):
        merge(job, batch_id)

    assert rows_of(job.edges()) == sorted(
        [(1, 2, 0, 5, 6, None), *((n, 100, n, n, 1, None) for n in range(6))]
    )
    parts = set((tmp_path / "_state" / "edges").iterdir())
    assert inherited in parts
    assert len(parts) == 3


def test_compaction_leaves_a_large_old_part_as_it_is(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "_MAX_PARTS", 2)
    job_state = state.JobState(
        spark,
        str(tmp_path),
        {"values": state.Table("k BIGINT, v BIGINT", key=("k",))},
        {},
    )
    parts = []
    for batch_id, size in enumerate([100, 3, 2, 1, 1]):
        with job_state.transaction(batch_id):
            parts.append(
                job_state.add(
                    "values",
                    spark.range(size).selectExpr("id AS k", f"{batch_id}L AS v"),
                ).name
            )
    assert [(tmp_path / part).exists() for part in parts[:3]] == [True, False, False]
    assert rows_of(job_state.read("values")) == [
        (0, 4),
        (1, 2),
        (2, 1),
        *((key, 0) for key in range(3, 100)),
    ]


def test_a_window_longer_than_the_compaction_limit_still_expires_its_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "_MAX_PARTS", 1)
    job = WindowEstimate(spark, str(tmp_path), batches=2)
    for batch_id, links in enumerate(
        [clique_edges(range(4)), [(7, 8)], clique_edges(range(7, 10))]
    ):
        job.process(create_df(spark, links), batch_id)
    assert [estimate for _, _, estimate in rows_of(job.report())] == [4, 4, 1]


def fail_first_task_attempt(df):
    """The same rows, from tasks whose first attempt fails after handing them all on."""

    def pass_on(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    return df.mapInArrow(pass_on, df.schema)


def test_failed_tasks_change_no_count_and_no_sample(spark):
    rows = spark.range(30_000, numPartitions=2)
    stored = materialize(fail_first_task_attempt(rows))
    assert stored.rows == stored.df.count() == 30_000
    steady, retried = (
        rows_of(Reservoir.draw(df, 50, identity=["id"]).rows)
        for df in (rows, fail_first_task_attempt(rows))
    )
    assert steady == retried
    links = fail_first_task_attempt(
        create_df(spark, clique_edges(range(10))).coalesce(2)
    )
    assert rows_of(count_triangles(Graph.view(links))) == [(120,)]
