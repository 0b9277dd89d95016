import json
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from tests import datasets
from tricorne.plans.joins import HOT_KEY_ROWS_SETTING
from tricorne.session import build_session

# Disable automatic broadcast joins and lower the hot-key threshold so that a few rows trigger skew handling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "8",
}


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    data_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tricorne tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse").as_uri(),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition within the test data's dates, which exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shuffled_bytes(task_metrics):
    """Return a function that reports the shuffle bytes written by the current test so far."""
    return lambda: sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in task_metrics()
    )


@pytest.fixture
def written_bytes(task_metrics):
    """Return a function that reports the bytes written to output files by the current test so far."""
    return lambda: sum(
        task["Output Metrics"]["Bytes Written"] for task in task_metrics()
    )


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Yield a function that reads the metrics of the tasks run so far from a per-test event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_dir = tmp_path_factory.mktemp("events")
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    context.addSparkListener(listener)

    def read_metrics():
        context.listenerBus().waitUntilEmpty()
        events = map(json.loads, (log_dir / "test.inprogress").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    yield read_metrics
    context.removeSparkListener(listener)
    listener.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for one test. Original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force small tables through the large-data code paths."""
    settings(LARGE_DATA_CONF)


def get_dataset_dir(request, data):
    """Return the directory of a dataset. Skip the test if it needs sample tables that are unavailable."""
    return request.getfixturevalue(f"{data.split()[0]}_dir")


@pytest.fixture(scope="module")
def query_runs(request, spark):
    """Submit to a thread pool every query that the module's selected tests request through ``result``.

    Planning dominates the runtime of small queries, so running several concurrently takes little longer than one.
    """
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)

    def run_query(query, session, data_dir):
        df = query(session, data_dir)
        return QueryResult(df.columns, datasets.sort_rows(df.collect()), data_dir)

    pool, futures = ThreadPoolExecutor(6), {}
    for test in request.session.items:
        if test.module is request.module and "result" in test.fixturenames:
            query, data = (test.callspec.params[name] for name in ("query", "data"))
            session = large_data_session if data.endswith(" as if large") else spark
            with suppress(pytest.skip.Exception):
                futures[test.nodeid] = pool.submit(
                    run_query, query, session, get_dataset_dir(request, data)
                )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, query_runs, query, data):
    """The outcome of a test's parameters: a ready-made ``query`` on ``data`` such as "small" or "odd as if large"."""
    get_dataset_dir(request, data)
    return query_runs[request.node.nodeid].result()


@pytest.fixture(scope="session")
def sample_tables():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of the sample tables"
    )


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})
