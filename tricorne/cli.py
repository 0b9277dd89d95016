"""Command-line interface: ``python -m tricorne <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tricorne import jobs
from tricorne.functions.draws import DEFAULT_SEED
from tricorne.functions.estimator import DEFAULT_CAPACITY
from tricorne.queries.catalog import QUERIES
from tricorne.session import build_session
from tricorne.sources.edge_list import read_numbered_lines, stream_lines
from tricorne.sources.ingest import ingest_edge_list
from tricorne.sources.splitter import DEFAULT_LINES_PER_FILE, split_file
from tricorne.streaming.edge_files import POLICIES
from tricorne.streaming.job import (
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_WINDOW_SECONDS,
    StreamJob,
)
from tricorne.streaming.monitor import BatchLog
from tricorne.streaming.windows import TumblingTriangles

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name:32}{query.__doc__}" for name, query in QUERIES.items()))
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tricorne").setLevel(logging.INFO)
    try:
        spark = build_session(
            f"tricorne {args.command}", {"spark.ui.enabled": "false", **dict(args.conf)}
        )
        result_df = args.run(spark, args)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"tricorne: {error}\n")
    if result_df is not None:
        result_df.show(truncate=False)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder of edge-list files and report a running triangle estimate after every batch."""
    interval = None if args.once else args.interval
    query = jobs.watch_folder(
        spark,
        args.input,
        args.output,
        args.capacity,
        interval,
        args.seed,
        args.policy,
        args.files_per_batch,
    )
    query.awaitTermination()


def _run_timeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder and report file arrivals, idle periods and the current window's running triangle count."""
    query = jobs.watch_timeline(
        spark,
        args.input,
        args.output,
        args.interval,
        args.window,
        args.files_per_batch,
        args.once,
    )
    query.awaitTermination()


def _run_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Watch a folder and log each interval's file count, line count and number of preceding idle intervals."""
    job = BatchLog(spark, args.output, args.interval)
    _run_streaming_job(job, args)
    return job.report().orderBy("interval_start")


def _run_windows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Watch a folder and compute the exact triangle count for each tumbling window."""
    job = TumblingTriangles(spark, args.output, args.window)
    _run_streaming_job(job, args)
    job.flush()
    return job.windows().orderBy("window_start")


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    lines_df = stream_lines(job.spark, args.input, args.files_per_batch)
    job.start(lines_df, None if args.once else args.interval).awaitTermination()


def _run_split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split an edge-list file into numbered files for a watched folder."""
    return split_file(spark, args.input, args.output, args.lines_per_file).orderBy(
        "first_line_no"
    )


def _estimate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split an edge-list file, stream the chunks through a fixed-size sample, and report the final estimate."""
    return jobs.estimate_edge_list_triangles(
        spark,
        args.input,
        args.output,
        args.capacity,
        args.lines_per_file,
        args.files_per_batch,
        args.seed,
    )


def _count(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the exact triangle count of an edge list and write the per-vertex counts."""
    return jobs.count_edge_list_triangles(spark, args.input, args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an edge list into a typed table and quarantine malformed lines."""
    return ingest_edge_list(
        read_numbered_lines(spark, args.input), args.output, args.strict
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a built-in query on a folder of tables."""
    query = QUERIES[args.name]
    options = {"model_folder": args.model_folder} if args.model_folder else {}
    if options.keys() - inspect.signature(query).parameters:
        raise ValueError(f"{args.name} trains no model")
    result_df = query(spark, args.data_dir, **options)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    path_options = argparse.ArgumentParser(add_help=False)
    path_options.add_argument(
        "input", help="edge-list file or folder; any URI that Spark can read"
    )
    path_options.add_argument("output", help="folder for the results")
    split_options = argparse.ArgumentParser(add_help=False)
    split_options.add_argument(
        "--lines-per-file",
        type=int,
        default=DEFAULT_LINES_PER_FILE,
        help="default: %(default)s",
    )
    sample_options = argparse.ArgumentParser(add_help=False)
    sample_options.add_argument(
        "--capacity",
        type=int,
        default=DEFAULT_CAPACITY,
        help="edges kept (default: %(default)s)",
    )
    sample_options.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="default: %(default)s"
    )
    batch_options = argparse.ArgumentParser(add_help=False)
    batch_options.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    stream_options = argparse.ArgumentParser(
        add_help=False, parents=[path_options, batch_options]
    )
    stream_options.add_argument(
        "--once", action="store_true", help="stop when the files now present are done"
    )
    interval_options = argparse.ArgumentParser(add_help=False, parents=[stream_options])
    interval_options.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds per interval",
    )
    window_options = argparse.ArgumentParser(add_help=False, parents=[interval_options])
    window_options.add_argument(
        "--window", type=int, default=DEFAULT_WINDOW_SECONDS, help="seconds per window"
    )

    parser = argparse.ArgumentParser(
        prog="tricorne", description="Triangle analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: CommandHandler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    watch_parser = add_command("watch", _run_watch, stream_options, sample_options)
    watch_parser.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between batches",
    )
    watch_parser.add_argument(
        "--policy",
        choices=POLICIES,
        default=POLICIES[0],
        help="how a full sample is renewed",
    )
    add_command("timeline", _run_timeline, window_options)
    add_command("log", _run_log, interval_options)
    add_command("windows", _run_windows, window_options)
    add_command("split", _run_split, path_options, split_options)
    add_command(
        "estimate",
        _estimate,
        path_options,
        split_options,
        sample_options,
        batch_options,
    )
    add_command("count", _count, path_options)
    add_command("ingest", _run_ingest, path_options).add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(QUERIES),
        metavar="name",
        help="see the command 'queries'",
    )
    query_parser.add_argument(
        "data_dir", help="folder with the tables, each as <name>.parquet"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    query_parser.add_argument(
        "--model-folder",
        help="keep the model that the query trains, and its quality, here",
    )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
