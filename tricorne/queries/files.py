"""Queries on edge-list text files: parsing, validation, splitting, export, and end-to-end triangle counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tricorne import jobs
from tricorne.functions.text import sanitize_line
from tricorne.plans.materialize import frees_scratch, scratch_path
from tricorne.queries.inputs import feed
from tricorne.sources import edge_list, ingest, splitter
from tricorne.sources.tables import read_table


@frees_scratch
def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edge list into typed rows, dropping lines that are not valid edges."""
    return edge_list.parse_edges(
        read_table(spark, data_dir, "edge_lines"), on_error="drop"
    )


@frees_scratch
def ingest_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge list into a table, quarantine invalid lines, and return line counts by status."""
    return ingest.ingest_edge_list(
        read_table(spark, data_dir, "edge_lines"), scratch_path(spark, "ingest")
    )


@frees_scratch
def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file passes strict parsing, and its first invalid line if not."""
    return ingest.validate_files(read_table(spark, data_dir, "stream_lines"))


@frees_scratch
def split_edge_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the edge list into numbered files of 40,000 lines and return statistics for each file."""
    return splitter.split_lines(
        read_table(spark, data_dir, "edge_lines"), scratch_path(spark, "files")
    )


@frees_scratch
def edge_list_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch of the feed as sorted text and read it back."""
    export_path = scratch_path(spark, "export")
    edge_list.write_edge_batches(
        feed(spark, data_dir, "arrival_no", "batch_id"),
        export_path,
        row_id="arrival_no",
    )
    return edge_list.read_edge_batches(spark, export_path)


@frees_scratch
def edge_file_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact triangle count job, reading edge-list text files and writing a table of per-vertex counts."""
    path = scratch_path(spark, "edge_list")
    _read_file_lines(spark, data_dir).select("line_text").write.text(path)
    return jobs.count_edge_list_triangles(spark, path, scratch_path(spark, "counts"))


@frees_scratch
def edge_file_to_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the edge list, stream the files through a 400,000-line sample, and return the final estimate."""
    return jobs.estimate_edge_list_triangles(
        spark, _read_file_lines(spark, data_dir), scratch_path(spark, "run")
    ).drop("estimate")


def _read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines").withColumn(
        "line_text", sanitize_line(col("line_text"))
    )
