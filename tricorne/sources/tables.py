"""Parquet read and write helpers, and the schemas of the tables that the built-in queries read."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType

SCHEMAS = {
    "raw_edges": "arrival_no BIGINT, batch_id BIGINT, src BIGINT, dst BIGINT, created_at TIMESTAMP_NTZ",
    "stream_lines": "line_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, line_text STRING",
    "edge_lines": "line_no BIGINT, line_text STRING",
    "edge_changes": "change_no BIGINT, batch_id BIGINT, op STRING, src BIGINT, dst BIGINT",
    "ego_edges": "ego_id BIGINT, src BIGINT, dst BIGINT",
    "group_members": "group_id BIGINT, vertex_id BIGINT",
    "candidate_pairs": "pair_id BIGINT, src BIGINT, dst BIGINT, accepted BOOLEAN",
    "vertex_labels": "vertex_id BIGINT, is_spam BOOLEAN",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that enables dictionary encoding only for tables with string columns.

    Vertex ids rarely repeat within a page, so they gain little from it.
    """
    has_string_column = any(
        isinstance(field.dataType, StringType) for field in df.schema
    )
    return df.write.format("parquet").option(
        "parquet.enable.dictionary", has_string_column
    )


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd ``parquet_writer`` for large intermediate id tables, which the default codec compresses poorly."""
    return parquet_writer(df).option("compression", "zstd")
