"""Batch and streaming readers, parsers and writers for edge-list text files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tricorne.functions.text import (
    MALFORMED_STATUSES,
    parse_endpoints,
    format_edge,
    extract_leading_integers,
    classify_line,
)
from tricorne.functions.times import to_utc_ntz
from tricorne.sources.filesystem import Folder
from tricorne.sources.numbering import number_lines

LINE_SCHEMA = "value STRING"

# Split lines on LF only. The parser treats the CR in CRLF files as whitespace.
_TEXT_OPTIONS = {"lineSep": "\n"}
_LINE_COLUMNS = (
    "value AS line_text",
    "_metadata.file_path AS file_path",
    "_metadata.file_block_start AS block_start",
)
_EXPORT_ENTRIES = ("batch_id=", "_SUCCESS", "_temporary")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``line_text``, with each line's split as ``file_path, block_start``."""
    return spark.read.options(**_TEXT_OPTIONS).text(path).selectExpr(*_LINE_COLUMNS)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a directory recursively, starting with existing files.

    Returns the ``read_lines`` columns plus ``file_name`` and ``landed_at``, the file's modification time in UTC.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        **_TEXT_OPTIONS, recursiveFileLookup=True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    landed_at = to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at")
    return reader.text(folder).select(
        *map(expr, _LINE_COLUMNS), "_metadata.file_name", landed_at
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``line_no, line_text``, with 1-based line numbers."""
    return number_lines(read_lines(spark, path)).df.selectExpr(
        "position + 1 AS line_no", "line_text"
    )


def classify_lines(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Add ``src``, ``dst`` and parse ``status`` columns; see ``functions.text``. Supports streaming DataFrames."""
    src, dst = parse_endpoints(col("_integers"))
    # The generator blocks predicate pushdown, so each line is parsed once however many filters use its endpoints.
    endpoints = inline(array(struct(src.alias("src"), dst.alias("dst"))))
    parsed = (
        lines.withColumn("_integers", extract_leading_integers(col(text_col)))
        .select("*", endpoints)
        .drop("_integers")
    )
    return parsed.withColumn(
        "status", classify_line(col(text_col), col("src"), col("dst"))
    )


def parse_edges(
    lines: DataFrame,
    text_col: str = "line_text",
    on_error: Literal["fail", "drop"] = "fail",
) -> DataFrame:
    """Parse edge lines, replacing ``text_col`` with ``src`` and ``dst``. Supports streaming DataFrames.

    Blank lines and ``#`` comments are skipped. Malformed lines fail the job or are dropped, depending on ``on_error``.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', got {on_error!r}")
    is_edge = expr("src IS NOT NULL AND dst IS NOT NULL")
    if on_error == "fail":
        parse_error = raise_error(concat(lit("malformed edge line: "), text_col))
        is_edge = when(is_edge, True).when(
            col("status").isin(*MALFORMED_STATUSES), parse_error
        )
    return classify_lines(lines, text_col).filter(is_edge).drop(text_col, "status")


def read_edges(
    spark: SparkSession, path: str, on_error: Literal["fail", "drop"] = "fail"
) -> DataFrame:
    """Read edge-list files as ``src, dst`` rows."""
    return parse_edges(read_lines(spark, path), on_error=on_error).select("src", "dst")


def stream_edges(
    spark: SparkSession,
    folder: str,
    on_error: Literal["fail", "drop"] = "fail",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``src, dst`` rows from a directory of edge-list files."""
    return parse_edges(
        stream_lines(spark, folder, files_per_batch), on_error=on_error
    ).select("src", "dst")


def write_edge_batches(rows: DataFrame, folder: str, row_id: str) -> None:
    """Export rows with non-null endpoints as sorted text partitioned by ``batch_id``, overwriting any previous export.

    A large batch is split into multiple files whose names follow the sort order. The unique column ``row_id`` mitigates
    skew by letting the duplicates of a frequent edge span several files. Raises ``FileExistsError`` if ``folder``
    contains anything other than an export.
    """
    if any(
        not name.startswith(_EXPORT_ENTRIES)
        for name in Folder(rows.sparkSession, folder).names()
    ):
        raise FileExistsError(
            f"{folder} holds something other than an edge-list export; use a new folder"
        )
    sort_columns = ["batch_id", "src", "dst", row_id]
    sorted_df = (
        rows.select(*sort_columns)
        .dropna()
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    text_df = sorted_df.select(
        "batch_id", format_edge(col("src"), col("dst")).alias("value")
    )
    text_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("batch_id").text(folder)


def read_edge_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as ``batch_id, position, src, dst``; ``position`` is the 0-based line index within the batch."""
    text_df = spark.read.options(**_TEXT_OPTIONS).text(folder)
    # An empty export has no partition directories, so partition discovery cannot infer the column.
    batch_id_expr = "batch_id" if "batch_id" in text_df.columns else "NULL"
    lines = text_df.selectExpr(*_LINE_COLUMNS, f"bigint({batch_id_expr}) AS batch_id")
    edges = classify_lines(lines).drop("line_text", "status")
    return number_lines(edges, within=["batch_id"]).df.select(
        "batch_id", "position", "src", "dst"
    )
