"""Ingestion and validation of edge-list text, with summary counts that cover every input line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tricorne.functions.columns import aliased_exprs
from tricorne.functions.text import EDGE_STATUS, MALFORMED_STATUSES, is_strict_edge
from tricorne.plans.concurrency import run_concurrently
from tricorne.plans.joins import lookup_join
from tricorne.plans.materialize import materialize
from tricorne.sources.edge_list import classify_lines
from tricorne.sources.tables import parquet_writer


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is not an edge, a comment or blank."""


def ingest_edge_list(
    lines: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Ingest ``line_no, line_text`` rows and return ``status, line_count, first_line_no`` for each status present.

    Edges are written to ``<output_path>/edges`` and malformed lines to ``<output_path>/quarantine``; a rerun overwrites
    both. In strict mode, any malformed line raises ``MalformedLineError`` before either is written.
    """
    is_malformed = f"status IN {MALFORMED_STATUSES}"
    malformed_text = f"if({is_malformed}, line_text, NULL) AS text"
    classified = materialize(
        classify_lines(lines).selectExpr(
            "line_no", "src", "dst", "status", malformed_text
        ),
        malformed=f"count_if({is_malformed})",
        first_malformed=f"min(if({is_malformed}, line_no, NULL))",
    )
    if strict and (malformed_count := classified.metrics["malformed"]):
        raise MalformedLineError(
            f"{malformed_count} malformed lines, the first at line {classified.metrics['first_malformed']}"
        )
    df = classified.df
    edge_writer = parquet_writer(
        df.filter(col("status") == EDGE_STATUS).select("line_no", "src", "dst")
    ).mode("overwrite")
    quarantine_writer = parquet_writer(
        df.filter(is_malformed).select("line_no", "text", "status")
    ).mode("overwrite")
    run_concurrently(
        lines.sparkSession,
        lambda: edge_writer.save(f"{output_path}/edges"),
        lambda: quarantine_writer.save(f"{output_path}/quarantine"),
    )
    return df.groupBy("status").agg(
        expr("count(*) AS line_count"), expr("min(line_no) AS first_line_no")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate ``file_name, line_id, line_text`` rows against the strict format, where every line must be an edge.

    Returns ``file_name, line_count, bad_lines, first_bad_line, passes``. ``first_bad_line`` is the 1-based line number
    within the file, computed by counting lines up to the first invalid one to avoid a sort.
    """
    is_valid = is_strict_edge(col("line_text"), col("src"), col("dst"))
    validated = classify_lines(lines).select(
        "file_name", "line_id", (~is_valid).alias("is_bad")
    )
    file_stats = materialize(
        validated.groupBy("file_name").agg(
            expr("count(*) AS count"),
            expr("count_if(is_bad) AS bad_lines"),
            expr("min(if(is_bad, line_id, NULL)) AS first_bad_id"),
        )
    )
    line_ids = lines.select("file_name", "line_id")
    return (
        lookup_join(
            line_ids,
            file_stats.df,
            ["file_name"],
            table_size=file_stats.rows,
            key_counts=file_stats.df,
        )
        .groupBy("file_name", col("count").alias("line_count"), "bad_lines")
        .agg(
            *aliased_exprs(
                first_bad_line="nullif(count_if(line_id <= first_bad_id), 0)",
                passes="bad_lines = 0",
            )
        )
    )
