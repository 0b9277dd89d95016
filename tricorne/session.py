"""SparkSession factory with tuned defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming and iterative jobs rerun the same few dozen small stages, so per-stage and per-plan overhead matters.
TUNING_CONFIG = {
    # With the default of 100 entries, every batch would recompile its generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Edge rows compress to a few bytes, so even a small shuffle or file benefits from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Every sort and aggregation starts by zeroing a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit`` or ``config``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**TUNING_CONFIG, **(config or {})})
        .getOrCreate()
    )
