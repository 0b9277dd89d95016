"""Bucketed Parquet directories, which can be joined and aggregated on the bucket key without a shuffle.

Spark only reads bucketing metadata from the catalog, so each read or write registers an external table and drops it
once it has been resolved. Dropping the table does not delete the data files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing spec with ``count`` buckets, hash-partitioned by ``key``."""

    key: Sequence[str]
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that a write produces one file per bucket."""
        return rows.repartition(self.count, *self.key)

    def write(self, rows: DataFrame, path: str, compact: bool = False) -> None:
        """Write bucketed Parquet. ``compact`` sorts by key and uses zstd, roughly halving the size of an ID table."""
        with self._declared(
            rows.sparkSession, rows.schema.toNullable().toDDL(), path, compact
        ) as table_name:
            rows.write.insertInto(table_name)

    def read(self, spark: SparkSession, schema: str, path_glob: str) -> DataFrame:
        """Read all bucketed directories that match ``path_glob``."""
        with self._declared(spark, schema, path_glob) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _declared(
        self, spark: SparkSession, schema: str, path: str, compact: bool = False
    ) -> Iterator[str]:
        table_name = f"spark_catalog.default.tricorne_{uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        key_columns = ", ".join(self.key)
        codec_option, sort_clause = (
            (", compression 'zstd'", f" SORTED BY ({key_columns})")
            if compact
            else ("", "")
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS ('parquet.enable.dictionary' false{codec_option})"
            f" CLUSTERED BY ({key_columns}){sort_clause} INTO {self.count} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
