"""Durable state for a streaming job: Parquet tables, counters, and one commit record per batch.

Spark's keyed state does not suit these jobs: a sample is global, and finding triangles requires a self-join on the
state. Instead, each batch writes its new rows to new Parquet directories (parts), followed by a small commit record
that lists the active parts. A batch that fails before committing leaves the state unchanged, and a committed batch is
never reapplied.

Tables that grow with the graph are bucketed, so joins shuffle only the batch. The tables are scanned but never shuffled.

Layout of a job's directory::

    report/           one JSON line per reported batch, a few hundred per file
    <output>/step=N/  Parquet rows published by commit N; available to external readers
    _state/           tables and commit records
    _checkpoint/      Spark's checkpoint, which tracks source progress
"""

import copy
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tricorne.plans.joins import with_shuffle_join_hint
from tricorne.plans.materialize import Stored, scratch_scope, store, store_with
from tricorne.sources.buckets import BucketLayout
from tricorne.sources.filesystem import Folder
from tricorne.sources.tables import empty_table

_COMMITS = "_state/commits"
# When a table has more parts than this, its newest parts are compacted.
_MAX_PARTS = 32
_REPORT_ROWS_PER_FILE = 256


@dataclass(frozen=True)
class Table:
    """Schema and storage options for a state table.

    If ``key`` is set, writes are upserts on that key. The table is bucketed by ``key`` if set, otherwise by
    ``buckets``. Disable ``compacted`` for tables whose parts are dropped individually.
    """

    schema: str
    key: tuple[str, ...] = ()
    buckets: tuple[str, ...] = ()
    compacted: bool = True


@dataclass
class _Commit:
    settings: dict[str, Any]
    bucket_count: int
    number: int = 0
    batch_id: int | None = None
    counters: dict[str, Any] = field(default_factory=dict)
    # Row counts by table name, then by part.
    parts: dict[str, dict[str, int]] = field(default_factory=dict)
    # Index of the latest report file, and its rows by key.
    report_file: int = 0
    report_rows: dict[str, dict[str, Any]] = field(default_factory=dict)


class JobState:
    """Loads job state from a directory, or initializes empty state. Rejects state created with different settings.

    The bucket count is fixed to the session's ``spark.sql.shuffle.partitions`` on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Table],
        settings: dict[str, Any],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._tables = tables
        self._dropped: set[str] = set()
        self._superseded: set[str] = set()
        commit_files = [
            name for name in self._folder.names(_COMMITS) if name.endswith(".json")
        ]
        self._reported: dict[str, dict[str, Any]] = {}
        self._commit = _Commit(
            settings, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        if commit_files:
            self._commit = _Commit(
                **json.loads(self._folder.read_text(f"{_COMMITS}/{max(commit_files)}"))
            )
        if self._commit.settings != settings:
            raise ValueError(
                f"{path} was started with {self._commit.settings} and cannot resume with {settings}"
            )

    @property
    def is_new(self) -> bool:
        return self._commit.number == 0

    @property
    def batch_id(self) -> int | None:
        """The ID of the batch in progress, or of the last committed batch if none is in progress."""
        return self._commit.batch_id

    @property
    def counters(self) -> dict[str, Any]:
        """Small JSON values that are committed along with the tables."""
        return self._commit.counters

    @contextmanager
    def transaction(self, batch_id: int | None) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it raises."""
        self.flush_report()
        previous_commit = self._commit
        self._commit = copy.deepcopy(previous_commit)
        self._commit.number, self._commit.batch_id = (
            previous_commit.number + 1,
            batch_id,
        )
        self._dropped = {_commit_file_name(previous_commit)}
        try:
            with scratch_scope():
                yield
            for name, spec in self._tables.items():
                if (
                    spec.compacted
                    and len(self._commit.parts.get(name, ())) > _MAX_PARTS
                ):
                    self._merge_newest_parts(name)
            self._folder.write_text(
                _commit_file_name(self._commit), json.dumps(asdict(self._commit))
            )
        except BaseException:
            self._commit = previous_commit
            raise
        self.flush_report()
        # Retain superseded files for one more commit for in-flight readers. Files from earlier runs are not deleted.
        for name in filter(self._folder.owns, self._superseded):
            self._folder.remove(name)
        self._superseded = self._dropped

    def size(self, name: str) -> int:
        """Return a table's stored row count, including superseded versions."""
        return sum(self._commit.parts.get(name, {}).values())

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return (
            self.newest(name, self.versions(name))
            if self._tables[name].key
            else self.versions(name)
        )

    def among(self, name: str, rows: DataFrame, row_count: int) -> DataFrame:
        """Semi-join a bucketed table's ``versions`` with ``rows``, which has at most ``row_count`` rows."""
        join_keys = list(self._buckets(name).key)
        return self.versions(name).join(
            with_shuffle_join_hint(rows.select(*join_keys), row_count),
            join_keys,
            "left_semi",
        )

    def match(self, name: str, rows: DataFrame, row_count: int) -> DataFrame:
        """Left-join ``rows`` (unique by key, at most ``row_count`` rows) to a keyed table's current values."""
        joined = with_shuffle_join_hint(rows, row_count).join(
            self.versions(name), list(self._tables[name].key), "left"
        )
        return self.newest(name, joined.fillna({"_version": 0}))

    def unseen(self, name: str, rows: DataFrame, row_count: int) -> DataFrame:
        """Filter ``rows`` (at most ``row_count`` rows) to those whose key is not in a bucketed table."""
        join_keys = list(self._buckets(name).key)
        existing_keys = self.versions(name).selectExpr(*join_keys, "true AS _is_known")
        # Unlike an anti join, an outer join can use the input rows as the build side and stream the stored table.
        return (
            with_shuffle_join_hint(rows, row_count)
            .join(existing_keys, join_keys, "left")
            .filter("_is_known IS NULL")
            .drop("_is_known")
        )

    def versions(self, name: str) -> DataFrame:
        """Return all stored rows of a table, including superseded versions."""
        return self.read_parts(name, list(self._commit.parts.get(name, ())))

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        """Read the given parts of a table, each identified by the ``name`` of an earlier ``add`` result."""
        spec = self._tables[name]
        bucket_layout = self._buckets(name)
        schema = f"{spec.schema}, _version BIGINT" if spec.key else spec.schema
        if not (parts and bucket_layout.key):
            return self._scan(schema, parts)
        part_names = ",".join(part.rpartition("/")[2] for part in parts)
        return bucket_layout.read(
            self._spark, schema, self._folder.child(f"_state/{name}/{{{part_names}}}")
        )

    def newest(self, name: str, versions: DataFrame) -> DataFrame:
        """Deduplicate ``versions``, keeping the latest version of each key."""
        key_columns = self._tables[name].key
        value_columns = [
            column
            for column in versions.columns
            if column not in (*key_columns, "_version")
        ]
        return versions.groupBy(*key_columns).agg(
            *(
                expr(f"max_by({column}, _version) AS {column}")
                for column in value_columns
            )
        )

    def add(self, name: str, rows: DataFrame, **metrics: str) -> Stored:
        """Append rows to a table, or upsert them if it has a key. Existing parts are not rewritten."""
        if self._tables[name].key:
            rows = rows.selectExpr("*", f"{self._commit.number}L AS _version")
        part = self._folder.reserve(f"_state/{name}/part")
        bucket_layout = self._buckets(name)
        if bucket_layout.key:
            write = partial(bucket_layout.write, compact=True)
            written = store_with(
                write,
                bucket_layout.deal(self._typed(name, rows)),
                self._folder,
                part,
                **metrics,
            )
        else:
            written = store(rows, self._folder, part, **metrics)
        self._commit.parts.setdefault(name, {})[part] = written.rows
        return written

    def replace(self, name: str, rows: DataFrame, **metrics: str) -> Stored:
        """Overwrite a table with the given rows."""
        self.clear(name)
        return self.add(name, rows, **metrics)

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._dropped.update(self._commit.parts.pop(name, ()))

    def drop(self, name: str, part: str) -> None:
        """Drop one part from a table, identified by the ``name`` of an earlier ``add`` result."""
        del self._commit.parts[name][part]
        self._dropped.add(part)

    def publish(self, name: str, rows: DataFrame, **metrics: str) -> Stored:
        """Write this commit's partition of an append-only output. A retry overwrites the partition."""
        return store(
            rows,
            self._folder,
            f"{name}/step={self._commit.number}",
            "overwrite",
            **metrics,
        )

    def read_published(self, name: str) -> DataFrame:
        """Read the rows published to an output, up to and including the current commit."""
        rows = self._scan(
            f"{self._tables[name].schema}, step BIGINT",
            [name] if self._folder.exists(name) else [],
        )
        return rows.filter(col("step") <= self._commit.number).drop("step")

    def write_report(self, row: Mapping[str, Any], key: int | None = None) -> None:
        """Append a report row, or replace the last one if it has the same key. The key defaults to the batch ID.

        The row is flushed to the report files only after it is committed.
        """
        commit = self._commit
        row_key = str(self.batch_id if key is None else key)
        is_full = (
            len(commit.report_rows) >= _REPORT_ROWS_PER_FILE
            and commit.report_rows == self._reported
        )
        if is_full and row_key not in commit.report_rows:
            commit.report_file, commit.report_rows = commit.report_file + 1, {}
        commit.report_rows[row_key] = dict(row)

    def flush_report(self) -> None:
        """Sync the latest report file with the last commit. A crash right after a commit leaves the file stale."""
        if (rows := self._commit.report_rows) != self._reported:
            lines = "".join(f"{json.dumps(row)}\n" for row in rows.values())
            self._folder.write_text(
                f"report/rows_{self._commit.report_file:06d}.json", lines
            )
            self._reported = rows

    def read_report(self, schema: str) -> DataFrame:
        return self._scan(
            schema, ["report"] if self._folder.exists("report") else [], "json"
        )

    def _buckets(self, name: str) -> BucketLayout:
        return BucketLayout(
            self._tables[name].key or self._tables[name].buckets,
            self._commit.bucket_count,
        )

    def _typed(self, name: str, rows: DataFrame) -> DataFrame:
        """Cast the bucket key columns to their declared types, since bucket assignment depends on the type."""
        column_types = dict(
            column.split(maxsplit=1) for column in self._tables[name].schema.split(",")
        )
        return rows.withColumns(
            {
                column: col(column).cast(column_types[column])
                for column in self._buckets(name).key
            }
        )

    def _merge_newest_parts(self, name: str) -> None:
        """Compact the newest parts, stopping at one larger than their total. Large old parts are rarely rewritten."""
        parts_to_merge, total_rows = [], 0
        for part, row_count in reversed(self._commit.parts[name].items()):
            if (
                len(parts_to_merge) >= max(2, _MAX_PARTS // 2)
                and row_count > total_rows
            ):
                break
            parts_to_merge = [*parts_to_merge, part]
            total_rows = total_rows + row_count
        versions = self.read_parts(name, parts_to_merge)
        for part in parts_to_merge:
            self.drop(name, part)
        self.add(
            name, self.newest(name, versions) if self._tables[name].key else versions
        )

    def _scan(
        self, schema: str, relative_paths: list[str], file_format: str = "parquet"
    ) -> DataFrame:
        if not relative_paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).load(
            [self._folder.child(path) for path in relative_paths], file_format
        )


def _commit_file_name(commit: _Commit) -> str:
    return f"{_COMMITS}/{commit.number:012d}.json"
