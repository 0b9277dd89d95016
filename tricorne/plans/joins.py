"""Skew-safe equi-joins that stay balanced when one key holds a large share of the rows.

A side is broadcast only if upper bounds on its row count and row width are known and small. Otherwise both sides are
shuffled and each hot key is salted: its rows on the skewed side are distributed across the salt values, and its rows
on the other side are replicated for each. Adaptive query execution cannot be relied on for this, because it does not
optimize a skewed join when an aggregation before or after it shares the partitioning.

Which keys count as hot affects only the balance of a join, never its result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tricorne.plans.materialize import materialize

BROADCAST_ROWS_SETTING = "spark.tricorne.broadcastRows"
BROADCAST_BYTES_SETTING = "spark.sql.autoBroadcastJoinThreshold"
HOT_KEY_ROWS_SETTING = "spark.tricorne.hotKeyRows"
TASK_ROWS_SETTING = "spark.tricorne.taskRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
# Used when the session sets no threshold. Spark's own default is lower because it relies on size estimates.
DEFAULT_BROADCAST_BYTES = "64m"
DEFAULT_HOT_KEY_ROWS = 50_000
DEFAULT_TASK_ROWS = 500_000

# Caps the broadcast list of hot keys. Any key left off the list holds less than 1/50,000 of the rows.
_MAX_HOT_KEYS = 50_000
_MAX_PARTS = 10_000
# Hot keys are detected on a sample that contains about this many rows per salt bucket.
_PROBES_PER_PART = 200
# In a many-to-many join, a task emits the cross product of two salt buckets, so buckets shrink by this factor.
_MANY_TO_MANY_SHRINK = 25
# Caps the Bloom filter broadcast by ``prefilter_by_keys``. With ten million keys, the false positive rate is about 5%.
_MAX_FILTER_WORDS = 1 << 20
# A hash join cannot spill, so it is chosen only if the build side has at most this many rows per partition.
_MAX_HASHED_ROWS = 2_000_000
# Fewer rows than this do not justify the overhead of a separate task.
_MIN_TASK_ROWS = 20_000
# Row count bounds can be very loose. Beyond this many tasks per core, tasks grow in size instead of in number.
_MAX_TASKS_PER_CORE = 64
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType, VariantType)


def fits_broadcast(table: DataFrame, rows: int | None) -> bool:
    """Return whether a table of at most ``rows`` rows is small enough to broadcast.

    Always false if the row count is unknown, or if a string, binary or nested column lacks a ``with_size_bound``.
    """
    spark = table.sparkSession
    if rows is None or rows > int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return False
    row_bytes = sum(map(_max_field_bytes, table.schema))
    return max(rows, 1) * row_bytes <= _parse_bytes(
        spark.conf.get(BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES)
    )


def has_fixed_width(table: DataFrame) -> bool:
    return not any(
        isinstance(field.dataType, _VARIABLE_WIDTH) for field in table.schema
    )


def with_size_bound(column: Column, name: str, max_bytes: int) -> Column:
    """Alias a variable-width column and declare an upper bound on its mean size, so that its table can be broadcast."""
    return column.alias(name, metadata={"max_bytes": max_bytes})


def with_join_hint(df: DataFrame, rows: int | None) -> DataFrame:
    """Hint the cheapest join that the size of a non-skewed side allows: broadcast, shuffle hash or sort-merge."""
    return (
        broadcast(df) if fits_broadcast(df, rows) else with_shuffle_join_hint(df, rows)
    )


def with_shuffle_join_hint(df: DataFrame, rows: int | None) -> DataFrame:
    """Hint a shuffle hash or sort-merge join, depending on size.

    Use instead of ``with_join_hint`` when the other side is already partitioned by the join key, so that a broadcast
    gains nothing.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if rows is not None and rows <= partitions * _MAX_HASHED_ROWS
        else "merge"
    )


def task_count(spark: SparkSession, rows: int, load: float | None = None) -> int:
    """Return enough tasks to use the available cores and keep each task's share of ``rows`` within the row limit.

    For rows stored in a denser format, ``load`` is their memory footprint as an equivalent number of ordinary rows.
    """
    cores = spark.sparkContext.defaultParallelism
    required_tasks = math.ceil(
        (rows if load is None else load) / max_rows_per_task(spark)
    )
    if required_tasks > cores:
        return min(math.ceil(required_tasks / cores), _MAX_TASKS_PER_CORE) * cores
    return max(1, required_tasks, min(cores, rows // _MIN_TASK_ROWS))


def repartition_by_key(df: DataFrame, rows: int | None, *key: str) -> DataFrame:
    """Repartition at most ``rows`` rows by a non-skewed key, so that partition size does not grow with the table.

    An aggregation by that key then runs in memory after the shuffle. A table of unknown size is returned unchanged.
    """
    return (
        df if rows is None else df.repartition(task_count(df.sparkSession, rows), *key)
    )


def aggregate_high_cardinality(
    df: DataFrame, rows: int | None, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate at most ``rows`` rows by a mostly unique key, returning one row per key.

    Map-side aggregation of such rows saves nothing and needs memory for a whole input split. It is therefore used only
    for the few hot keys that would fill a task; all other rows go through ``repartition_by_key`` first.
    """

    def aggregate(part: DataFrame) -> DataFrame:
        return (
            part.groupBy(*key).agg(*aggregates)
            if aggregates
            else part.select(*key).distinct()
        )

    rows_per_task = max_rows_per_task(df.sparkSession)
    if rows is None or rows <= 2 * rows_per_task:
        return aggregate(df)
    fraction = min(1.0, _PROBES_PER_PART / rows_per_task)
    sampled_counts = df.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    hot_keys = materialize(
        sampled_counts.filter(f"count > {fraction * rows_per_task}").drop("count")
    )
    if not hot_keys.rows:
        return aggregate(repartition_by_key(df, rows, *key))
    non_skewed_df, skewed_df = (
        df.join(broadcast(hot_keys.df), list(key), how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate(repartition_by_key(non_skewed_df, rows, *key)).unionByName(
        aggregate(skewed_df)
    )


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows with the same key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_values(rows: DataFrame, column: str) -> list:
    """Return a capped list of a fixed-width column's values whose estimated row count reaches ``hot_key_threshold``."""
    threshold = hot_key_threshold(rows.sparkSession)
    return [
        row[0]
        for row in _find_hot_keys(
            _estimate_key_counts(rows, [column], threshold), [column], threshold
        ).collect()
    ]


def refine_row_bound(df: DataFrame, upper_bound: int) -> tuple[DataFrame, int]:
    """Return the table and a row count bound, materializing and counting it if the bound is too loose to broadcast."""
    if fits_broadcast(df, upper_bound):
        return df, upper_bound
    materialized = materialize(df)
    return materialized.df, materialized.rows


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key_count: int, *choices: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows that match none of at most ``key_count`` keys, during the scan and without shuffling them.

    A row matches if any of the column sets in ``choices`` equals a row of ``keys``; the default is the columns of
    ``keys``. Only a Bloom filter of bounded size is broadcast, so any number of keys is supported. False positives
    increase as the keys outgrow the filter, so callers must follow with an exact join.
    """
    choices, word_count, types = (
        choices or [keys.columns],
        min(max(key_count, 1), _MAX_FILTER_WORDS),
        dict(rows.dtypes),
    )

    def build_bloom_exprs(columns: Sequence[str]) -> tuple[str, str]:
        """Return SQL expressions for a key's word index in the Bloom filter and its bit mask within that word."""
        hash_expr = f"xxhash64({', '.join(columns)})"
        bit_mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
        return f"pmod({hash_expr}, {word_count})", f"({bit_mask})"

    word_index, bit_mask = build_bloom_exprs(
        [
            f"CAST({key} AS {types[column]})"
            for key, column in zip(keys.columns, choices[0])
        ]
    )
    bloom_filter = broadcast(
        keys.groupBy(F.expr(word_index)).agg(F.expr(f"bit_or({bit_mask})"))
    )
    joined, predicates = rows, []
    for i, (word_index, bit_mask) in enumerate(map(build_bloom_exprs, choices)):
        joined = joined.join(
            bloom_filter.toDF(f"_word{i}", f"_set{i}"),
            F.expr(f"_word{i} = {word_index}"),
            "left",
        )
        predicates.append(f"{bit_mask} & ~_set{i} = 0")
    return joined.filter(" OR ".join(predicates)).select(*rows.columns)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    table_size: int | None = None,
    rows_size: int | None = None,
    key_counts: DataFrame | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join distinct, possibly skewed ``rows`` to a lookup ``table`` that is unique on the join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The sizes are upper bounds on row counts.

    Detecting hot keys takes an extra scan of ``rows``. Pass ``probe`` to scan a cheaper table with the same keys
    instead, or ``key_counts`` (the key columns and ``count``) to skip the scan if the frequencies are already known.
    """
    spark, on = rows.sparkSession, list(on)
    if (
        how == "inner"
        and _is_smaller(rows_size, table_size)
        and fits_broadcast(rows, rows_size)
    ):
        return broadcast(rows).join(table, on)
    if fits_broadcast(table, table_size):
        return rows.join(broadcast(table), on, how)
    rows_per_salt = hot_key_threshold(spark)
    if key_counts is None:
        key_counts = _estimate_key_counts(
            rows if probe is None else probe, on, rows_per_salt
        )
    hot_keys = _find_hot_keys(key_counts, on, rows_per_salt)
    salted = _salt_rows(rows, hot_keys, on, "_part")
    replicated = _copy(table, hot_keys, on, "_part")
    return salted.join(
        with_shuffle_join_hint(replicated, table_size), [*on, "_part"], how
    ).drop("_part")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_size: int | None = None,
) -> DataFrame:
    """Inner-join two tables of distinct rows, where the join key may be skewed on either or both sides."""
    spark, on = left.sparkSession, list(on)
    if fits_broadcast(left, left_size):
        return broadcast(left).join(right, on)
    rows_per_salt = max(2, hot_key_threshold(spark) // _MANY_TO_MANY_SHRINK)
    hot_left, hot_right = (
        _find_hot_keys(_estimate_key_counts(side, on, rows_per_salt), on, rows_per_salt)
        for side in (left, right)
    )
    left = _copy(
        _salt_rows(left, hot_left, on, "_left_part"), hot_right, on, "_right_part"
    )
    right = _copy(
        _salt_rows(right, hot_right, on, "_right_part"), hot_left, on, "_left_part"
    )
    salt_columns = ["_left_part", "_right_part"]
    return (
        with_shuffle_join_hint(left, left_size)
        .join(right, [*on, *salt_columns])
        .drop(*salt_columns)
    )


def _max_field_bytes(field: StructField) -> float:
    return 8 + (
        field.metadata.get("max_bytes", math.inf)
        if isinstance(field.dataType, _VARIABLE_WIDTH)
        else 0
    )


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``-1``, ``256k`` or ``10MB``, into bytes."""
    size = size.strip().lower().removesuffix("b")
    power = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if power else size) * 1024**power


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single task should hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _is_smaller(size: int | None, other: int | None) -> bool:
    return size is not None and (other is None or size < other)


def _estimate_key_counts(
    rows: DataFrame, on: list[str], rows_per_salt: int
) -> DataFrame:
    stride = max(1, rows_per_salt // _PROBES_PER_PART)
    sampled = rows.filter(f"pmod(hash(*), {stride}) = 0")
    return sampled.groupBy(*on).agg(F.expr(f"count(*) * {stride} AS count"))


def _find_hot_keys(
    key_counts: DataFrame, on: list[str], rows_per_salt: int
) -> DataFrame:
    top_keys = (
        key_counts.filter(f"count >= {rows_per_salt}")
        .orderBy(desc("count"), *on)
        .limit(_MAX_HOT_KEYS)
    )
    salt_count_expr = f"least(count div {rows_per_salt} + 1, {_MAX_PARTS}) AS _parts"
    key_exprs = [
        f"{expr} AS _hot_{name}"
        for name, expr in _compact_key_exprs(key_counts, on).items()
    ]
    hot_keys = top_keys.selectExpr(*key_exprs, salt_count_expr)
    if not has_fixed_width(key_counts.select(*on)):
        hot_keys = hot_keys.groupBy(*hot_keys.columns[:-1]).agg(
            F.expr("max(_parts) AS _parts")
        )
    return hot_keys


def _compact_key_exprs(rows: DataFrame, on: list[str]) -> dict[str, str]:
    """Map each key column to its expression in the hot key list, hashing variable-width columns to bound their size."""
    schema = rows.schema
    return {
        name: (
            f"xxhash64({name})"
            if isinstance(schema[name].dataType, _VARIABLE_WIDTH)
            else name
        )
        for name in on
    }


def _with_salt_counts(rows: DataFrame, hot: DataFrame, on: list[str]) -> DataFrame:
    join_condition = " AND ".join(
        f"{expr} = _hot_{name}" for name, expr in _compact_key_exprs(rows, on).items()
    )
    return rows.join(broadcast(hot), F.expr(join_condition), "left")


def _salt_rows(rows: DataFrame, hot: DataFrame, on: list[str], part: str) -> DataFrame:
    salt_expr = f"if(_parts IS NULL, 0, pmod(xxhash64({', '.join(rows.columns)}), _parts)) AS {part}"
    return _with_salt_counts(rows, hot, on).selectExpr(*rows.columns, salt_expr)


def _copy(rows: DataFrame, hot: DataFrame, on: list[str], part: str) -> DataFrame:
    all_salts_expr = f"explode(sequence(0L, coalesce(_parts, 1) - 1)) AS {part}"
    return _with_salt_counts(rows, hot, on).selectExpr(*rows.columns, all_salts_expr)
