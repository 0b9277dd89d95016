"""Deterministic, hash-based random sampling.

Each random value is a hash of a seed and the row's key columns. Unlike ``rand()`` or ``DataFrame.sample``, it does not
depend on partitioning or row order, so a task retried after an executor failure selects the same rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42
PRIORITY_BITS = 60
PRIORITY_RANGE = 1 << PRIORITY_BITS


def priority(seed: int | Column, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed integer in ``[0, PRIORITY_RANGE)``."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), *key_cols), 64 - PRIORITY_BITS
    )


def portable_priority(seed: int | Column, *key_cols: Column | str) -> Column:
    """Return a slower ``priority`` that any engine can reproduce: the first 15 hex digits of ``md5(seed:id:id)``."""
    digest = md5(concat_ws(":", lit(seed), *key_cols))
    return conv(substring(digest, 1, PRIORITY_BITS // 4), 16, 10).cast("bigint")


def bernoulli_trial(
    probability: float | Column, seed: int | Column, *key_cols: Column | str
) -> Column:
    """Return a column that is true with the given probability, and always true if the probability is 1."""
    return priority(seed, *key_cols) < (lit(probability) * float(PRIORITY_RANGE)).cast(
        "bigint"
    )
