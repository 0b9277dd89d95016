"""Arithmetic on UTC ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, unix_micros

MICROS_PER_SECOND = 1_000_000

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - expr(_EPOCH_SQL), expr("INTERVAL '0.000001' SECOND")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(_EPOCH_SQL) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        timestamp
    )


def interval_number(timestamp: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned, end-exclusive interval of the given length that contains a timestamp."""
    micros = epoch_micros(timestamp)
    interval_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def interval_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the interval with the given ``interval_number``."""
    return expr(_EPOCH_SQL) + expr(f"INTERVAL '{seconds}' SECOND") * index
