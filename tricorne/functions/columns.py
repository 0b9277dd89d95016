"""Helpers for aliasing SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, e.g. ``df.agg(*aliased_exprs(copies="count(*)"))``."""
    return [expr(f"{sql} AS {alias}") for alias, sql in expressions.items()]
