"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    Short actions are dominated by query planning, so overlapping them saves time. All actions have finished by the time
    this returns or raises. They share the caller's job group and scratch scope.
    """
    first, *others = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in others
        ]
        return [first(), *(future.result() for future in futures)]
