"""Run independent Spark actions concurrently, so that small jobs don't leave the cluster underutilised."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in input order.

    All actions finish before any error is raised. They inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
