"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, job: Callable, arguments: Sequence) -> None:
    """Run ``job`` once per argument in parallel threads to use otherwise idle cores.

    The jobs must write to different tables. All jobs finish before any failure is raised.
    """
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
    for future in futures:
        future.result()
