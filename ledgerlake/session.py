"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import call
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily and hourly partitions hold too few files to justify one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A run has hundreds of stages and several streams. These settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_RESIZE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    builder = SparkSession.builder.appName("ledgerlake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def splits_of_at_most(spark: SparkSession, split_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at ``split_bytes``.

    The file open cost is scaled proportionally, so a task reads as many small files as before.
    These settings only affect task size, so changing them is safe for concurrent jobs.
    """
    with _RESIZE_LOCK:
        sql_conf = spark._jsparkSession.sessionState().conf()
        max_bytes = sql_conf.filesMaxPartitionBytes()
        open_cost = sql_conf.filesOpenCostInBytes()
        overrides = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": open_cost * split_bytes // max_bytes,
        }
        original_conf = (
            {key: spark.conf.get(key) for key in overrides}
            if max_bytes > split_bytes
            else {}
        )
        for key in original_conf:
            spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        with _RESIZE_LOCK:
            for key, value in original_conf.items():
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool and return the results in input order.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, call, jobs, len(jobs))
