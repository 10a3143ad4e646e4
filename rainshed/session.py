"""Spark session settings required by the jobs, and session utilities."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache, wraps
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # A JSON object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Forecasts expand to about 20x their compressed size when sorted or grouped, so Spark's default
# partition sizes (below) would require gigabytes of memory per task.
TASK_BYTES = 16 * 2**20
_DEFAULT_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 128 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 64 * 2**20,
}
# Approximate size of shuffle files relative to the same data in Parquet.
_SHUFFLE_GROWTH = 4
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Apply any ``RUNTIME_SETTINGS`` that are not already set on an existing session.

    The settings are not restored, because Spark reads them only when a DataFrame is evaluated.
    """
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def configure_task_size(spark: SparkSession, table_bytes: int) -> None:
    """Configure Spark to process a large table with more tasks rather than larger ones.

    Scans and shuffles target ``TASK_BYTES`` per task, unless Spark's default sizes have been
    overridden. Spark coalesces small shuffle partitions but does not split them for windows or
    aggregations, so the initial partition count is raised to fit the table. The settings are not
    restored.
    """
    if table_bytes <= TASK_BYTES:
        return
    for name, default in _DEFAULT_TASK_BYTES.items():
        if _parse_bytes(spark.conf.get(name)) == default:
            spark.conf.set(name, TASK_BYTES)
    required = math.ceil(table_bytes * _SHUFFLE_GROWTH / TASK_BYTES)
    configured = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if required > int(configured):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the active session. Resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("rainshed")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def once_per_application(func: Callable) -> Callable:
    """Memoize a function per SparkContext, for results that become invalid when Spark restarts."""
    cached_func = cache(lambda _context, *args: func(*args))

    @wraps(func)
    def wrapper(*args: Any) -> Any:
        return cached_func(SparkContext.getOrCreate(), *args)

    return wrapper


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so a small job does not leave the cluster idle."""
    # Each job gets its own copy of the caller's job group and scratch scope.
    thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
