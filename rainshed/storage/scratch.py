"""Intermediate tables in the cluster's shared checkpoint directory.

Staging writes a DataFrame to Parquet and reads it back. This truncates its lineage, tolerates
executor loss, lets several branches reuse one computation, and gives the planner accurate size
statistics for choosing broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from rainshed.errors import RainshedError
from rainshed.storage.location import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RainshedError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rainshed-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, checkpoint_dir: str) -> Location:
    return Location(spark, checkpoint_dir).folder_until_exit("rainshed")


def _current_folder(spark: SparkSession) -> Location:
    return _scope.get() or _session_folder(spark, _checkpoint_dir(spark))


def scratch_location(spark: SparkSession, label: str) -> Location:
    """Return a unique path on shared storage, deleted when the scope or application exits."""
    return _current_folder(spark) / f"{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running jobs do not leak storage."""
    with _current_folder(spark).temporary_folder("scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(rows: DataFrame, label: str, **parquet_options: str) -> DataFrame:
    """Eagerly materialize ``rows`` to scratch space and return a DataFrame over the result."""
    spark = rows.sparkSession
    uri = scratch_location(spark, label).uri
    rows.write.options(**parquet_options).parquet(uri)
    return spark.read.schema(rows.schema).parquet(uri)


def stage_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage the rows and compute the given named aggregates in the same pass."""
    observation = Observation()
    return stage(rows.observe(observation, *metrics), label), observation.get


def stage_counting(
    rows: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage the rows and count those matching ``condition`` (all by default) in the same pass."""
    count_expr = count("*") if condition is None else count_if(condition)
    staged_df, metrics = stage_with_metrics(rows, label, count_expr.alias("rows"))
    return staged_df, metrics["rows"]
