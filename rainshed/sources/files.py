"""List and read large numbers of small files on the executors.

Spark's ``binaryFile`` source keeps the whole listing in one process, and silently skips empty
files and names that start with "_" or ".". Ingestion must report those files, so these readers use
Arrow's file systems instead: local or mounted paths, ``s3://``, ``gs://``, ``abfs://`` and
``hdfs://``.
"""

import os
import sys
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    length,
    lit,
    substr,
    substring_index,
)

from rainshed.errors import EmptyInputError, MissingInputError
from rainshed.functions.times import parse_stamp
from rainshed.session import configure
from rainshed.storage.scratch import stage, stage_with_metrics

FORECAST_SUFFIX = ".json"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRY_DDL = "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 128
_BYTES_PER_TASK = 128 * 2**20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 32 * 2**10

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_folder(spark: SparkSession, folder: str, run_ts: datetime) -> DataFrame:
    """Read a folder's forecast files as one run: ``file_name``, ``run_ts`` and ``content``."""
    listing = _list_files(spark, folder, recursive=False)
    forecast_files = listing.filter(col("path").endswith(FORECAST_SUFFIX))
    return _with_content(forecast_files, folder, f"{FORECAST_SUFFIX} files").select(
        col("path").alias("file_name"),
        lit(run_ts).alias("run_ts"),
        col("content").cast("string"),
    )


def scan_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read forecast files in ``{root}/{run stamp}/`` as ``file_name``, ``run_ts`` and ``content``.

    ``content`` preserves each file's exact bytes. Other files, and folders not named with a run
    stamp, are skipped without being read.
    """
    folder = substring_index("path", "/", 1)
    listing = _list_files(spark, root).withColumn("run_ts", parse_stamp(folder))
    forecast_files = listing.filter(
        isnotnull("run_ts") & col("path").endswith(FORECAST_SUFFIX)
    )
    return _with_content(
        forecast_files.drop("run_ts"), root, f"{FORECAST_SUFFIX} files"
    ).select(
        substr("path", length(folder) + 2).alias("file_name"),
        parse_stamp(folder).alias("run_ts"),
        col("content").cast("string"),
    )


def scan_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Read all files in a raw store as a prefixed ``object_path``, ``modified_at`` and ``body``."""
    files = _with_content(_list_files(spark, root), root, "files")
    path = concat(lit(prefix), "path").alias("object_path")
    return files.select(
        path, "modified_at", col("content").cast("string").alias("body")
    )


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``root`` to a file system and a base path with a trailing slash."""
    scheme, separator, rest = str(root).partition(":/")
    if not separator:
        filesystem = fs.LocalFileSystem()
        path = os.path.abspath(root)
    elif scheme == "file":
        filesystem = fs.LocalFileSystem()
        path = "/" + rest.lstrip("/")
    else:
        filesystem, path = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:/{rest}"
        )
    return filesystem, path.rstrip("/") + "/"


def _list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List the root in a single task and, if ``recursive``, list its subfolders in parallel.

    The files are then repartitioned to look up any sizes missing from the listing.
    """
    filesystem, base = open_store(root)
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        raise MissingInputError(f"No folder at {root}")
    parallelism = configure(spark).sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path",
        "true AS is_folder",
        "0L AS size_bytes",
        "timestamp(NULL) AS modified_at",
    )
    entries = entries.mapInArrow(
        partial(_expand_folders, root=root, recursive=False), _ENTRY_DDL
    )
    if recursive:
        repartitioned = entries.repartition(parallelism, "path")
        entries = repartitioned.mapInArrow(
            partial(_expand_folders, root=root, recursive=True), _ENTRY_DDL
        )
    files = entries.filter("NOT is_folder").repartition(parallelism, "path")
    return files.mapInArrow(partial(_fill_file_sizes, root=root), _ENTRY_DDL)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield file rows unchanged and replace each folder row with its entries."""
    filesystem, base = open_store(root)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_ENTRY_SCHEMA)
        for folder in batch["path"].filter(is_folder).to_pylist():
            entries = _walk(filesystem, base + folder, recursive)
            while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield _to_entry_batch(chunk, base)


def _walk(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    for entry in _list_entries(filesystem, folder):
        yield entry
        if recursive and entry.type == fs.FileType.Directory:
            yield from _walk(filesystem, entry.path, recursive)


def _list_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """List local or mounted folders lazily (paths and types only), and others eagerly via Arrow."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            file_type = fs.FileType.Directory if entry.is_dir() else fs.FileType.File
            yield fs.FileInfo(entry.path, file_type)


def _fill_file_sizes(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_store(root)
    for batch in batches:
        if batch["size_bytes"].null_count:
            paths = [base + path for path in batch["path"].to_pylist()]
            yield _to_entry_batch(
                [info for info in filesystem.get_file_info(paths) if info.is_file], base
            )
        else:
            yield batch.cast(_ENTRY_SCHEMA)


def _to_entry_batch(entries: list[fs.FileInfo], base: str) -> pa.RecordBatch:
    columns = [
        [entry.path.removeprefix(base) for entry in entries],
        [entry.type == fs.FileType.Directory for entry in entries],
        [entry.size for entry in entries],
        [entry.mtime for entry in entries],
    ]
    return pa.record_batch(columns, schema=_ENTRY_SCHEMA)


def _with_content(listing: DataFrame, root: str, description: str) -> DataFrame:
    """Read files in roughly balanced partitions and stage them so all steps see the same bytes."""
    cost = F.sum(col("size_bytes") + _OPEN_COST_BYTES).alias("cost")
    listing, metrics = stage_with_metrics(listing, "listing", cost)
    if not metrics["cost"]:
        raise EmptyInputError(f"No {description} under {root}")
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    repartitioned = listing.repartition(
        max(parallelism, metrics["cost"] // _BYTES_PER_TASK), "path"
    )
    files = repartitioned.mapInArrow(
        partial(_read_files, root=root), f"{_ENTRY_DDL}, content binary"
    )
    return stage(files, "files")


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_store(root)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_file(base + path) as file:
            return file.read()

    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            contents = [read_bytes(path) for path in files["path"].to_pylist()]
            yield files.append_column("content", pa.array(contents, pa.binary()))
