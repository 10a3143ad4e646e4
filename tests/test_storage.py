"""Tests for table versioning, catalog registration and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from rainshed.errors import MissingInputError, RainshedError, WriteConflictError
from rainshed.session import run_concurrently
from rainshed.storage.catalog import register_table
from rainshed.storage.location import Location
from rainshed.storage.scratch import (
    scratch_location,
    scratch_scope,
    stage,
    stage_counting,
)
from tests.support import collect_sorted_rows


def test_overwrite_preserves_previous_version_data_and_schema(spark, lake):
    table = lake.table("t")
    first_version = table.overwrite(spark.range(3))
    snapshot_df = table.read()
    second_version = table.overwrite(spark.range(1).selectExpr("'a' AS name", "id"))

    assert [(v.number, v.rows) for v in (first_version, second_version)] == [
        (0, 3),
        (1, 1),
    ]
    assert collect_sorted_rows(table.read()) == [("a", 0)]
    assert collect_sorted_rows(table.read(columns=["name"])) == [("a",)]
    assert (
        collect_sorted_rows(table.read(0))
        == collect_sorted_rows(snapshot_df)
        == [(0,), (1,), (2,)]
    )


def test_uncommitted_writes_are_invisible_and_do_not_block_later_writes(spark, lake):
    table = lake.table("t")
    table.overwrite(spark.range(1))
    uncommitted_draft = table.draft(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(9).filter("assert_true(id < 8) IS NULL"))

    assert table.read().count() == 1
    assert table.overwrite(spark.range(3)).number == 1
    with pytest.raises(WriteConflictError):
        table.commit(uncommitted_draft)
    assert table.read().count() == 3


def test_reading_missing_table_or_version_raises(spark, lake):
    table = lake.table("t")
    with pytest.raises(MissingInputError):
        table.read()
    table.overwrite(spark.range(0))
    assert table.read().columns == ["id"]
    with pytest.raises(MissingInputError):
        table.read(1)


def test_partitions_are_read_and_replaced_independently(spark, lake):
    table = lake.table("t", col("id") % 3)
    table.overwrite(spark.range(6), owner="first")
    untouched_files = table.read(partitions=["2"]).inputFiles()

    table.replace_partitions(spark.range(9, 10))
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (4,), (5,), (9,)]
    table.replace_partitions(spark.range(0), ["1"])
    table.append(spark.range(12, 13))

    assert collect_sorted_rows(table.read()) == [(2,), (5,), (9,), (12,)]
    assert collect_sorted_rows(table.read_added_after(0)) == [(9,), (12,)]
    assert table.read(partitions=["2"]).inputFiles() == untouched_files
    assert table.properties() == {"owner": "first"}


def test_reregistering_table_preserves_previous_files(spark, lake):
    for row_count in (2, 3):
        location = lake.root / f"rows-{row_count}"
        spark.range(row_count).write.parquet(location.uri)
        register_table("renamed", location, spark.range(0).schema)
        assert spark.table("renamed").count() == row_count
    assert spark.read.parquet((lake.root / "rows-2").uri).count() == 2


def test_register_table_resolves_relative_path_to_write_location(spark, tmp_path):
    location = Location(spark, os.path.relpath(tmp_path / "rows with spaces"))
    spark.range(2).write.parquet(location.uri)
    register_table("relative", location, spark.range(0).schema)
    assert spark.table("relative").count() == 2


def test_register_table_does_not_replace_managed_table(spark, lake):
    spark.sql(f"CREATE DATABASE others LOCATION '{(lake.root / 'others').uri}'")
    spark.range(2).write.saveAsTable("others.precious")
    with pytest.raises(WriteConflictError):
        register_table(
            "others.precious", lake.root / "elsewhere", spark.range(0).schema
        )
    assert spark.table("others.precious").count() == 2


def test_rows_are_staged_in_checkpoint_dir(spark):
    staged_df, odd_count = stage_counting(spark.range(5), "numbers", col("id") % 2 == 1)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert odd_count == 2
    assert all(Path(checkpoint_dir).name in file for file in staged_df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_locations(spark):
    unscoped_df = stage(spark.range(1), "numbers")
    with scratch_scope(spark):
        (scoped_location,) = run_concurrently(
            spark, lambda: scratch_location(spark, "folder")
        )
        scoped_location.make_folder()
    assert not scoped_location.exists()
    assert unscoped_df.count() == 1


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RainshedError, match="spark.checkpoint.dir"):
        scratch_location(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")


def test_export_resolves_to_highest_version_and_ignores_unrelated_entries(spark, lake):
    with pytest.raises(MissingInputError):
        lake.export("t")
    for name in ("000007", "2026-notes"):
        (lake.root / f"export/t/{name}").make_folder()
    with lake.next_export("t") as location:
        spark.range(2).write.parquet(location.uri)
        assert lake.export("t") == lake.root / "export/t/000007"

    assert (lake.root / "export/t").entry_names("*") == [
        "000007",
        "000008",
        "2026-notes",
    ]
    assert collect_sorted_rows(spark.read.parquet(lake.export("t").uri)) == [(0,), (1,)]
