"""Tests that a larger slot archive increases the task count rather than the task size."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from rainshed.operators import dedup
from rainshed.plans import dashboard, gold, models, outlooks
from rainshed.schemas import INPUT_TABLES
from rainshed.sources.tables import read_table
from tests.builders import make_archive_row
from tests.support import (
    make_arrow_table,
    get_physical_plan,
    collect_rows,
    write_inputs,
)

VILLAGES, STEPS, RUNS = 40, 20, 2
SLOT_COUNT = VILLAGES * STEPS
ROW_COUNT = SLOT_COUNT * RUNS
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    """Write an archive with few rows, padded to over 60 MB with random visibility text."""
    data_dir = write_inputs(tmp_path_factory.mktemp("large"))
    rng = random.Random(0)
    rows = [
        make_archive_row(
            slot_id,
            adm4=f"1.1.1.{slot_id // STEPS % VILLAGES}",
            step=slot_id % STEPS,
            run=slot_id // SLOT_COUNT,
            vs_text=rng.randbytes(20_000).hex(),
        )
        for slot_id in range(ROW_COUNT)
    ]
    slots_table = make_arrow_table(INPUT_TABLES["forecast_slots"], rows)
    pq.write_table(
        slots_table, Path(data_dir) / "forecast_slots.parquet", 100, compression="none"
    )
    return data_dir


@pytest.fixture
def session(spark):
    """Create an isolated Spark session that defaults to one task per stage."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.minPartitionNum", "1")
    isolated_session.conf.set("spark.sql.shuffle.partitions", "1")
    return isolated_session


@pytest.fixture
def sorts(monkeypatch):
    """Record the input columns and per-partition row counts of each `top_per_key` call."""
    calls, top_per_key = [], dedup.top_per_key

    def spy_top_per_key(df, *args):
        partition_sizes_df = df.groupBy(spark_partition_id()).count()
        calls.append(
            (
                df.columns,
                [size for (size,) in collect_rows(partition_sizes_df, "count")],
            )
        )
        return top_per_key(df, *args)

    monkeypatch.setattr(dedup, "top_per_key", spy_top_per_key)
    return calls


def get_max_task_size(sorts) -> int:
    return max(size for _, partition_sizes in sorts for size in partition_sizes)


def get_shuffle_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*?, (\d+)\)", get_physical_plan(df)
        )
    ]


def test_forecast_revisions_limits_task_size(session, archive_dir, sorts):
    revisions_df = outlooks.forecast_revisions(session, archive_dir)
    assert collect_rows(revisions_df, "versions") == [(RUNS,)] * SLOT_COUNT
    assert get_max_task_size(sorts) <= ROW_COUNT / 3
    assert min(get_shuffle_partition_counts(revisions_df)) >= 12


def test_read_table_preserves_user_configured_max_partition_bytes(session, archive_dir):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "32MB")
    read_table(session, archive_dir, "forecast_slots")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "32MB"


def get_slot_sort_row_counts(sorts) -> list[int]:
    return sorted(
        sum(partition_sizes)
        for columns, partition_sizes in sorts
        if "slot_id" in columns
    )


def test_dashboard_first_load_resolves_village_names_from_slot_subset(
    session, archive_dir, sorts
):
    dashboard_df = dashboard.dashboard_first_load(session, archive_dir)
    assert collect_rows(dashboard_df, "total_prakiraan", "total_wilayah") == [
        (SLOT_COUNT, VILLAGES)
    ]
    assert get_slot_sort_row_counts(sorts) == [VILLAGES * RUNS, ROW_COUNT]
    assert get_max_task_size(sorts) <= ROW_COUNT / 3


def test_gold_export_limits_task_size(session, archive_dir, sorts):
    row_counts = dict(
        collect_rows(gold.gold_export(session, archive_dir), "table_name", "row_count")
    )
    assert (row_counts["fact_forecast"], row_counts["dim_location"]) == (
        SLOT_COUNT,
        VILLAGES,
    )
    assert get_max_task_size(sorts) <= ROW_COUNT / 3


def test_sql_over_gold_limits_task_size_when_building_star_schema(
    session, archive_dir, sorts
):
    daily_counts = collect_rows(
        gold.sql_over_gold(session, archive_dir), "facts", "villages"
    )
    assert sum(fact_count for fact_count, _ in daily_counts) == SLOT_COUNT
    assert {village_count for _, village_count in daily_counts} == {VILLAGES}
    assert get_max_task_size(sorts) <= ROW_COUNT / 3


def test_temperature_revision_model_limits_task_size(session, archive_dir, sorts):
    predictions_df = models.temperature_revision_model(
        session, archive_dir, make_archive_row(0)["datetime"]
    )
    assert collect_rows(predictions_df, "predicted_t") == [(25.0,)] * SLOT_COUNT
    assert get_max_task_size(sorts) <= ROW_COUNT / 3


def test_dim_location_build_sorts_only_earliest_slots(session, archive_dir, sorts):
    location_ids = collect_rows(
        gold.dim_location_build(session, archive_dir), "wilayah_id"
    )
    assert sorted(location_ids) == [(i + 1,) for i in range(VILLAGES)]
    assert get_slot_sort_row_counts(sorts) == [VILLAGES * RUNS]


def test_location_history_sorts_one_row_per_document(session, archive_dir, sorts):
    history_df = gold.location_history(session, archive_dir)
    assert collect_rows(history_df, "period_no", "runs") == [(1, RUNS)] * VILLAGES
    assert get_slot_sort_row_counts(sorts) == [VILLAGES * RUNS]
    assert "Sort" not in get_physical_plan(history_df).rpartition("Exchange")[2]


def test_peak_risk_points_limits_task_size(session, archive_dir, sorts):
    points_df = dashboard.peak_risk_points(session, archive_dir)
    assert collect_rows(points_df, "jumlah_prakiraan") == [(5,)] * VILLAGES
    assert get_slot_sort_row_counts(sorts) == [VILLAGES * RUNS, ROW_COUNT]
    assert get_max_task_size(sorts) <= ROW_COUNT / 3
