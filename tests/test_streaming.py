"""Tests for streaming jobs with out-of-order data, crashes and reprocessed micro-batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from rainshed.errors import MissingInputError, RainshedError
from rainshed.plans import streams
from rainshed.plans.inputs import Inputs
from rainshed.plans.sql import load_statement
from rainshed.streaming.documents import BronzeStream, SilverStream
from rainshed.streaming.monitor import FeedMonitor
from rainshed.streaming.replay import replay
from rainshed.streaming.slots import CurrentSlots, RiskWindows, ThunderstormAlerts
from tests.awkward import write_edge_case_inputs
from tests.builders import make_archive_row
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_rows,
    table,
)

# For each job: its reference SQL query, its input table, and a filter for the first of two batches.
# Order-dependent jobs get an ordered split mid-run or mid-hour; the others get an unordered split.
CASES = {
    BronzeStream: (
        "stream_bronze_ingest",
        "forecast_files",
        "(run_ts, file_name) < (TIMESTAMP '2026-01-18 04:00:00.7Z' AS run_ts, '1.2' AS file_name)",
    ),
    SilverStream: (
        "stream_silver_forecast",
        "bronze_objects",
        "object_path LIKE '%20260114T%'",
    ),
    CurrentSlots: ("stream_slot_upsert", "forecast_slots", "slot_id % 3 = 0"),
    RiskWindows: ("stream_risk_windows", "forecast_slots", "slot_id % 3 = 0"),
    ThunderstormAlerts: (
        "stream_extreme_alerts",
        "forecast_slots",
        "received_at < TIMESTAMP '2025-12-29 02:15:00Z'",
    ),
    FeedMonitor: (
        "stream_feed_monitor",
        "forecast_slots",
        "received_at < TIMESTAMP '2025-12-29 02:15:00Z' + INTERVAL 20 MINUTES * (copy % 2)",
    ),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark, write_edge_case_inputs(tmp_path_factory.mktemp("streams"), seed=1)
    )


@pytest.mark.parametrize("kind", CASES)
def test_reprocessing_batch_after_crash_is_idempotent(
    inputs, kind, tmp_path, monkeypatch
):
    query_name, source_table, first_batch_filter = CASES[kind]
    lake = inputs.lake(str(tmp_path / "lake"))
    inbox = str(tmp_path / "inbox")
    job = (
        kind(lake, inputs.linked_profiles())
        if kind is ThunderstormAlerts
        else kind(lake)
    )
    source_df = inputs.table(source_table).withColumn(
        "copy", col("_metadata.row_index")
    )

    source_df.filter(first_batch_filter).write.parquet(inbox)
    job.catch_up(inbox)
    assert job.result().count() > 0

    def apply_and_crash(batch_df):
        kind.apply(job, batch_df)
        raise Stopped

    source_df.filter(f"NOT ({first_batch_filter})").write.mode("append").parquet(inbox)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.catch_up(inbox)
    job.catch_up(inbox)

    assert (
        len(list(Path(lake.stream(job.name, "checkpoint").uri).glob("commits/[0-9]*")))
        == 2
    )
    assert_same_rows(job.result(), run_sql(inputs.data_dir, load_statement(query_name)))


@pytest.mark.parametrize("kind", CASES)
def test_interrupted_or_repeated_replay_delivers_rows_exactly_once(
    inputs, kind, lake, monkeypatch
):
    query_name, source_table, _ = CASES[kind]
    inbox = lake.stream(kind.name, "inbox")
    spark = inputs.spark

    def run_replay():
        return getattr(streams, query_name)(spark, inputs.data_dir, lake.root.uri)

    def fail_on_second_batch(job, inbox_dir, catch_up=kind.catch_up):
        if inbox.count_entries("*") > 1:
            raise Stopped
        catch_up(job, inbox_dir)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(kind, "catch_up", fail_on_second_batch)
        run_replay()
    run_replay()
    assert_same_rows(run_replay(), run_sql(inputs.data_dir, load_statement(query_name)))
    delivered_df = spark.read.parquet(inbox.uri, recursiveFileLookup=True)
    assert delivered_df.count() == inputs.table(source_table).count()


def test_feed_monitor_counts_rows_arriving_days_late(spark, lake):
    rows = [
        make_archive_row(1, run=0),
        make_archive_row(2, run=100),
        make_archive_row(3, run=101),
    ]
    replay(FeedMonitor(lake), table(spark, "forecast_slots", rows), "received_at")
    with_late_rows_df = table(
        spark,
        "forecast_slots",
        [*rows, make_archive_row(1, run=0), make_archive_row(4, run=0)],
    )
    hourly_df = replay(FeedMonitor(lake), with_late_rows_df, "received_at")
    assert [row[1:3] for row in collect_sorted_rows(hourly_df)] == [
        (3, 1),
        (1, 0),
        (1, 0),
    ]


def test_backlog_is_batched_by_size_unless_job_requires_ordering(spark, lake, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = CurrentSlots(lake)
    for run in (1, 0):
        batch_df = table(spark, "forecast_slots", [make_archive_row(run, run=run)])
        batch_df.coalesce(1).write.parquet(inbox, "append")
    job.start(inbox, batch_bytes=1).awaitTermination()
    assert (job.batch_number, collect_rows(job.result(), "slot_id")) == (1, [(1,)])
    with pytest.raises(RainshedError, match="in order"):
        BronzeStream(lake).start(inbox, batch_bytes=1)


def test_feed_monitor_distinguishes_slot_ids_across_int64_range(spark, lake):
    slot_ids = [*range(-70, 70), -(2**63), 2**63 - 1, 2**32]
    archive_df = table(
        spark,
        "forecast_slots",
        [make_archive_row(n, t=99.0) for n in slot_ids + slot_ids[::2]],
    )
    original_conf = spark.conf.getAll
    hourly_df = replay(FeedMonitor(lake), archive_df, "received_at")
    assert spark.conf.getAll == original_conf
    assert collect_rows(hourly_df, "repeats", "impossible_rows") == [
        (len(slot_ids[::2]), len(slot_ids))
    ]


def test_missing_inbox_raises(lake, tmp_path):
    with pytest.raises(MissingInputError):
        CurrentSlots(lake).catch_up(str(tmp_path / "absent"))
