"""Test incremental updates to layered tables and to the star schema with stable surrogate keys."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation

from rainshed.gold.merge import IncrementalStar
from rainshed.storage import layered
from rainshed.storage.scratch import scratch_location, scratch_scope
from tests.builders import make_archive_row
from tests.support import Stopped, collect_sorted_rows, fail_before_commit, table


def test_layered_table_reads_are_consistent_across_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(layered, "_MOST_LAYERS", 2)
    layered_table = layered.LayeredTable(lake.root / "table", "key")
    expected = {1: [0], 2: [0], 3: [0, 1]}

    def to_rows(values_by_key):
        return sorted(
            (key, value) for key in values_by_key for value in values_by_key[key]
        )

    layered_table.overwrite(table(spark, "key int, value int", to_rows(expected)))
    folder_counts = []
    for change in [{1: [1]}, {1: [2], 2: []}, {4: [3]}, {1: list(range(9))}]:
        keys_df = table(spark, "key int", [(key,) for key in change])
        layered_table.replace(
            keys_df, table(spark, "key int, value int", to_rows(change))
        )
        expected |= change
        assert collect_sorted_rows(layered_table.read()) == to_rows(expected)
        folder_counts.append(len(layered_table.stored.version().folders))
    assert folder_counts == [2, 3, 2, 1]


def test_fact_merge_recovers_from_failure_and_reinserted_fact_keeps_its_id(spark, lake):
    star = IncrementalStar(lake)

    def merge(*rows):
        result = star.merge(table(spark, "forecast_slots", rows))
        return collect_sorted_rows(result.facts, "fact_id", "adm4", "suhu", "action")

    # This slot produces no fact until another slot supplies its local time truncated to the second.
    local_time = make_archive_row(0, step=40)["local_datetime"].replace(microsecond=5)
    merge(
        make_archive_row(1, "b"),
        make_archive_row(2, "c"),
        make_archive_row(3, "d", step=20, local_datetime=local_time),
    )
    second_batch = [
        make_archive_row(4, "a", step=40),
        make_archive_row(5, "b", run=1, t=30),
    ]
    second_batch.append(make_archive_row(6, "c", run=1, weather=7))
    with fail_before_commit(star.ledger), pytest.raises(Stopped):
        merge(*second_batch)

    assert merge(*second_batch) == [
        (1, "b", 30, "updated"),
        (2, "c", 25, "deleted"),
        (3, "a", 25, "inserted"),
        (4, "d", 25, "inserted"),
    ]
    assert collect_sorted_rows(star.facts.read(), "fact_id") == [(1,), (3,), (4,)]
    third_result = merge(
        *second_batch,
        make_archive_row(7, "c", run=2),
        make_archive_row(8, "b", run=-1, t=9)
    )
    assert [row for row in third_result if row[3] != "kept"] == [
        (2, "c", 25, "inserted")
    ]


def test_initial_merge_stages_slots_twice_and_skips_partition_scan(spark, lake):
    star = IncrementalStar(lake)
    batch_df = table(
        spark, "forecast_slots", [make_archive_row(n, step=n) for n in range(20)]
    )
    with scratch_scope(spark), patch.object(
        star.ledger, "partitions_of"
    ) as mock_partitions_of:
        mock_partitions_of.return_value = set()
        assert star.merge(batch_df).counts["inserted"] == 20
        scratch_dir = Path(urlparse(scratch_location(spark, "unused").uri).path).parent
        staged_dfs = [
            spark.read.parquet(str(folder)) for folder in scratch_dir.iterdir()
        ]
        assert sum(df.count() for df in staged_dfs if "weather" in df.columns) == 2 * 20
    mock_partitions_of.assert_not_called()


def test_fact_merge_handles_empty_batches_duplicates_and_nulls(spark, lake):
    star = IncrementalStar(lake)

    def merge(*rows):
        result = star.merge(table(spark, "forecast_slots", rows))
        counts = {name: count for name, count in result.counts.items() if count}
        return collect_sorted_rows(result.facts, "fact_id", "adm4", "action"), counts

    assert merge() == ([], {})
    missing_key_rows = [
        make_archive_row(1, None),
        make_archive_row(2, ""),
        make_archive_row(3, "k", datetime=None),
    ]
    dropped_rows = [
        make_archive_row(4, "a", weather=None),
        make_archive_row(5, "c", local_datetime=None),
    ]
    valid_rows = [
        make_archive_row(6, "b", t=None),
        make_archive_row(6, "b", t=None),
        make_archive_row(None, "d", run_ts=None),
    ]
    assert merge(*missing_key_rows, *dropped_rows, *valid_rows) == (
        [(1, "b", "inserted"), (2, "d", "inserted")],
        {"inserted": 2, "dropped": 2},
    )
    assert merge(
        make_archive_row(7, "b", run=1, weather=None),
        make_archive_row(8, "d", weather=None),
    ) == (
        [(1, "b", "deleted"), (2, "d", "deleted")],
        {"deleted": 2, "dropped": 4},
    )
    assert star.facts.read().isEmpty()
    assert merge(*missing_key_rows) == ([], {})
    assert merge(make_archive_row(9, "b", run=2), make_archive_row(10, "c", run=2)) == (
        [(1, "b", "inserted"), (3, "c", "inserted")],
        {"inserted": 2, "dropped": 2},
    )


def test_changes_are_not_double_counted_when_task_is_observed_twice(spark, lake):
    class DoubleCountingObservation(Observation):
        @property
        def get(self):
            return {**super().get, "entries": 2, "inserted": 2}

    with patch(
        "rainshed.gold.merge.Observation", lambda: DoubleCountingObservation("totals")
    ):
        result = IncrementalStar(lake).merge(
            table(spark, "forecast_slots", [make_archive_row(1)])
        )
    assert result.counts == {"inserted": 1, "updated": 0, "deleted": 0, "dropped": 0}
