"""Test publishing, merging and linking the Silver tables."""

import json

import pytest

from rainshed.bronze.snapshots import get_latest_snapshots, select_snapshots
from rainshed.silver.cleaning import clean_flattened
from rainshed.silver.documents import flatten_snapshots
from rainshed.silver.matching import link_profiles
from rainshed.silver.merge import IncrementalForecasts
from tests.builders import make_forecast_document, landed, pull, make_slot, stored
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_rows,
    collect_sorted_rows,
    fail_before_commit,
    table,
)

PROFILES_SCHEMA = (
    "entity_id string, nama_wilayah string, kecamatan string, lat double, lon double"
)
MASTER_SCHEMA = "adm4 string, village string, district string, lat double, lon double"
# Synthetic test data: a truncated JSON body.
TRUNCATED_DOCUMENT = make_forecast_document("a")[:40]


def snapshots(spark, *objects):
    return select_snapshots(table(spark, "bronze_objects", objects))


def test_out_of_order_merges_match_full_rebuild(spark, lake):
    def make_forecast(key, day, village, *steps):
        return stored(
            key,
            day,
            make_forecast_document(
                village, *[make_slot(step, t=day) for step in steps]
            ),
        )

    batches = [
        [
            make_forecast("a", 12, "a", 0, 1),
            make_forecast("twin", 11, "a", 1, 2),
            make_forecast("b", 12, "b", 0),
        ],
        [
            make_forecast("a", 13, "a", 0, 3),
            stored("b", 14, TRUNCATED_DOCUMENT),
            make_forecast("c", 12, "c", 0),
        ],
        [make_forecast("b", 13, "b", 5), make_forecast("c", 15, "moved", 0)],
    ]
    silver = IncrementalForecasts(lake)
    assert [silver.merge(snapshots(spark, *batch)) for batch in batches] == [3, 3, 1]

    all_snapshots_df = snapshots(spark, *[row for batch in batches for row in batch])
    rebuilt_df = clean_flattened(
        flatten_snapshots(get_latest_snapshots(all_snapshots_df))
    )
    assert_same_rows(silver.forecasts.read(), rebuilt_df)
    assert collect_sorted_rows(rebuilt_df, "adm4", "t") == [
        *[("a", 11)] * 2,
        *[("a", 13)] * 2,
        ("moved", 15),
    ]
    assert collect_rows(silver.unreadable(), "object_path") == [(batches[1][1][0],)]
    assert silver.merge(all_snapshots_df) == 0
    assert silver.forecasts.stored.versions() == range(3)


@pytest.mark.parametrize("unsaved", ["forecasts", "documents"])
def test_merge_recovers_from_failure_and_leaves_other_villages_unchanged(
    spark, lake, unsaved
):
    silver = IncrementalForecasts(lake)
    silver.merge(
        snapshots(
            spark,
            stored("a", 12, make_forecast_document("a")),
            stored("b", 12, make_forecast_document("b")),
        )
    )
    before_df = silver.forecasts.read()
    update_df = snapshots(
        spark, stored("a", 13, make_forecast_document("a", make_slot(t=30)))
    )
    with fail_before_commit(getattr(silver, unsaved).stored), pytest.raises(Stopped):
        silver.merge(update_df)
    assert collect_sorted_rows(before_df, "adm4", "t") == [("a", 25), ("b", 25)]

    IncrementalForecasts(lake).merge(update_df)
    assert collect_sorted_rows(silver.forecasts.read(), "adm4", "t") == [
        ("a", 30),
        ("b", 25),
    ]
    assert set(before_df.inputFiles()) & set(silver.forecasts.read().inputFiles())


def test_link_profiles_prefers_name_match_over_distance(spark):
    master = [
        ("1", "sari", "hulu", 10.0, 10.0),
        *[("3", "baru", "hulu", 1.0, 0.0), ("2", "baru", "hulu", -1.0, 0.0)],
        *[("4", "lama", "hulu", None, None), ("5", "lama", "hulu", 0.0, None)],
        ("6", "dekat", "hilir", 0.01, 0.0),
    ]
    profiles = [
        ("a", " SARI\xa0", "Hulu", 0.0, 0.0),
        *[("b", "Baru", "Hulu", 0.0, 0.0), ("c", "Baru", "Hulu", 0.1, 0.0)],
        ("d", "Baru", "Hulu", 0.0, None),
        ("e", "Lama", "Hulu", 0.0, 0.0),
        ("f", None, None, 5.0, 5.0),
    ]
    linked_df = link_profiles(
        table(spark, PROFILES_SCHEMA, profiles), table(spark, MASTER_SCHEMA, master)
    )
    assert collect_sorted_rows(linked_df, "entity_id", "adm4", "match_method") == [
        ("a", "1", "exact"),
        ("b", "2", "exact_coord"),
        ("c", "3", "exact_coord"),
        ("d", None, "unmatched"),
        ("e", "6", "coord"),
        ("f", None, "unmatched"),
    ]


def test_link_profiles_distinguishes_empty_master_from_missing_master(spark):
    profiles_df = table(spark, PROFILES_SCHEMA, [("a", "Sari", "Hulu", 0.0, 0.0)])
    for master_df, expected_method in [
        (None, "skipped"),
        (table(spark, MASTER_SCHEMA, []), "no_master"),
    ]:
        assert collect_rows(
            link_profiles(profiles_df, master_df), "adm4", "match_method"
        ) == [(None, expected_method)]
