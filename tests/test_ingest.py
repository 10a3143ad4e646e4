"""Test forecast file and profile pull ingestion, including recovery from each failure point."""

import hashlib
import json
import shutil
from pathlib import Path

import pytest

from rainshed.bronze import registry
from rainshed.bronze.audits import detect_document_changes
from rainshed.bronze.extract import Territory, to_pull_bindings, extract_profiles
from rainshed.bronze.ingest import ForecastIngest, with_lineage
from rainshed.bronze.profiles import ProfileIngest, read_latest_pull
from rainshed.bronze.snapshots import compact_objects, read_latest_snapshots
from rainshed.errors import EmptyInputError
from rainshed.plans import bronze
from rainshed.silver.profiles import merge_profiles
from tests.builders import landed, pull, stored
from tests.support import (
    Stopped,
    collect_rows,
    collect_sorted_rows,
    fail_before_commit,
    table,
    utc,
    write_inputs,
)

# The truncated and empty files are synthetic test data.
FILES = [
    *(
        landed("a", 18, '{"v": 1}'),
        landed("a", 19, '{"v": 2}'),
        landed("a", 20, '{"v": 1}'),
    ),
    *(landed("b", 18, "[0]"), landed("b", 19, '{"v": '), landed("b", 20, "[0]")),
    landed("c", 20, ""),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "unsaved", ["forecast_snapshots", "file_log", "registry", "run_manifests"]
)
def test_ingest_restarts_without_data_loss_or_duplicates(spark, lake, unsaved):
    seed_entries = [("fetch", "a", "x"), ("forecast", "b", md5("[0]"))]
    registry.seed_registry(lake, table(spark, "checksum_registry", seed_entries))
    files_df = table(spark, "forecast_files", FILES)
    with fail_before_commit(getattr(lake, unsaved)), pytest.raises(Stopped):
        ForecastIngest(lake).run(files_df)
    ForecastIngest(lake).run(files_df)

    assert collect_sorted_rows(lake.forecast_snapshots.read(), "object_path") == [
        (f"forecast/a/raw_202601{day}T040000Z.json",) for day in (18, 19, 20)
    ]
    assert collect_sorted_rows(lake.run_manifests.read().drop("run_ts")) == [
        ("20260118T040000Z", "loader", 2, 1, 1, 0, True),
        ("20260119T040000Z", "loader", 2, 1, 0, 1, False),
        ("20260120T040000Z", "loader", 3, 1, 1, 1, False),
    ]
    expected_entries = sorted([*seed_entries, ("forecast", "a", md5('{"v": 1}'))])
    assert collect_sorted_rows(registry.read_registry(lake)) == expected_entries


def test_ingest_records_lineage_and_rerun_writes_nothing(spark, lake):
    content = '{\n "desa": "O\'Hara \\"é\\"" }\n'
    files_df = table(spark, "forecast_files", [landed("1.2", 18, content)])
    ingest = ForecastIngest(lake, source="mirror", operator_id="night shift")
    assert ingest.run(files_df) == {"uploaded": 1, "skipped": 0, "failed": 0}

    snapshot = with_lineage(lake.forecast_snapshots.read()).first()
    assert json.loads(snapshot.body)["data"] == json.loads(content)
    assert snapshot.ingestion_timestamp is not None
    assert snapshot[-6:] == (
        "mirror",
        "night shift",
        "1.2.json",
        "1.2",
        md5(content),
        "20260118T040000Z",
    )

    paths_before_rerun = sorted(Path(lake.root.uri).rglob("*"))
    assert not any(ingest.run(files_df).values())
    assert sorted(Path(lake.root.uri).rglob("*")) == paths_before_rerun


def test_ingest_rejects_input_without_forecast_files_or_bindings(spark, lake):
    with pytest.raises(EmptyInputError):
        ForecastIngest(lake).run(
            table(spark, "forecast_files", [("a.txt", utc("2026-01-18"), "{}")])
        )
    with pytest.raises(EmptyInputError):
        ProfileIngest(lake).run(table(spark, "profile_bindings", []))


def test_missing_registry_is_empty_and_corrupt_registry_raises(spark, lake):
    assert collect_rows(registry.read_registry(lake)) == []
    updates = [("forecast", "a", "1")]
    for _ in range(2):
        registry.upsert_registry(lake, table(spark, "checksum_registry", updates))
        assert collect_rows(registry.read_registry(lake)) == updates

    for file in Path(lake.registry.location.uri).rglob("*.parquet"):
        file.write_text("damage made up for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        registry.upsert_registry(lake, table(spark, "checksum_registry", updates))
    assert lake.registry.versions() == range(2)


def test_change_detection_distinguishes_reformatting_from_content_changes(spark):
    contents = ['{"a": 1, "b": [1, 2]}'] * 2 + [
        "{",
        '{"b":[1,2],"a":1}',
        '{"b":[2,1],"a":1}',
    ]
    files = [landed("a", day, content) for day, content in enumerate(contents, 1)]
    actual = collect_sorted_rows(
        detect_document_changes(
            table(spark, "forecast_files", [*files, landed("b", 9, "{")])
        )
    )
    assert [row[-1] for row in actual] == [
        "first",
        "identical",
        "invalid",
        "layout",
        "changed",
        "invalid",
    ]
    assert [len(row[-2] or "") for row in actual] == [32, 32, 0, 32, 32, 0]


def test_compaction_is_lossless_rerunnable_and_preserves_other_same_day_snapshots(
    spark, lake
):
    ForecastIngest(lake).run(table(spark, "forecast_files", [landed("new", 12, "1")]))
    objects = [stored("a", 12, " cut {\r\n"), stored("a", 13, "é")]
    compact_objects(lake, table(spark, "bronze_objects", objects))
    repaired_objects = [stored("a", 12, "{}"), stored("a", 13, "left out")]
    compact_objects(
        lake, table(spark, "bronze_objects", repaired_objects), run_days=["20260112"]
    )

    snapshots = collect_sorted_rows(
        lake.forecast_snapshots.read(), "snapshot_key", "run_stamp", "body"
    )
    assert snapshots[:2] == [
        ("a", "20260112T040000Z", "{}"),
        ("a", "20260113T040000Z", "é"),
    ]
    assert [key for key, _, _ in snapshots[2:]] == ["new"]


def test_pull_is_skipped_only_if_bindings_and_their_counts_match_previous_pull(
    spark, lake
):
    binding = '{"a": 1, "b": 2}'
    reformatted = '{"b":2,"a":1}'
    non_json = "text made up for the test"
    pulls = [
        (binding, non_json),
        (non_json, reformatted),
        (binding, binding, binding, non_json),
        (non_json,),
        (binding, non_json),
    ]
    rows = [
        row for day, bindings in enumerate(pulls, 1) for row in pull(day, *bindings)
    ]
    actual = collect_sorted_rows(
        ProfileIngest(lake).run(table(spark, "profile_bindings", rows))
    )

    _, counts, fingerprints, statuses = zip(*actual)
    assert counts == (2, 2, 4, 1, 2)
    assert statuses == ("stored", "skipped", "stored", "stored", "stored")
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        0,
    ]
    assert collect_sorted_rows(read_latest_pull(lake)) == pull(5, binding, non_json)
    assert lake.profile_snapshots.read().count() == 9
    assert lake.pull_log.read().dropna().count() == 5
    assert collect_rows(registry.read_registry(lake)) == [
        ("profiles", "profiles", fingerprints[0])
    ]


def test_unchanged_pull_is_stored_again_if_snapshot_is_missing(spark, lake):
    def ingest_and_get_status(day):
        bindings_df = table(spark, "profile_bindings", pull(day, "{}"))
        return ProfileIngest(lake).run(bindings_df).first().status

    assert [ingest_and_get_status(1), ingest_and_get_status(2)] == ["stored", "skipped"]
    shutil.rmtree(Path(lake.profile_snapshots.location.uri) / "data")
    assert ingest_and_get_status(3) == "stored"
    assert collect_rows(read_latest_pull(lake)) == pull(3, "{}")


def test_extract_respects_parameters_and_round_trips_to_profiles(spark):
    triples = [("v", "type", "hamlet"), ("v", "population", "9")]
    triples += [("v", "parent", "d"), ("d", "parent", "r")]
    statements_df = table(
        spark, "entity_statements", [*triples, ("v", "coordinate", None, 1e-7, 60.5)]
    )
    labels_df = table(
        spark,
        "entity_labels",
        [("v", "en", "Hill"), ("v", "nl", "Heuvel"), ("d", "jv", "x")],
    )

    extract_df = extract_profiles(
        statements_df, labels_df, Territory("r", ["hamlet"], ["nl", "en"])
    )
    profiles_df = merge_profiles(to_pull_bindings(extract_df, utc("2026-01-02")))
    assert collect_rows(profiles_df) == [
        ("v", "Heuvel", "hamlet", "d", "d", 9, None, 1e-7, 60.5)
    ]
    with pytest.raises(EmptyInputError):
        extract_profiles(statements_df, labels_df, Territory("elsewhere", ["hamlet"]))


def test_late_arriving_pull_is_stored_and_reported_without_becoming_latest(
    spark, lake, tmp_path
):
    def ingest(*days):
        rows = [row for day in days for row in pull(day, str(min(day, 9)))]
        inputs = write_inputs(tmp_path / str(len(days)), profile_bindings=rows)
        pulls_df = bronze.bronze_profile_ingest(spark, inputs, lake.root.uri)
        return [
            (pulled_at.day, status)
            for pulled_at, status in collect_sorted_rows(
                pulls_df, "pulled_at", "status"
            )
        ]

    on_time_statuses = [(2, "stored"), (9, "stored"), (16, "skipped")]
    assert ingest(2, 9, 16) == on_time_statuses
    assert (
        ingest(2, 5, 9, 16)
        == ingest(2, 5, 9, 16)
        == sorted([*on_time_statuses, (5, "stored")])
    )
    assert collect_rows(read_latest_pull(lake)) == pull(9, "9")
    assert (lake.profile_snapshots.read().count(), lake.pull_log.read().count()) == (
        3,
        4,
    )


def test_empty_extract_writes_nothing(spark, lake, tmp_path):
    inputs = write_inputs(tmp_path / "inputs")
    assert bronze.profile_extract_ingest(spark, inputs, lake.root.uri).isEmpty()
    assert not lake.pull_log.exists()


def test_checksum_job_distinguishes_reformatting_from_content_changes(spark, tmp_path):
    contents = ['{"a": 1, "b": 2}', '{"b":2,"a":1}', '{"b":2,"a":1}', "", '{"a": 2}']
    files = [landed("a", day, content) for day, content in enumerate(contents, 1)]
    inputs = write_inputs(tmp_path, forecast_files=files)
    actual = collect_sorted_rows(bronze.checksum_document(spark, inputs))
    *_, checksums, changes = zip(*actual)
    assert changes == ("first", "layout", "identical", "invalid", "changed")
    assert [checksums.index(checksum) for checksum in checksums] == [0, 0, 0, 3, 4]


def test_read_latest_snapshots_prunes_superseded_run_day_partitions(spark, lake):
    objects = [stored(key, 10 + n, str(n)) for n, key in enumerate("abaa", 1)]
    compact_objects(lake, table(spark, "bronze_objects", objects))
    latest_df = read_latest_snapshots(lake)
    assert collect_sorted_rows(latest_df, "body") == [("2",), ("4",)]
    partitions = {
        Path(file).parent.name for file in latest_df.inputFiles() if "part=" in file
    }
    assert partitions == {"part=20260112", "part=20260114"}
