"""Tests for fetching: retries, skipping fetched codes, written outputs and rate limiting."""

import time
from itertools import pairwise
from urllib.error import HTTPError

import pytest

from rainshed.bronze import registry
from rainshed.bronze.fetch import (
    RetryPolicy,
    fetch_forecasts,
    read_landed_files,
    request_documents,
)
from rainshed.errors import MissingInputError, WriteConflictError
from rainshed.sources import transports
from rainshed.sources.code_list import read_code_list
from rainshed.sources.transports import LiveTransport, RecordedTransport, UrlClient
from tests.support import (
    Stopped,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
    fail_before_commit,
    table,
    utc,
)

# All API responses here, including the truncated one, are synthetic.
RESPONSES_BY_CODE = {
    "1.1.1.ok": [(200, '{"a": 1, "b": 2}')],
    "1.1.1.slow": [(429, ""), (200, '{"a": '), (200, '{"b":2,"a":1}')],
    "1.1.1.gone": [(404, ""), (200, "[1]")],
    "1.1.1.empty": [(200, " { } "), (404, "")],
    "1.1.1.down": [(500, ""), (None, None), (503, ""), (500, ""), (200, "[2]")],
    "1.1.1.done": [(200, "[3]")],
}


@pytest.fixture
def recorded(spark):
    rows = [
        (code, attempt, status, None, body)
        for code, responses in RESPONSES_BY_CODE.items()
        for attempt, (status, body) in enumerate(responses, 1)
    ]
    return RecordedTransport(table(spark, "fetch_responses", rows))


@pytest.fixture
def code_list(tmp_path):
    lines = ["\ufeff#1.1.1.ok", "", "1.1.1", "\xa01.1.1.ok\t", *RESPONSES_BY_CODE]
    (tmp_path / "codes.txt").write_bytes("\r\n".join(lines).encode())
    return str(tmp_path / "codes.txt")


def test_fetch_lands_successes_and_second_run_recovers_failures(
    spark, lake, code_list, recorded
):
    seed_entries = [("fetch", "1.1.1.done", "0"), ("forecast", "1.1.1.ok", "1")]
    registry.seed_registry(lake, table(spark, "checksum_registry", seed_entries))
    first_run = fetch_forecasts(
        lake, code_list, recorded, run_ts=utc("2026-01-21 04:00")
    )

    assert collect_sorted_rows(first_run.outcomes, "adm4", "status", "attempts") == [
        ("1.1.1.done", "skipped", 0),
        ("1.1.1.down", "failed", 3),
        ("1.1.1.empty", "failed", 1),
        ("1.1.1.gone", "failed", 1),
        ("1.1.1.ok", "success", 1),
        ("1.1.1.slow", "success", 3),
    ]
    assert first_run.counts == {"total": 6, "success": 2, "failed": 3, "skipped": 1}
    assert first_run.landed.uri.endswith("/20260121T040000Z")
    assert collect_sorted_rows(read_landed_files(lake), "file_name", "content") == [
        ("1.1.1.ok.json", '{"a": 1, "b": 2}'),
        ("1.1.1.slow.json", '{"b":2,"a":1}'),
    ]
    (checksum,) = {
        md5 for (md5,) in collect_rows(first_run.outcomes, "content_md5")
    } - {None}
    new_entries = [("fetch", "1.1.1.ok", checksum), ("fetch", "1.1.1.slow", checksum)]
    assert collect_sorted_rows(registry.read_registry(lake)) == sorted(
        seed_entries + new_entries
    )

    second_run = fetch_forecasts(
        lake, first_run.failed_codes.uri, recorded.after(first_run.outcomes)
    )
    assert second_run.counts == {"total": 3, "success": 2, "failed": 1, "skipped": 0}
    assert collect_rows(read_code_list(spark, second_run.failed_codes.uri)) == [
        ("1.1.1.empty",)
    ]
    assert read_landed_files(lake).count() == 4
    with pytest.raises(WriteConflictError):
        fetch_forecasts(lake, code_list, recorded, run_ts=utc("2026-01-21 04:00"))


def test_rerun_skips_fetched_codes_unless_skipping_is_disabled(
    lake, code_list, recorded
):
    def fetch_and_get_requested_codes(**options):
        run = fetch_forecasts(
            lake, code_list, recorded, RetryPolicy(max_attempts=1), **options
        )
        return {
            code
            for (code,) in collect_rows(run.outcomes.filter("attempts > 0"), "adm4")
        }

    assert fetch_and_get_requested_codes() == set(RESPONSES_BY_CODE)
    assert fetch_and_get_requested_codes() == set(RESPONSES_BY_CODE) - {
        "1.1.1.ok",
        "1.1.1.done",
    }
    assert fetch_and_get_requested_codes(skip_fetched=False) == set(RESPONSES_BY_CODE)


@pytest.mark.parametrize(
    ("chunk_codes", "registrations", "landed"),
    [(6, 0, {"done", "ok"}), (3, 0, {"done"}), (3, 1, {"done", "ok"})],
)
def test_interrupted_fetch_preserves_landed_files(
    lake, code_list, recorded, chunk_codes, registrations, landed
):
    def get_code_suffixes(df):
        return sorted(name.split(".")[3] for (name,) in collect_rows(df, df.columns[0]))

    with fail_before_commit(lake.registry, after=registrations), pytest.raises(Stopped):
        fetch_forecasts(lake, code_list, recorded, chunk_codes=chunk_codes)
    assert get_code_suffixes(read_landed_files(lake)) == sorted(landed)

    rerun = fetch_forecasts(lake, code_list, recorded)
    assert get_code_suffixes(rerun.outcomes.filter("attempts = 0")) == sorted(landed)
    assert get_code_suffixes(read_landed_files(lake)) == ["done", "ok", "slow"]
    assert registry.read_registry(lake).count() == 3


def test_retries_use_exponential_backoff_with_extra_rate_limit_delay(spark, recorded):
    delays_by_attempt = []

    def spy_transport(requests_df):
        delays_by_attempt.append(
            dict(collect_rows(requests_df, "adm4", "wait_seconds"))
        )
        return recorded(requests_df)

    codes_df = table(spark, "adm4 string", [("1.1.1.slow",), ("1.1.1.down",)])
    policy = RetryPolicy(delay_seconds=1, backoff=3, rate_limit_seconds=5)
    assert [
        success_count
        for _, success_count in request_documents(codes_df, spy_transport, policy)
    ] == [0, 0, 1]
    assert [
        (delays["1.1.1.slow"], delays["1.1.1.down"]) for delays in delays_by_attempt
    ] == [(0, 0), (7, 1), (3, 3)]


def test_missing_code_list_raises(lake, tmp_path, recorded):
    with pytest.raises(MissingInputError):
        fetch_forecasts(lake, str(tmp_path / "absent.txt"), recorded)


def test_live_workers_share_rate_limit_and_honour_delays(spark):
    requests_per_second = 20
    request_rows = [(str(i), 1, 3.0 if i == 0 else 0.0) for i in range(41)]
    requests_df = table(
        spark, "adm4 string, attempt int, wait_seconds double", request_rows
    )
    start_time = time.time()
    responses_df = LiveTransport(
        lambda code: (200, repr(time.time())), requests_per_second, workers=4
    )(requests_df)

    sent_at = {
        code: float(body) for code, body in collect_rows(responses_df, "adm4", "body")
    }
    assert len(sent_at) == len(request_rows)
    assert sent_at["0"] >= start_time + 3.0
    window_durations = [
        b - a for a, b in pairwise(sorted(sent_at.values())[::requests_per_second])
    ]
    assert min(window_durations) > 0.8


def test_url_client_converts_errors_to_responses(tmp_path, monkeypatch):
    (tmp_path / "1 #2.json").write_text('"é"', encoding="utf-8")
    client = UrlClient(f"file://{tmp_path}/{{adm4}}.json")
    assert client("1 #2") == (200, '"é"')
    assert client("absent") == (None, None)

    def raise_rate_limit_error(url, timeout):
        raise HTTPError(url, 429, "slow down", None, None)

    monkeypatch.setattr(transports, "urlopen", raise_rate_limit_error)
    assert client("1 #2") == (429, None)


def make_fetch_inputs(spark, tmp_path, num_codes):
    """Return a code list path and synthetic responses that all succeed on the first attempt."""
    codes = [f"1.1.1.{i:04d}" for i in range(num_codes)]
    (tmp_path / "many.txt").write_text("\n".join(codes))
    response_log_df = table(
        spark, "fetch_responses", [(code, 1, 200, None, "[1]") for code in codes]
    )
    return str(tmp_path / "many.txt"), response_log_df


def test_recorded_transport_pushes_down_code_range_filter(spark, tmp_path, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    _, response_log_df = make_fetch_inputs(spark, tmp_path, 100)
    initial_transport = RecordedTransport(response_log_df)
    resumed_transport = initial_transport.after(
        table(spark, "adm4 string, attempts int", [("1.1.1.0010", 1)])
    )
    requests_df = table(
        spark, "adm4 string, attempt int", [("1.1.1.0010", 1), ("1.1.1.0012", 1)]
    )

    for transport, expected_status in (
        (initial_transport, 200),
        (resumed_transport, None),
    ):
        responses_df = transport(requests_df)
        assert collect_sorted_rows(responses_df, "adm4", "http_status") == [
            ("1.1.1.0010", expected_status),
            ("1.1.1.0012", 200),
        ]
        assert "GreaterThanOrEqual(adm4,1.1.1.0010)" in get_physical_plan(responses_df)
        assert "LessThanOrEqual(adm4,1.1.1.0012)" in get_physical_plan(responses_df)
        assert collect_rows(transport(requests_df.limit(0))) == []


def registry_rows_written(lake):
    return [lake.registry.version(version).rows for version in lake.registry.versions()]


def test_fetch_compacts_registry_once_per_run(spark, lake, tmp_path):
    codes_path, response_log_df = make_fetch_inputs(spark, tmp_path, 6)
    seed_entries = [("forecast", str(i), "0") for i in range(50)]
    registry.seed_registry(lake, table(spark, "checksum_registry", seed_entries))
    run = fetch_forecasts(
        lake, codes_path, RecordedTransport(response_log_df), chunk_codes=2
    )

    assert registry_rows_written(lake) == [50, 2, 2, 2, 56]
    new_entries = [
        ("fetch", *row) for row in collect_rows(run.outcomes, "adm4", "content_md5")
    ]
    assert collect_sorted_rows(lake.registry.read()) == sorted(
        seed_entries + new_entries
    )


def test_registry_returns_latest_checksum_before_and_after_compaction(spark, lake):
    def make_entries(*rows):
        return table(spark, "checksum_registry", rows)

    registry.seed_registry(
        lake, make_entries(("fetch", "a", "9"), ("forecast", "a", "8"))
    )
    registry.append_entries(
        lake, make_entries(("fetch", "a", "5"), ("fetch", "b", "4"))
    )
    registry.append_entries(
        lake, make_entries(("fetch", "a", "1"), ("fetch", "b", None))
    )
    expected = [("fetch", "a", "1"), ("fetch", "b", "4"), ("forecast", "a", "8")]
    assert collect_sorted_rows(registry.read_registry(lake)) == expected
    registry.compact_registry(lake)
    assert collect_sorted_rows(lake.registry.read()) == expected


def test_restarted_fetch_registers_only_missing_entries(spark, lake, tmp_path):
    codes_path, response_log_df = make_fetch_inputs(spark, tmp_path, 6)
    transport = RecordedTransport(response_log_df)
    with fail_before_commit(lake.registry, after=1), pytest.raises(Stopped):
        fetch_forecasts(lake, codes_path, transport, chunk_codes=2)
    rerun = fetch_forecasts(lake, codes_path, transport, chunk_codes=2)

    assert rerun.counts == {"total": 6, "success": 2, "failed": 0, "skipped": 4}
    assert registry_rows_written(lake) == [2, 2, 2, 6]
    assert read_landed_files(lake).count() == 6
