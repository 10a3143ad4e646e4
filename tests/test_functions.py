"""Tests for column expressions, using hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from rainshed.functions import jsontext, numbers, text, times
from rainshed.weather import is_risky, score_to_risk_level, risk_score
from tests.support import collect_rows, table, utc


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against a dict of input to expected output."""

    def assert_cases(column_func, cases, input_type="string"):
        input_df = table(spark, f"x {input_type}", [(case,) for case in cases])
        actual = [
            value for (value,) in collect_rows(input_df.select(column_func(col("x"))))
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_parse_double_accepts_only_finite_decimal_strings(check):
    check(numbers.parse_double, {"31": 31.0, "-.5": -0.5, "+2.": 2.0, "1.5E2": 150.0})
    invalid = [
        "hot",
        "",
        " 1",
        "1\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "\u0663",
        None,
    ]
    check(numbers.parse_double, dict.fromkeys(invalid))


def test_integer_parsing_preserves_precision(check):
    check(numbers.parse_whole, {"+63": 63, "63.0": 63, "6.3e1": 63, "-0": 0})
    check(numbers.parse_whole, {"63.5": None, "1e-3": None})
    max_long = 2**63 - 1
    check(
        numbers.parse_whole,
        {f"{max_long}.0": max_long, f"{max_long + 1}": None, "1e30": None},
    )


def test_ties_round_away_from_zero_despite_floating_point_error(check):
    cases = {
        12.35: 12.4,
        12.349999999999998: 12.4,
        -0.25: -0.3,
        12.3499: 12.3,
        None: None,
    }
    check(lambda x: numbers.round_half_up(x, 1), cases, "double")


def test_timestamp_parsing_defaults_to_utc(check):
    noon = utc("2026-01-16 12:00")
    equivalent_inputs = [
        "2026-01-16T12:00:00Z",
        "2026-01-16 12:00:00",
        "2026-01-16T19:00:00.0+07:00",
    ]
    check(times.parse_instant, dict.fromkeys(equivalent_inputs, noon))
    invalid = [
        "2026-02-30T00:00:00Z",
        "2026-01-16T24:00:00",
        "2026-01-16T12:00:60",
        "now",
        "",
        None,
    ]
    check(times.parse_instant, dict.fromkeys(invalid))


def test_ntz_timestamps_are_unaffected_by_session_timezone_dst_gap(check):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 5)
    check(
        times.parse_wall_clock,
        {"2026-03-08T02:30:05": dst_gap_ts, "2026-03-08T02:30:05Z": None},
    )
    truncation_cases = {
        dst_gap_ts.replace(microsecond=999_999): dst_gap_ts,
        datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23, 59, 59),
    }
    check(times.whole_seconds, truncation_cases, "timestamp_ntz")


def test_timestamp_formatting_and_periods_use_utc(check):
    ts = utc("2026-03-08 02:30:00.250")
    pre_epoch_ts = utc("1969-12-31 23:59:59.5")
    check(
        times.run_stamp,
        {ts: "20260308T023000Z", pre_epoch_ts: "19691231T235959Z"},
        "timestamp",
    )
    check(
        lambda x: times.parse_stamp(times.format_precise_stamp(x)),
        {ts: ts},
        "timestamp",
    )
    check(
        times.utc_date,
        {ts: date(2026, 3, 8), pre_epoch_ts: date(1969, 12, 31)},
        "timestamp",
    )
    period_cases = {pre_epoch_ts: utc("1969-12-31 18:00")}
    check(lambda x: times.period_start(x, 6 * times.HOUR), period_cases, "timestamp")


def test_name_normalization_only_lowercases_and_trims(check):
    check(
        text.name_key,
        {"\xa0\tSUKA  Majú\u2003\n": "suka  majú", "\u200bx": "\u200bx", None: ""},
    )
    check(
        text.last_segment,
        {"http://kb.example/Q1": "Q1", "Q1": "Q1", "a/": "", "": None},
    )


def test_json_validation_requires_exactly_one_strict_value(check):
    # The malformed inputs are synthetic; some try to close the parser's wrapper early.
    valid = [
        "{}",
        " [1] \n",
        "null",
        '"a"',
        "-0.5e3",
        '{"a": 1, "a": 2}',
        '{"_seal": "x"}',
    ]
    invalid = [
        "",
        " ",
        "{} x",
        "{},{}",
        "1,2",
        "[1,]",
        "{'a': 1}",
        '{"a": NaN}',
        '"a\tb"',
        "01",
    ]
    invalid += ["1]", "{}]}", '{}],"pair":[{}', "\ufeff{}", '{"a": 1', "// note\n{}"]
    check(
        jsontext.is_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )
    check(jsontext.canonical_json, dict.fromkeys(invalid))


def test_canonical_json_normalizes_formatting_and_preserves_content(check):
    equivalent_inputs = [
        '{"a":[2,1],"b":{"x":"é ","y":null}}',
        '{"b": {"y": null, "x": "\\u00e9 "},\n"a": [2, 1]}',
    ]
    check(
        jsontext.canonical_json,
        {**dict.fromkeys(equivalent_inputs, equivalent_inputs[0]), "null": "null"},
    )


def test_unknown_weather_codes_have_null_risk_level_and_are_not_risky(check):
    expected_levels = {
        2: "Rendah",
        45: "Sedang",
        80: "Tinggi",
        97: "Ekstrem",
        17: None,
        None: None,
    }
    check(lambda code: score_to_risk_level(risk_score(code)), expected_levels, "bigint")
    check(is_risky, {45: False, 60: True, 95: True, 99: False, None: False}, "bigint")
