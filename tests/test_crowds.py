"""Tests for analytics on skewed data: many timestamps per village or many villages per location."""

from datetime import timedelta
from random import Random
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, least, lit, unix_seconds

from rainshed.analytics import neighbours, timelines
from rainshed.operators import proximity
from tests.builders import START
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows, table

SLOTS_SCHEMA = "adm4 string, datetime timestamp, t double, lat double, lon double"


def test_rolling_rainfall_matches_brute_force_sums(spark):
    rng = Random(1)
    offset_seconds = {
        600 * rng.randrange(700) + rng.choice([0, 0, 1, 599.5]) for _ in range(900)
    }
    rain_by_offset = {
        offset: rng.choice([None, None, 0.0, 0.1, 1e18])
        for offset in [*offset_seconds, 10**6, 2 * 10**6]
    }

    def aggregate_window(end, hours):
        values = [
            tp
            for t, tp in rain_by_offset.items()
            if end - hours * 3600 < t <= end and tp is not None
        ]
        return sum(values) if values else None, len(values)

    slot_keys = {
        offset: ("a", START + timedelta(seconds=offset)) for offset in rain_by_offset
    }
    rows = [(*slot_keys[offset], tp) for offset, tp in rain_by_offset.items()]
    rainfall_df = timelines.compute_rolling_rainfall(
        table(spark, "adm4 string, datetime timestamp, tp double", rows), hours=(1, 24)
    )
    expected = [
        (
            *slot_keys[offset],
            *aggregate_window(offset, 1),
            *aggregate_window(offset, 24),
        )
        for offset in rain_by_offset
    ]
    assert_same_rows(rainfall_df, table(spark, rainfall_df.schema.toDDL(), expected))


def test_timelines_are_exact_for_skewed_village_key(spark):
    slots_df = spark.range(200_000).selectExpr(
        "'a' AS adm4",
        "timestamp_seconds(6 * id) AS datetime",
        "0.5D AS tp",
        "if(id BETWEEN 1 AND 3599, NULL, double(id)) AS t",
    )
    expected_count = least(unix_seconds("datetime") / 6 + 1, lit(72 * 600))
    is_correct = (col("slots_72h") == expected_count) & (
        col("rain_72h") == expected_count / 2
    )
    assert (
        timelines.compute_rolling_rainfall(slots_df).filter(is_correct).count()
        == 200_000
    )
    interpolated_df = timelines.interpolate_temperatures(slots_df)
    assert collect_rows(interpolated_df, "t", "reason") == [(1800, "null_value")]


@pytest.mark.parametrize("digits", [0, 9])
def test_dense_area_medians_are_exact_without_all_pairs_join(spark, digits):
    rng = Random(digits)
    values = [
        round(t + rng.random(), digits) for t in rng.choices([5, 30], [2, 3], k=1_500)
    ]
    rows = [(str(n), START, t, rng.random() / 99, 60.0) for n, t in enumerate(values)]
    search_results = []

    def spy_sites_within(*args, original=proximity.sites_within):
        search_results.append(original(*args))
        return search_results[-1]

    with (
        patch.object(proximity, "sites_within", spy_sites_within),
        patch.object(neighbours, "sites_within", spy_sites_within),
    ):
        outliers_df = neighbours.find_temperature_outliers(
            table(spark, SLOTS_SCHEMA, rows)
        )
    medians = [median(values[:n] + values[n + 1 :]) for n in range(len(values))]
    expected = [
        (str(n), median_t)
        for n, median_t in enumerate(medians)
        if abs(values[n] - median_t) > 8
    ]
    assert collect_sorted_rows(outliers_df, "adm4", "median_t") == sorted(expected)
    assert sum(pairs_df.count() for pairs_df in search_results) < len(values) ** 2 / 5
