"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from random import Random

from rainshed.analytics import estimates
from rainshed.plans import outlooks
from rainshed.plans.sql import load_statement
from tests.support import collect_rows, run_sql, sample_dir, table


def test_village_estimates_are_within_tolerance_at_every_grain(spark):
    approx_df = outlooks.approx_affected_villages(spark, sample_dir("sf0.1"))
    exact_table = run_sql(sample_dir("sf0.1"), load_statement("warned_village_counts"))
    approx_counts, exact_counts = (
        {row[:3]: row[3] for row in collect_rows(result)}
        for result in (approx_df, exact_table)
    )
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[group] - count) <= 0.03 * count
        for group, count in exact_counts.items()
    )


def test_sketch_size_is_bounded_and_null_regency_is_distinct_from_grand_total(spark):
    archive_df = spark.range(400_000).selectExpr(
        "string(id % 200000) AS adm4",
        "if(id < 100000, NULL, 'Kota') AS kotkab",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(int(id % 3)) AS local_datetime",
        "95 AS weather",
    )
    sketches_df = estimates.build_at_risk_village_sketches(archive_df)
    assert (
        max(len(sketch) for (sketch,) in collect_rows(sketches_df, "sketch")) < 17_000
    )
    rollup_df = estimates.estimate_at_risk_villages(sketches_df).filter(
        "grain <> 'day'"
    )
    rounded_counts = {
        (grain, name): round(count, -4)
        for grain, name, _, count in collect_rows(rollup_df)
    }
    assert rounded_counts == {
        ("regency", None): 100_000,
        ("regency", "Kota"): 200_000,
        ("all", None): 200_000,
    }


def test_approx_quantiles_are_input_values_within_rank_error(spark):
    rng = Random(0)
    wind_speeds = sorted(rng.expovariate(0.1) for _ in range(30_000))
    rows = [{"ws": speed} for speed in rng.sample(wind_speeds, len(wind_speeds))] + [
        {"kotkab": "", "hu": 7}
    ]
    forecasts_df = table(
        spark, "kotkab string, t double, hu bigint, ws double, tp double", rows
    )
    stats_by_group = {
        row[:2]: row[2:]
        for row in collect_rows(
            estimates.estimate_measure_quantiles(forecasts_df.repartition(7))
        )
    }

    assert stats_by_group.pop(("", "hu")) == (1, 7, 7, 7, 7)
    count, *quantiles = stats_by_group.pop((None, "ws"))
    assert (count, stats_by_group) == (len(wind_speeds), {})
    for probability, value in zip([0.05, 0.5, 0.95, 0.99], quantiles):
        assert bisect_left(wind_speeds, value) < bisect_right(wind_speeds, value)
        assert abs(bisect_right(wind_speeds, value) / count - probability) <= 0.002
