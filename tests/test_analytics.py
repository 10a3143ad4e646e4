"""Edge case tests for the analytics queries, using hand-computed expected values."""

from datetime import timedelta

import pytest

from rainshed.analytics import exposure, neighbours, revisions, timelines
from rainshed.gold.slowly_changing import build_village_history
from rainshed.operators import proximity
from tests.builders import START, make_archive_row
from tests.support import collect_rows, collect_sorted_rows, table

# Offset from START, in slots, at which the windowed analyses begin a new time segment.
NEXT_SEGMENT_START = 224
TIME_EPSILON = 1e-6


@pytest.fixture
def slots(spark):
    """Return a factory that builds an archive of sequentially numbered rows from field overrides."""

    def build_archive(*rows):
        return table(
            spark,
            "forecast_slots",
            [make_archive_row(n, **row) for n, row in enumerate(rows)],
        )

    return build_archive


def at(step: float):
    return START + timedelta(hours=3 * step)


def test_daily_outlook_breaks_ties_by_highest_weather_code(slots):
    codes = [3, 17, None, None, 61]
    outlook_df = timelines.build_daily_outlook(
        slots(*[{"step": n, "weather": code} for n, code in enumerate(codes)])
    )
    assert collect_rows(outlook_df, "slots", "main_weather", "peak_risk") == [
        (5, 61, "Tinggi")
    ]


def test_risk_episode_ends_after_gap_over_three_hours(slots):
    risky_rows = [
        {"step": 0},
        {"step": 0.1, "weather": 97},
        {"step": 1.1},
        {"step": 2.1 + TIME_EPSILON},
    ]
    episodes_df = timelines.sessionize_risk_episodes(
        slots(*risky_rows, {"step": 1.5, "weather": 0})
    )
    assert collect_sorted_rows(
        episodes_df, "starts_at", "ends_at", "slots", "extreme_slots"
    ) == [
        (at(0), at(2.1), 3, 1),
        (at(2.1 + TIME_EPSILON), at(3.1 + TIME_EPSILON), 1, 0),
    ]


def test_rolling_rainfall_uses_time_windows_across_segments(slots):
    rain_by_step = {-24: 1.0, -23: 2.0, -8: 4.0, 0: None, 30: 8.0}
    rainfall_df = timelines.compute_rolling_rainfall(
        slots(
            *[
                {"step": NEXT_SEGMENT_START + step, "tp": tp}
                for step, tp in rain_by_step.items()
            ]
        )
    )
    assert [row[2:] for row in collect_sorted_rows(rainfall_df)[-2:]] == [
        (None, 0, 6.0, 2),
        (8.0, 1, 8.0, 1),
    ]


def test_interpolation_only_fills_gaps_up_to_one_day(slots):
    temperature_by_step = {-2: 20.0, -1: None, 1: 26.0, 10: 30.0, 11: None}
    interpolated_df = timelines.interpolate_temperatures(
        slots(
            *[
                {"step": NEXT_SEGMENT_START + step, "t": t}
                for step, t in temperature_by_step.items()
            ]
        )
    )
    assert collect_sorted_rows(interpolated_df, "datetime", "t", "reason") == [
        (at(NEXT_SEGMENT_START - 1), 22.0, "null_value"),
        (at(NEXT_SEGMENT_START), 24.0, "missing_slot"),
    ]


def test_revisions_count_changes_and_preserve_null_endpoints(slots):
    archive_df = slots(
        {"run": 0, "weather": 0, "t": None},
        {"run": 0, "weather": 95},
        {"run": 0.001, "weather": 61, "t": 20.0},
        {"run": 49, "weather": None, "t": 99.0},
        {"run": 50, "weather": 63, "t": 23.0},
    )
    assert collect_rows(revisions.summarize_slot_revisions(archive_df))[0][2:] == (
        4,
        None,
        23.0,
        3.0,
        0,
        63,
        3,
    )
    assert collect_sorted_rows(
        revisions.compute_drift_by_lead_time(archive_df), "lead_hours", "t_bias", "hits"
    ) == [
        (-12, None, 0),
        (36, -3.0, 1),
        (48, None, 0),
    ]


def test_as_of_forecasts_exclude_late_arriving_rows(slots):
    late_row = {"run": 23, "received_at": at(-8 + TIME_EPSILON), "t": 30.0}
    as_of_df = revisions.get_forecasts_as_of_lead_time(
        slots({"run": 1, "received_at": at(-8), "t": 21.0}, late_row)
    )
    assert collect_rows(as_of_df, "t") == [(21.0,)]


def test_reverting_to_previous_name_starts_new_validity_period(slots):
    names = ["Sari", "Sari", None, None, "Sari"]
    history_df = build_village_history(
        slots(*[{"run": 48 + 3 * n, "desa": name} for n, name in enumerate(names)])
    )
    assert collect_sorted_rows(
        history_df, "period_no", "desa", "valid_from", "valid_to", "runs"
    ) == [
        (1, "Sari", at(0), at(2), 2),
        (2, None, at(2), at(4), 2),
        (3, "Sari", at(4), None, 1),
    ]


def test_grid_cell_indices_are_floored(slots):
    cells_df = exposure.aggregate_risk_by_grid_cell(
        slots({"lat": -0.01, "lon": 0.25}, {"lat": 91.0})
    )
    assert collect_sorted_rows(cells_df, "cells_per_degree", "cell_y", "cell_x") == [
        (1, -1, 0),
        (4, -1, 1),
        (16, -1, 4),
    ]


@pytest.mark.parametrize("capacity", [proximity.CELL_CAPACITY, 3])
def test_outlier_detection_excludes_self_from_neighbours(slots, monkeypatch, capacity):
    monkeypatch.setattr(proximity, "CELL_CAPACITY", capacity)
    temperatures = {"a": 20.0, "b": 20.0, "c": 23.0, "d": 29.5, "e": 30.0}
    colocated_rows = [{"adm4": code, "t": t} for code, t in temperatures.items()]
    outliers_df = neighbours.find_temperature_outliers(
        slots(*colocated_rows, {"adm4": "far", "lat": 0.06, "t": 0})
    )
    assert collect_rows(outliers_df, "adm4", "median_t", "neighbours") == [
        ("e", 21.5, 4)
    ]


def test_storms_cluster_transitively_but_not_across_times_or_storm_free_villages(slots):
    chain_rows = [
        {"adm4": f"v{9 - n}", "lat": 0.049 * n, "weather": 0 if n == 7 else 95}
        for n in range(9)
    ]
    isolated_rows = [
        {"adm4": "a", "lon": None, "weather": 97},
        {"adm4": "b", "step": 1, "weather": 97},
    ]
    clusters_df = neighbours.cluster_thunderstorms(slots(*chain_rows, *isolated_rows))
    cluster_sizes = dict(collect_rows(clusters_df, "cluster_id", "cluster_size"))
    assert cluster_sizes == {"v3": 7, "v1": 1, "a": 1, "b": 1}
