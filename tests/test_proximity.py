"""Test proximity searches against brute-force pairwise comparison."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rainshed.operators import proximity
from rainshed.operators.proximity import find_nearest_site, sites_within
from tests.support import collect_sorted_rows, table

PROBES_SCHEMA = "id int, side int, lat double, lon double"
SITES_SCHEMA = "label int, side int, lat double, lon double"
RADIUS = 0.05


def generate_points(rng: Random, count: int) -> list[tuple]:
    """Generate grid, tightly clustered, dense uniform and duplicate points, plus extreme outliers."""
    samplers = [
        lambda: (rng.randint(-8, 8) * 0.025, rng.randint(-8, 8) * 0.025),
        lambda: (rng.gauss(0.05, 1e-4), rng.gauss(0, 1e-4)),
        lambda: (rng.uniform(-0.04, 0.04), rng.uniform(-0.04, 0.04)),
        lambda: (0.1, 0.1),
    ]
    outliers = [(1e300, 0.0), (-1e300, 1e300), (1e9, 5e-324), (1e9 + 0.03, 0.0)]
    coordinates = [rng.choice(samplers)() for _ in range(count)] + outliers
    return [
        (index, rng.randrange(2), *point) for index, point in enumerate(coordinates)
    ]


def compute_squared_distances(
    probe: tuple, sites: list[tuple], radius: float | None
) -> list[tuple]:
    _, side, lat, lon = probe
    squared_distances = [
        ((lat - y) * (lat - y) + (lon - x) * (lon - x), label)
        for label, site_side, y, x in sites
        if site_side == side
    ]
    return [
        (d2, label)
        for d2, label in squared_distances
        if radius is None or d2 <= radius * radius
    ]


@pytest.fixture(params=[proximity.CELL_CAPACITY, 12], ids=["roomy", "crowded"])
def points(request, monkeypatch):
    monkeypatch.setattr(proximity, "CELL_CAPACITY", request.param)
    return generate_points(Random(1), 120), generate_points(Random(2), 400)


@pytest.mark.parametrize("radius", [RADIUS, None])
def test_find_nearest_site_matches_brute_force(spark, points, radius):
    probes, sites = points
    expected = [
        (probe[0], *min(candidates), len(candidates))
        for probe in probes
        if (candidates := compute_squared_distances(probe, sites, radius))
    ]
    result_df = find_nearest_site(
        table(spark, PROBES_SCHEMA, probes),
        table(spark, SITES_SCHEMA, sites),
        radius,
        ["side"],
    )
    assert collect_sorted_rows(result_df, "id", "d2", "label", "in_range") == expected


def test_each_site_within_radius_is_counted_once(spark, points):
    probes = points[0]
    sites = [(label % 5, *rest) for label, *rest in points[1]]
    expected = Counter(
        (p[0], label)
        for p in probes
        for _, label in compute_squared_distances(p, sites, RADIUS)
    )
    result_df = sites_within(
        table(spark, PROBES_SCHEMA, probes),
        table(spark, SITES_SCHEMA, sites),
        RADIUS,
        ["side"],
    )
    totals_df = result_df.groupBy("id", "label").agg(F.sum("sites"))
    assert {
        (probe_id, label): count
        for probe_id, label, count in collect_sorted_rows(totals_df)
    } == expected


def test_radius_is_inclusive(spark):
    probes_df = table(
        spark,
        PROBES_SCHEMA,
        [(1, 0, 0.05, 0.0), (2, 0, -0.01, -0.01), (3, 0, 0.04, 0.04)],
    )
    result_df = find_nearest_site(
        probes_df, table(spark, SITES_SCHEMA, [(7, 0, 0.0, 0.0)]), RADIUS
    )
    assert collect_sorted_rows(result_df, "id") == [(1,), (2,)]


def test_dense_cluster_is_counted_without_pairwise_expansion(spark):
    cluster_df = spark.range(5000).selectExpr(
        "id", "id % 71 / 1e4 AS lat", "id % 73 / 1e4 AS lon"
    )
    result_df = sites_within(cluster_df, cluster_df.withColumn("label", lit(0)), RADIUS)
    row_count, pair_count = result_df.agg(F.count("*"), F.sum("sites")).first()
    assert pair_count == 5000 * 5000
    assert row_count <= 25 * 5000
