"""Cluster villages into climate zones."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from rainshed.functions.numbers import finite_or_null
from rainshed.models.features import feature_vector
from rainshed.operators.dedup import top_per_key
from rainshed.session import run_concurrently
from rainshed.storage.scratch import stage_with_metrics

_MEAN_COLUMNS = {"mean_t": "t", "mean_ws": "ws", "mean_tp": "tp"}
# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def assign_zones(forecasts: DataFrame, num_zones: int = 4) -> DataFrame:
    """Return each village's mean temperature, wind and rain, and its 1-based k-means ``zone``.

    The means are standardized first so that each feature has equal weight.
    """
    means = forecasts.groupBy("adm4").agg(
        *[avg(source).alias(name) for name, source in _MEAN_COLUMNS.items()]
    )
    villages, metrics = stage_with_metrics(
        means.dropna(),
        "village-means",
        count("*").alias("villages"),
        *[avg(name).alias(f"{name}_centre") for name in _MEAN_COLUMNS],
        *[stddev_pop(name).alias(f"{name}_spread") for name in _MEAN_COLUMNS],
    )
    if not metrics["villages"]:
        return villages.withColumn("zone", lit(1))

    def standardize(name: str) -> Column:
        centered = col(name) - metrics[f"{name}_centre"]
        return finite_or_null(try_divide(centered, lit(metrics[f"{name}_spread"])))

    points = villages.withColumn(
        "features", feature_vector([standardize(m) for m in _MEAN_COLUMNS])
    )
    fit_jobs = [
        partial(KMeans(k=num_zones, seed=seed, tol=1e-2).fit, points)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(forecasts.sparkSession, *fit_jobs)
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    clustered = model.transform(points).select(
        *villages.columns, expr("prediction + 1 AS zone")
    )
    sizes = dict(enumerate(model.summary.clusterSizes, start=1))
    return _fill_empty_zones(
        clustered, [zone for zone in range(1, num_zones + 1) if not sizes.get(zone)]
    )


def _fill_empty_zones(clustered: DataFrame, empty_zones: list[int]) -> DataFrame:
    """Fill each zone that k-means left empty with a distinct point from a zone that has several."""
    if not empty_zones:
        return clustered
    points = clustered.select("zone", *_MEAN_COLUMNS).distinct()
    ranked = top_per_key(
        points, ["zone"], list(_MEAN_COLUMNS), len(empty_zones) + 1, "rank"
    )
    candidates = ranked.filter("rank > 1")
    zone = col("zone")
    for zone_id, point in zip(
        empty_zones, candidates.orderBy("zone", "rank").take(len(empty_zones))
    ):
        is_reassigned = array(*_MEAN_COLUMNS) == lit(
            [point[name] for name in _MEAN_COLUMNS]
        )
        zone = when(is_reassigned, zone_id).otherwise(zone)
    return clustered.withColumn("zone", zone)
