"""Approximate aggregates from bounded-size sketches, for groups too large to aggregate exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from rainshed.silver.cleaning import has_village
from rainshed.weather import is_risky

# 2**14 one-byte registers give a 0.8% standard error using at most about 16 KB per sketch.
_SKETCH_LOG_SIZE = 14

_MEASURES = ["t", "hu", "ws", "tp"]
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def build_at_risk_village_sketches(archive: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of villages with any risky forecast, per regency and local day."""
    risky_forecasts = archive.filter(
        has_village() & isnotnull("local_datetime") & is_risky(col("weather"))
    )
    by_day = risky_forecasts.groupBy(
        "kotkab", col("local_datetime").cast("date").alias("local_date")
    )
    return by_day.agg(hll_sketch_agg("adm4", _SKETCH_LOG_SIZE).alias("sketch"))


def estimate_at_risk_villages(sketches: DataFrame) -> DataFrame:
    """Estimate distinct village counts at each ``grain``: regency and day, regency, and overall."""
    keys = ["kotkab", "local_date"]
    grain = when(grouping("kotkab") == 1, "all").when(
        grouping("local_date") == 1, "regency"
    )
    estimates = sketches.groupingSets([keys, ["kotkab"], []], *keys).agg(
        grain.otherwise("day").alias("grain"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("villages"),
    )
    return estimates.select("grain", *keys, "villages")


def estimate_measure_quantiles(forecasts: DataFrame) -> DataFrame:
    """Return the exact non-null count and four approximate quantiles per regency and measure."""
    summaries = [
        struct(
            count(name).alias("n"),
            percentile_approx(
                col(name).cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("found"),
        ).alias(name)
        for name in _MEASURES
    ]
    quantiles = [
        col("summary.found")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return (
        forecasts.groupBy("kotkab")
        .agg(*summaries)
        .unpivot("kotkab", _MEASURES, "measure_name", "summary")
        .select("kotkab", "measure_name", "summary.n", *quantiles)
        .filter("n > 0")
    )
