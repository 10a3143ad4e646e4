"""Time series, forecast revision and spatial analyses of the slot archive.

Jobs that write take the lake's ``root`` path and use a temporary lake if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from rainshed.analytics import estimates, neighbours, revisions, timelines
from rainshed.plans.inputs import Inputs
from rainshed.schemas import SLOT_KEY
from rainshed.storage.lake import Lake


def daily_village_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature range, rain, wind and highest risk level per village and day."""
    return timelines.build_daily_outlook(Inputs(spark, data_dir).forecasts())


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each village's consecutive at-risk slots into episodes with start, end and severity."""
    return timelines.sessionize_risk_episodes(Inputs(spark, data_dir).forecasts())


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24h and 72h rainfall per village and slot as a flood and landslide signal."""
    return timelines.compute_rolling_rainfall(Inputs(spark, data_dir).forecasts())


def slot_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for missing or nulled slots from the village's surrounding slots."""
    return timelines.interpolate_temperatures(Inputs(spark, data_dir).forecasts())


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the forecast for each village and slot changed between runs."""
    return revisions.summarize_slot_revisions(
        Inputs(spark, data_dir).table("forecast_slots")
    )


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift between earlier forecasts and the final forecast, by lead time."""
    return revisions.compute_drift_by_lead_time(
        Inputs(spark, data_dir).table("forecast_slots")
    )


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast available as of one day before each slot, for auditing warnings."""
    forecasts = revisions.get_forecasts_as_of_lead_time(
        Inputs(spark, data_dir).table("forecast_slots")
    )
    return forecasts.select(
        *SLOT_KEY, "run_ts", "received_at", "weather", "t", "hu", "ws", "tp"
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range temperatures that are outliers relative to nearby villages at the same time."""
    return neighbours.find_temperature_outliers(Inputs(spark, data_dir).forecasts())


def storm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring villages with simultaneous thunderstorms into connected components."""
    return neighbours.cluster_thunderstorms(Inputs(spark, data_dir).forecasts())


def approx_affected_villages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Persist daily sketches of villages ever at risk and estimate distinct counts from them."""
    archive = Inputs(spark, data_dir).table("forecast_slots")
    sketch_table = Lake.at(spark, root).mart("warned_village_sketches")
    sketch_table.overwrite(estimates.build_at_risk_village_sketches(archive))
    return estimates.estimate_at_risk_villages(sketch_table.read())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, humidity, wind and rain quantiles per regency, to set thresholds."""
    return estimates.estimate_measure_quantiles(Inputs(spark, data_dir).forecasts())
