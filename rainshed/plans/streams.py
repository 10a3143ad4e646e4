"""Streaming jobs, each backfilled from its input table in several micro-batches.

All jobs take the lake's ``root`` path and use a temporary lake if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from rainshed.plans.inputs import Inputs
from rainshed.schemas import SLOT_KEY
from rainshed.storage.lake import Lake
from rainshed.streaming.documents import BronzeStream, SilverStream
from rainshed.streaming.monitor import FeedMonitor
from rainshed.streaming.replay import replay
from rainshed.streaming.slots import CurrentSlots, RiskWindows, ThunderstormAlerts


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest forecast files as they land, and report files by village code and status."""
    inputs = Inputs(spark, data_dir)
    return replay(
        BronzeStream(inputs.lake(root)), inputs.table("forecast_files"), "run_ts"
    )


def stream_silver_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update Silver forecasts as snapshots arrive, and return their main columns."""
    bronze_objects = Inputs(spark, data_dir).table("bronze_objects")
    return replay(
        SilverStream(Lake.at(spark, root)), bronze_objects, "modified_at"
    ).select(
        *SLOT_KEY,
        "local_datetime",
        "kotkab",
        "desa",
        "weather",
        "t",
        "hu",
        "ws",
        "tp",
        "run_stamp"
    )


def stream_slot_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert streamed slots into the current forecasts table, handling duplicates and late data."""
    archive = Inputs(spark, data_dir).table("forecast_slots")
    return replay(CurrentSlots(Lake.at(spark, root)), archive, "received_at")


def stream_risk_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain risk counts per regency and six-hour window, updated as forecasts are revised."""
    archive = Inputs(spark, data_dir).table("forecast_slots")
    return replay(RiskWindows(Lake.at(spark, root)), archive, "received_at")


def stream_extreme_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert on a slot's first thunderstorm forecast, including the exposed population."""
    inputs = Inputs(spark, data_dir)
    alerts = ThunderstormAlerts(Lake.at(spark, root), inputs.linked_profiles())
    return replay(alerts, inputs.table("forecast_slots"), "received_at")


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the slot feed's rows, duplicates, late rows and invalid values by arrival hour."""
    archive = Inputs(spark, data_dir).table("forecast_slots")
    return replay(FeedMonitor(Lake.at(spark, root)), archive, "received_at")
