"""Analysis of forecast revisions across runs for each village and time slot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, floor, max_by, min_by

from rainshed.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from rainshed.operators.combine import skew_join
from rainshed.operators.sequences import with_previous
from rainshed.schemas import SLOT_KEY
from rainshed.silver.cleaning import current_slots, slot_versions
from rainshed.storage.scratch import stage
from rainshed.weather import is_risky


def summarize_slot_revisions(archive: DataFrame) -> DataFrame:
    """Return first and last values and the risk change count for slots with multiple versions."""
    versions = slot_versions(
        archive.select(*SLOT_KEY, "run_ts", "slot_id", "t", "weather")
    )
    risky = is_risky(col("weather"))
    return (
        with_previous(versions, SLOT_KEY, "run_ts", risky, "was_risky")
        .groupBy(*SLOT_KEY)
        .agg(
            count("*").alias("versions"),
            min_by("t", "run_ts").alias("first_t"),
            max_by("t", "run_ts").alias("last_t"),
            (F.max("t") - F.min("t")).alias("t_spread"),
            min_by("weather", "run_ts").alias("first_weather"),
            max_by("weather", "run_ts").alias("last_weather"),
            count_if(risky != col("was_risky")).alias("risk_flips"),
        )
        .filter("versions > 1")
    )


def compute_drift_by_lead_time(archive: DataFrame, bucket_hours: int = 12) -> DataFrame:
    """Compare earlier forecasts with each slot's final version, grouped by lead-time bucket."""
    versions = slot_versions(
        archive.select(*SLOT_KEY, "run_ts", "slot_id", "t", "weather")
    )
    versions = stage(
        versions.select(
            *SLOT_KEY, "run_ts", "t", is_risky(col("weather")).alias("risky")
        ),
        "versions",
    )
    final_versions = versions.groupBy(*SLOT_KEY).agg(
        count("*").alias("versions"),
        F.max("run_ts").alias("final_run"),
        max_by("t", "run_ts").alias("final_t"),
        max_by("risky", "run_ts").alias("finally_risky"),
    )
    lead_micros = micros_between(col("run_ts"), col("datetime"))
    lead_bucket = (
        floor(lead_micros / (bucket_hours * HOUR * MICROS_PER_SECOND)) * bucket_hours
    )
    error = col("t") - col("final_t")
    return (
        skew_join(
            versions, final_versions.filter("versions > 1").hint("merge"), SLOT_KEY
        )
        .filter("run_ts < final_run")
        .groupBy(lead_bucket.alias("lead_hours"))
        .agg(
            count("*").alias("pairs"),
            count(error).alias("t_pairs"),
            avg(error).alias("t_bias"),
            avg(F.abs(error)).alias("t_mae"),
            expr("count_if(risky AND finally_risky) AS hits"),
            expr("count_if(risky AND NOT finally_risky) AS false_alarms"),
            expr("count_if(finally_risky AND NOT risky) AS misses"),
        )
    )


def get_forecasts_as_of_lead_time(
    archive: DataFrame, lead_hours: int = 24
) -> DataFrame:
    """Return each slot's latest forecast among those received at least ``lead_hours`` before it."""
    lead_micros = micros_between(col("received_at"), col("datetime"))
    return current_slots(
        archive.filter(lead_micros >= lead_hours * HOUR * MICROS_PER_SECOND)
    )
