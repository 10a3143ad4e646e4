"""Correct early temperature forecasts for systematic revision bias."""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    expr,
    lit,
    max_by,
    min_by,
    sin,
    unix_seconds,
)

from rainshed.functions.times import DAY, MICROS_PER_SECOND, micros_between
from rainshed.models.features import feature_vector
from rainshed.schemas import SLOT_KEY
from rainshed.silver.cleaning import slot_versions
from rainshed.storage.scratch import stage_counting


def correct_early_temperatures(archive: DataFrame, train_before: datetime) -> DataFrame:
    """Train on revised slots before ``train_before`` and predict later ones' final temperature.

    Early forecasts overstate the diurnal range, more so at longer lead times. The revision is
    therefore regressed on time of day, first temperature, and their interactions with lead time.
    """
    versions = slot_versions(archive.select(*SLOT_KEY, "run_ts", "slot_id", "t"))
    revised = (
        versions.groupBy(*SLOT_KEY)
        .agg(
            F.min("run_ts").alias("first_run"),
            min_by("t", "run_ts").alias("first_t"),
            max_by("t", "run_ts").alias("final_t"),
            count("*").alias("versions"),
        )
        .filter("versions > 1 AND first_t IS NOT NULL AND final_t IS NOT NULL")
    )
    is_train = col("datetime") < train_before
    slots, train_count = stage_counting(revised, "revision-examples", is_train)
    slots = slots.withColumns(
        {"features": _build_features(), "label": expr("final_t - first_t")}
    )

    if train_count:
        regression = LinearRegression(solver="normal", regParam=1e-4)
        scored = regression.fit(slots.filter(is_train)).transform(
            slots.filter(~is_train)
        )
    else:
        scored = slots.withColumn("prediction", lit(0.0))
    return scored.selectExpr(
        *SLOT_KEY, "first_t", "final_t", "first_t + prediction AS predicted_t"
    )


def _build_features() -> Column:
    lead_days = micros_between(col("first_run"), col("datetime")) / (
        DAY * MICROS_PER_SECOND
    )
    angle = unix_seconds("datetime") % DAY * (2 * math.pi / DAY)
    features = [sin(angle), cos(angle), col("first_t")]
    return feature_vector(
        [lead_days, *features, *[lead_days * feature for feature in features]]
    )
