"""Impute the risk level of slots whose weather code is missing or unknown."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, isnotnull, lit

from rainshed.functions.times import utc_date
from rainshed.models.features import feature_vector
from rainshed.schemas import SLOT_KEY
from rainshed.storage.scratch import stage_counting
from rainshed.weather import score_to_risk_level, risk_score

_MEASURES = ["tcc", "tp", "vs", "hu", "ws", "t"]
# Lower than any valid value, so that a single split can isolate slots with a missing measure.
_MISSING_SENTINEL = -1000.0
_HOLDOUT_INTERVAL_DAYS = 5


def impute_risk_levels(forecasts: DataFrame, max_depth: int = 7) -> DataFrame:
    """Return a ``predicted`` risk level for held-out slots and those without an ``actual`` one.

    Levels follow thresholds of cloud, rain and visibility, which suits a decision tree. Every fifth
    day of the month is held out entirely to avoid leakage between correlated slots of the same day.
    """
    is_held_out = dayofmonth(utc_date(col("datetime"))) % _HOLDOUT_INTERVAL_DAYS == 0
    is_train = isnotnull("label") & ~is_held_out
    labeled = forecasts.select(
        *SLOT_KEY, *_MEASURES, risk_score(col("weather")).alias("label")
    )
    slots, train_count = stage_counting(labeled, "risk-examples", is_train)
    slots = slots.withColumn(
        "features", feature_vector([col(m) for m in _MEASURES], _MISSING_SENTINEL)
    )

    if train_count:
        tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, seed=0)
        scored = tree.fit(slots.filter(is_train)).transform(slots.filter(~is_train))
    else:
        scored = slots.withColumn("prediction", lit(None))
    return scored.select(
        *SLOT_KEY,
        score_to_risk_level(col("label")).alias("actual"),
        score_to_risk_level(col("prediction").cast("int")).alias("predicted"),
    )
