"""Impute the population, which is missing from most village profiles."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from rainshed.functions.text import name_key
from rainshed.models.features import feature_vector, is_held_out_entity
from rainshed.operators.combine import skew_join
from rainshed.storage.scratch import stage_with_metrics

_TYPE_BUCKETS = 32
# Shrink each district's effect as if it had this many extra villages with zero residual.
_DISTRICT_PRIOR = 2


def impute_populations(profiles: DataFrame) -> DataFrame:
    """Return a ``predicted`` population for held-out profiles and those without an ``actual`` one.

    Log population is regressed on village type and log area. The residuals are averaged by
    district and added back. Predictions are clipped to the range of the training data.
    """
    is_train = isnotnull("actual") & ~is_held_out_entity()
    label = when(is_train, log("actual"))
    attributes = profiles.select(
        "entity_id",
        "parent_id",
        when(col("populasi") > 0, col("populasi")).alias("actual"),
        when(col("area_km2") > 0, log("area_km2")).alias("log_area"),
        name_key(col("tipe")).alias("kind"),
    )
    df, metrics = stage_with_metrics(
        attributes,
        "population-examples",
        F.min(label).alias("low"),
        F.max(label).alias("high"),
    )
    if metrics["low"] is None:
        return df.selectExpr("entity_id", "actual", "double(NULL) AS predicted")

    area = feature_vector([col("log_area"), isnull("log_area")])
    df = df.withColumns({"area": area, "label": label})
    hasher = FeatureHasher(
        numFeatures=_TYPE_BUCKETS, inputCols=["kind"], outputCol="type"
    )
    df = hasher.transform(df)
    df = VectorAssembler(inputCols=["area", "type"], outputCol="features").transform(df)
    regression = LinearRegression(solver="normal", regParam=1e-3)
    scored = regression.fit(df.filter(is_train)).transform(df)

    effect = F.sum(expr("label - prediction")) / (count("*") + _DISTRICT_PRIOR)
    district_effects = (
        scored.filter(is_train).groupBy("parent_id").agg(effect.alias("effect"))
    )
    estimate = col("prediction") + zeroifnull("effect")
    clipped = least(greatest(estimate, lit(metrics["low"])), lit(metrics["high"]))
    to_impute = skew_join(
        scored.filter(~is_train), district_effects, ["parent_id"], "left"
    )
    return to_impute.select("entity_id", "actual", exp(clipped).alias("predicted"))
