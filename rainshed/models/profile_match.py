"""Classify whether a profile and a village are the same place, using manual reviews as labels."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    struct,
    try_divide,
)

from rainshed.models.features import feature_vector, is_held_out_entity
from rainshed.operators.combine import skew_join
from rainshed.operators.dedup import first_per_key
from rainshed.silver.matching import with_name_keys
from rainshed.storage.scratch import stage_with_metrics

# Distances in degrees at which each proximity feature decays to 0.5: within a village, between
# neighboring villages, and across a district.
_DISTANCE_SCALES = (0.005, 0.02, 0.1)
# Round scores to this many decimals so that summation order in training does not affect them.
_SCORE_PLACES = 6


def score_reviewed_pairs(
    reviews: DataFrame, profiles: DataFrame, master: DataFrame
) -> DataFrame:
    """Fit a logistic regression on the training entities' reviews and score the held-out pairs."""
    location = struct("village", "district", "lat", "lon")
    profile_locations = with_name_keys(profiles).select(
        "entity_id", location.alias("profile")
    )
    villages = first_per_key(master, ["adm4"], "snapshot_key").select(
        "adm4", location.alias("master")
    )
    pairs = skew_join(
        skew_join(reviews, profile_locations, ["entity_id"]), villages, ["adm4"]
    )

    is_train = ~is_held_out_entity()
    pairs, metrics = stage_with_metrics(
        pairs.select(*reviews.columns, _build_features().alias("features")),
        "reviewed-pairs",
        count_if(is_train).alias("all"),
        count_if(is_train & col("same_place")).alias("same"),
    )
    holdout_df = pairs.filter(~is_train)
    if 0 < metrics["same"] < metrics["all"]:
        train_df = pairs.filter(is_train).withColumn(
            "label", col("same_place").cast("double")
        )
        regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3)
        scored = regression.fit(train_df).transform(holdout_df)
    else:
        scored = holdout_df.withColumn(
            "prediction", lit((metrics["same"] + 1) / (metrics["all"] + 2))
        )
    score = F.round("prediction", _SCORE_PLACES)
    return scored.select(
        *reviews.columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )


def _name_similarity_features(field: str) -> list[Column]:
    """Build exact match, substring, edit distance and missing value features for a name field."""
    left = col(f"profile.{field}")
    right = col(f"master.{field}")
    both_present = (left != "") & (right != "")
    edit_distance = levenshtein(left, right)
    return [
        both_present & (left == right),
        both_present & (left.contains(right) | right.contains(left)),
        both_present & (edit_distance <= 2),
        1 - try_divide(edit_distance, greatest(length(left), length(right))),
        ~both_present,
    ]


def _build_features() -> Column:
    direct_distance = expr("hypot(profile.lat - master.lat, profile.lon - master.lon)")
    swapped_distance = expr("hypot(profile.lon - master.lat, profile.lat - master.lon)")
    distance = least(direct_distance, swapped_distance)
    proximity = [1 / (1 + (distance / scale) ** 2) for scale in _DISTANCE_SCALES]
    name_features = [
        *_name_similarity_features("village"),
        *_name_similarity_features("district"),
    ]
    return feature_vector([*name_features, *proximity, distance.isNull()])
