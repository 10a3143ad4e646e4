"""Jobs that train and apply models on the input tables, using held-out rows for evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rainshed.models.climate import assign_zones
from rainshed.models.populations import impute_populations
from rainshed.models.profile_match import score_reviewed_pairs
from rainshed.models.revision_bias import correct_early_temperatures
from rainshed.models.risk_levels import impute_risk_levels
from rainshed.plans.inputs import Inputs

TRAIN_BEFORE = datetime(2026, 1, 3, tzinfo=UTC)


def risk_level_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute risk levels from measures alone for slots whose weather code the fact load rejects."""
    return impute_risk_levels(Inputs(spark, data_dir).forecasts())


def temperature_revision_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Bias-correct early temperature forecasts using the revision history of earlier slots."""
    return correct_early_temperatures(
        Inputs(spark, data_dir).table("forecast_slots"), train_before
    )


def learned_profile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict profile-to-village match probabilities with a model trained on reviewed pairs."""
    inputs = Inputs(spark, data_dir)
    return score_reviewed_pairs(
        inputs.table("match_reviews"), inputs.profiles(), inputs.master()
    )


def population_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing populations so that exposure metrics can cover all profiles."""
    return impute_populations(Inputs(spark, data_dir).profiles())


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster villages into four zones by temperature, wind and rain, ignoring admin boundaries."""
    return assign_zones(Inputs(spark, data_dir).forecasts())
