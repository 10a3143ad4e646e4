"""Test the models for accuracy on held-out samples, data leakage and insufficient training data."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, lit, log, upper, when

from rainshed.models.climate import assign_zones
from rainshed.models.features import is_held_out_entity
from rainshed.models.populations import impute_populations
from rainshed.models.profile_match import score_reviewed_pairs
from rainshed.models.revision_bias import correct_early_temperatures
from rainshed.models.risk_levels import impute_risk_levels
from rainshed.plans import models
from rainshed.plans.inputs import Inputs
from rainshed.storage.scratch import stage
from tests.builders import START, make_archive_row
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_dir,
    collect_sorted_rows,
    table,
    utc,
)

PROFILES_SCHEMA = (
    "entity_id string, populasi bigint, area_km2 double, tipe string, parent_id string"
)


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def test_risk_level_imputation_meets_accuracy_threshold_on_held_out_days(spark):
    slots_pdf = to_pandas_df(models.risk_level_imputation(spark, sample_dir("sf0.01")))
    assert slots_pdf.predicted.notna().all()
    labelled_pdf = slots_pdf.dropna()
    assert len(labelled_pdf) >= 1000
    assert (labelled_pdf.actual == labelled_pdf.predicted).mean() >= 0.85


def test_risk_level_imputation_with_zero_or_one_training_example(spark):
    null_features = dict.fromkeys(["t", "hu", "ws", "tp"])
    held_out_row = make_archive_row(1, weather=0, **null_features)
    for rows, expected in [
        ([held_out_row], None),
        ([held_out_row, make_archive_row(2, step=8)], "Tinggi"),
    ]:
        imputed_df = impute_risk_levels(table(spark, "forecast_slots", rows))
        assert collect_rows(imputed_df, "actual", "predicted") == [("Rendah", expected)]


def test_temperature_correction_reduces_mean_absolute_error(spark):
    slots_pdf = to_pandas_df(
        models.temperature_revision_model(spark, sample_dir("sf0.01"))
    )
    assert len(slots_pdf) >= 1000
    mae = (slots_pdf.predicted_t - slots_pdf.final_t).abs().mean(skipna=False)
    assert mae <= 0.8 * (slots_pdf.first_t - slots_pdf.final_t).abs().mean()


def test_temperature_correction_with_zero_or_one_training_example(spark):
    versions = [make_archive_row(1, t=20.0), make_archive_row(2, run=1, t=22.0)]
    versions += [
        make_archive_row(3, step=8, t=20.0),
        make_archive_row(4, step=8, run=1, t=50.0),
    ]
    archive_df = table(spark, "forecast_slots", versions)
    assert (
        collect_rows(correct_early_temperatures(archive_df, START), "predicted_t")
        == [(20.0,)] * 2
    )
    corrected_df = correct_early_temperatures(archive_df, utc("2025-12-31"))
    assert collect_rows(corrected_df, "predicted_t") == [(22.0,)]


def test_match_model_meets_f1_threshold_and_ignores_held_out_labels_and_case(spark):
    inputs = Inputs(spark, sample_dir("sf0.1"))
    profiles_df = stage(inputs.profiles(), "profiles")
    master_df = stage(inputs.master(), "master")
    reviews_df = inputs.table("match_reviews")
    scored_df = score_reviewed_pairs(reviews_df, profiles_df, master_df)

    pairs_pdf = to_pandas_df(scored_df)
    assert len(pairs_pdf) >= 500
    assert pairs_pdf.score.between(0, 1).all()
    assert (pairs_pdf.predicted == (pairs_pdf.score >= 0.5)).all()
    true_positives = (pairs_pdf.predicted & pairs_pdf.same_place).sum()
    assert (
        2 * true_positives / (pairs_pdf.predicted.sum() + pairs_pdf.same_place.sum())
        >= 0.9
    )

    flipped_labels_df = reviews_df.withColumn(
        "same_place", col("same_place") != is_held_out_entity()
    )
    uppercased_df = profiles_df.withColumn(
        "nama_wilayah", concat(upper("nama_wilayah"), lit("\xa0"))
    )
    rescored_df = score_reviewed_pairs(
        flipped_labels_df.repartition(3), uppercased_df, master_df
    )
    assert_same_rows(rescored_df, scored_df.select("review_id", "score"))

    untrained_scores_df = score_reviewed_pairs(
        reviews_df.filter(is_held_out_entity()), profiles_df, master_df
    )
    assert set(collect_rows(untrained_scores_df, "score")) == {(0.5,)}


def test_population_imputation_beats_mean_baseline_without_leakage(spark):
    profiles_df = stage(Inputs(spark, sample_dir("sf0.1")).profiles(), "profiles")
    imputed_df = impute_populations(profiles_df)
    assert (to_pandas_df(imputed_df).predicted > 0).all()

    log_pdf = np.log(to_pandas_df(imputed_df)[["actual", "predicted"]].dropna())
    (mean_log_population,) = (
        profiles_df.filter(~is_held_out_entity()).agg(avg(log("populasi"))).first()
    )
    assert len(log_pdf) >= 200
    assert np.linalg.norm(log_pdf.actual - log_pdf.predicted) <= 0.8 * np.linalg.norm(
        log_pdf.actual - mean_log_population
    )

    masked_population = when(is_held_out_entity(), 1).otherwise(col("populasi"))
    reimputed_df = impute_populations(
        profiles_df.withColumn("populasi", masked_population)
    )
    assert_same_rows(reimputed_df, imputed_df.select("entity_id", "predicted"))


def test_population_imputation_with_zero_or_one_training_example(spark):
    rows_to_impute = [("Q10", 5, 1e300, "other", None), ("Q14", -3, None, None, None)]
    for training_rows, expected in [
        ([], None),
        ([("Q15", 800, 2.0, "desa", "Q9")], pytest.approx(800)),
    ]:
        imputed_df = impute_populations(
            table(spark, PROFILES_SCHEMA, rows_to_impute + training_rows)
        )
        assert collect_sorted_rows(imputed_df) == [
            ("Q10", 5, expected),
            ("Q14", None, expected),
        ]


def test_climate_zones_explain_most_variance_between_villages(spark):
    villages_pdf = to_pandas_df(models.climate_zones(spark, sample_dir("sf0.01")))
    means = villages_pdf[["mean_t", "mean_ws", "mean_tp"]]
    standardised = (means - means.mean()) / means.std(ddof=0)
    residuals = standardised - standardised.groupby(villages_pdf.zone).transform("mean")
    assert set(villages_pdf.zone) == {1, 2, 3, 4}
    assert (residuals**2).sum().sum() <= 0.3 * (standardised**2).sum().sum()


@pytest.mark.parametrize(
    "temperatures", [[], [20.0] * 3, [20.0] * 300 + [20.000001, 20.000002, 40.0]]
)
def test_zone_count_matches_distinct_climate_count(spark, temperatures):
    rows = [
        make_archive_row(index, str(index), t=t) for index, t in enumerate(temperatures)
    ]
    zones = set(
        collect_rows(
            assign_zones(table(spark, "forecast_slots", rows)), "mean_t", "zone"
        )
    )
    assert len(zones) == len({zone for _, zone in zones}) == len(set(temperatures))
