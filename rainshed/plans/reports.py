"""Standard risk reports, computed directly from the slot archive and the profiles.

To run them on a published lake instead, pass ``Star.published(lake)`` to ``analytics.reports``.
"""

from pyspark.sql import DataFrame, SparkSession

from rainshed.analytics import exposure, reports
from rainshed.plans.inputs import Inputs

_VILLAGE_NAMES = ["kotkab", "kecamatan", "desa"]


def risky_temperature_by_regency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature and humidity per regency during high or extreme risk weather."""
    return reports.risky_temperatures(
        Inputs(spark, data_dir).star(["kotkab", "t", "hu"])
    )


def affected_villages_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize at-risk villages and wind speeds per district."""
    return reports.affected_districts(
        Inputs(spark, data_dir).star(["kotkab", "kecamatan", "ws"])
    )


def condition_share_by_regency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weather condition's share of forecasts per regency, for populated villages."""
    star = Inputs(spark, data_dir).star(["kotkab"], with_profiles=True)
    return reports.condition_shares(star, populated_only=True)


def hottest_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 villages by mean forecast temperature."""
    return reports.hottest(Inputs(spark, data_dir).star([*_VILLAGE_NAMES, "t", "hu"]))


def risk_exposure_by_regency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count villages and forecasts at high or extreme risk per regency."""
    return reports.risk_exposure(Inputs(spark, data_dir).star(["kotkab", "t", "hu"]))


def village_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 villages by frequency of high or extreme risk forecasts."""
    star = Inputs(spark, data_dir).star([*_VILLAGE_NAMES, "provinsi", "t", "hu", "ws"])
    return reports.risk_ranking(star)


def population_exposure_by_regency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population exposed to high or extreme risk weather per regency."""
    star = Inputs(spark, data_dir).star(["kotkab", "t", "hu"], with_profiles=True)
    return reports.population_exposure(star)


def preset_affected_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 districts by number of at-risk villages (dashboard preset)."""
    return affected_villages_by_district(spark, data_dir).limit(50)


def preset_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's share per regency across all villages (dashboard preset)."""
    return reports.condition_shares(Inputs(spark, data_dir).star(["kotkab"]))


def preset_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 village names most often at risk, ignoring province (dashboard preset)."""
    star = Inputs(spark, data_dir).star([*_VILLAGE_NAMES, "t", "hu", "ws"])
    return reports.risk_ranking(star, names=["kabupaten", "kecamatan", "nama_desa"])


def population_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-risk population per regency and day, counting each village once."""
    star = Inputs(spark, data_dir).star(["kotkab"], with_profiles=True)
    return exposure.daily_population_exposure(star)


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count villages with population data per regency, to gauge how much exposure undercounts."""
    return exposure.village_coverage(
        Inputs(spark, data_dir).unbuilt_star(with_profiles=True)
    )


def density_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regency's top 10 villages by at-risk forecasts times population density."""
    star = Inputs(spark, data_dir).star(["kotkab", "desa"], with_profiles=True)
    return exposure.density_priorities(star)


def admin_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk from villages to provinces and rank each area within its parent."""
    return exposure.rollup_risk_by_area(Inputs(spark, data_dir).forecasts())
