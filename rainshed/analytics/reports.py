"""Standard risk reports on the star schema.

Locations are grouped by name, so those sharing a name are merged unless a report says otherwise.
Null names form their own group. "Risky" means a risk level of high or extreme.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    sum_distinct,
    zeroifnull,
)

from rainshed.analytics.totals import mean, filter_risky_facts, aggregate_by_village
from rainshed.functions.numbers import percent, round_half_up
from rainshed.gold.star import Star


def risky_temperatures(star: Star) -> DataFrame:
    """Summarize temperature and humidity of risky facts per regency, warmest first."""
    return (
        _risky_villages(star, "kabupaten")
        .groupBy("kabupaten")
        .agg(
            F.sum("facts").alias("jumlah_prakiraan"),
            mean("suhu", 2).alias("rata_suhu"),
            F.max("suhu_max").alias("suhu_tertinggi"),
            F.min("suhu_min").alias("suhu_terendah"),
            mean("kelembaban", 1).alias("rata_kelembaban"),
        )
        .orderBy(desc("rata_suhu"))
    )


def affected_districts(star: Star) -> DataFrame:
    """Return village count and wind speeds for each district's risky facts, highest count first."""
    group_cols = ["kabupaten", "kecamatan"]
    return (
        _risky_villages(star, *group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("jumlah_wilayah_terdampak"),
            mean("kecepatan_angin", 1).alias("rata_kecepatan_angin"),
            F.max("kecepatan_angin_max").alias("angin_maks"),
        )
        .orderBy(desc("jumlah_wilayah_terdampak"), *map(asc_nulls_last, group_cols))
    )


def condition_shares(star: Star, populated_only: bool = False) -> DataFrame:
    """Return each weather condition's frequency and percentage of facts within each regency."""
    group_cols = ["kabupaten", "deskripsi", "kategori_risiko"]
    totals = star.describe(
        aggregate_by_village(star.fact_forecast, "cuaca_id"), *group_cols, "populasi"
    )
    if populated_only:
        totals = totals.filter("populasi > 0")
    regency_total = F.sum("frekuensi").over(Window.partitionBy("kabupaten"))
    return (
        totals.groupBy(*group_cols)
        .agg(F.sum("facts").alias("frekuensi"))
        .withColumn(
            "persen_dari_kabupaten",
            round_half_up(percent(col("frekuensi"), regency_total), 2),
        )
        .withColumnRenamed("deskripsi", "kondisi_cuaca")
        .orderBy(asc_nulls_last("kabupaten"), desc("frekuensi"))
    )


def hottest(star: Star, limit: int = 10) -> DataFrame:
    """Return the top villages by mean temperature, grouping by id and breaking ties by code."""
    location_cols = ["adm4", "nama_desa", "kecamatan", "kabupaten"]
    totals = aggregate_by_village(star.fact_forecast.filter("suhu IS NOT NULL"))
    return (
        star.describe(totals, *location_cols)
        .groupBy("wilayah_id", *location_cols)
        .agg(
            F.sum("facts").alias("jumlah_prakiraan"),
            mean("suhu", 2).alias("rata_suhu"),
            F.max("suhu_max").alias("suhu_maks"),
            F.min("suhu_min").alias("suhu_min"),
            mean("kelembaban", 1).alias("rata_kelembaban"),
        )
        .orderBy(desc("rata_suhu"), "adm4")
        .limit(limit)
        .drop("wilayah_id", "adm4")
    )


def risk_exposure(star: Star) -> DataFrame:
    """Summarize at-risk villages and risky facts per regency, highest fact count first."""
    by_regency = _risky_villages(star, "kabupaten").groupBy("kabupaten")
    return by_regency.agg(*_exposure_aggregates()).orderBy(
        desc("total_prakiraan_ekstrem")
    )


def population_exposure(star: Star, per_village: bool = False) -> DataFrame:
    """Return ``risk_exposure`` with the at-risk population as the first metric and sort key.

    By default, this follows the established metric and sums distinct population values, so two
    villages with equal populations count once. Set ``per_village`` to count every village.
    """
    total_population = F.sum("populasi") if per_village else sum_distinct("populasi")
    return (
        _risky_villages(star, "kabupaten", "populasi")
        .groupBy("kabupaten")
        .agg(
            total_population.alias("total_populasi_terdampak"), *_exposure_aggregates()
        )
        .orderBy(desc("total_populasi_terdampak"))
    )


def risk_ranking(
    star: Star,
    names: Sequence[str] = ("kabupaten", "kecamatan", "nama_desa", "provinsi"),
    limit: int = 20,
) -> DataFrame:
    """Return the top locations by risky fact count, breaking ties by ``names`` in order."""
    return (
        _risky_villages(star, *names)
        .groupBy(*names)
        .agg(
            F.sum("facts").alias("frekuensi_risiko"),
            mean("suhu", 2).alias("rata_suhu"),
            mean("kelembaban", 1).alias("rata_kelembaban"),
            mean("kecepatan_angin", 2).alias("rata_angin_ms"),
        )
        .orderBy(desc("frekuensi_risiko"), *map(asc_nulls_last, names))
        .limit(limit)
    )


def regency_overview(star: Star) -> DataFrame:
    """Summarize population, facts and temperature per regency, including villages with no facts."""
    totals = aggregate_by_village(star.facts_with("kategori_risiko"))
    return (
        star.dim_location.join(totals, "wilayah_id", "left")
        .groupBy("kabupaten")
        .agg(
            count("*").alias("villages"),
            F.sum("populasi").alias("populasi"),
            zeroifnull(F.sum("facts")).alias("facts"),
            zeroifnull(F.sum("risky_facts")).alias("risky_facts"),
            mean("suhu").alias("mean_suhu"),
        )
    )


def _risky_villages(star: Star, *columns: str) -> DataFrame:
    return star.describe(aggregate_by_village(filter_risky_facts(star)), *columns)


def _exposure_aggregates() -> list[Column]:
    return [
        count("*").alias("jumlah_wilayah_terdampak"),
        F.sum("facts").alias("total_prakiraan_ekstrem"),
        mean("suhu", 2).alias("rata_suhu"),
        mean("kelembaban", 1).alias("rata_kelembaban"),
    ]
