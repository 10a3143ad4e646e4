"""Tests for building, publishing, exporting and querying the star schema."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rainshed.analytics import dashboard, reports
from rainshed.analytics.filters import FactFilter
from rainshed.errors import InvalidStatementError, MissingInputError
from rainshed.gold import publish
from rainshed.gold.facts import assign_fact_ids
from rainshed.gold.integrity import check_keys
from rainshed.gold.slowly_changing import upsert_villages
from rainshed.gold.star import STAR_EXPORT, Star
from rainshed.gold.statements import run_statement, run_statement_file
from rainshed.schemas import GOLD_TABLES
from rainshed.silver.cleaning import clean_archive
from tests.builders import make_archive_row
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows, table

SQL_INJECTION_NAME = "O'Hara\" OR 1=1 --"


@pytest.fixture(scope="module")
def star(spark):
    archive_rows = [
        make_archive_row(1, "a", 0, t=0.0),
        make_archive_row(2, "a", 1, weather=17),
        make_archive_row(3, "a", 5, t=None, wd=None, weather=1),
        make_archive_row(4, "b", 0, t=-3.0),
        make_archive_row(5, "c", 0, kotkab=SQL_INJECTION_NAME),
    ]
    profiles_df = table(
        spark,
        "entity_id string, adm4 string, populasi bigint, area_km2 double",
        [
            ("Q10", "a", 1000, None),
            ("Q9", "a", 5, 2.0),
            ("Q2", "b", 1000, 1.0),
            ("Q3", "z", 7, 1.0),
        ],
    )
    return Star.numbered(
        assign_fact_ids(clean_archive(table(spark, "forecast_slots", archive_rows))),
        profiles_df,
    )


def test_dropped_slot_leaves_fact_id_gap_but_stays_in_time_dimension(star):
    assert collect_sorted_rows(star.fact_forecast, "fact_id", "waktu_id", "arah_angin")[
        :2
    ] == [(1, 1, "N"), (3, 3, "")]
    assert collect_sorted_rows(star.dim_time.drop("datetime"))[1:] == [
        (2, "2025-12-30", 12, "Selasa", 12, 2025),
        (3, "2025-12-31", 0, "Rabu", 12, 2025),
    ]


def test_village_population_and_area_come_from_profile_with_lowest_entity_id(star):
    villages = collect_sorted_rows(
        star.dim_location, "wilayah_id", "adm4", "populasi", "area_km2"
    )
    assert villages == [(1, "a", 1000, None), (2, "b", 1000, 1.0), (3, "c", None, None)]


def test_publish_and_export_preserve_rows_and_schema(spark, lake, star):
    publish.create_gold_tables(lake)
    publish.export_star(lake)
    assert {spark.table(name).count() for name in GOLD_TABLES} == {0}

    publish.publish_star(lake, star)
    publish.create_gold_tables(lake)
    assert not spark.catalog.getTable("fact_forecast").isTemporary
    assert spark.table("fact_forecast").count() == 4

    for name, df in publish.export_star(lake).tables().items():
        assert lake.gold(name).versions() == range(2)
        assert_same_rows(df, star.tables()[name])
        export_dir = lake.export(STAR_EXPORT) / name
        assert spark.read.parquet(export_dir.uri).schema == GOLD_TABLES[name]
        largest_file = max(
            Path(export_dir.uri).glob("*.parquet"), key=lambda f: f.stat().st_size
        )
        assert (
            pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
        )
    assert all(
        size > 0
        for (size,) in collect_rows(publish.describe_export(lake), "size_bytes")
    )


def test_export_is_atomic_and_existing_readers_keep_their_snapshot(lake, star):
    publish.publish_star(lake, star)
    first_export = publish.export_star(lake)

    filtered_star = replace(star, dim_location=star.dim_location.filter("adm4 = 'c'"))
    failing_star = replace(
        filtered_star, dim_time=star.dim_time.filter("isnull(assert_true(jam < 0))")
    )
    with patch.object(Star, "published", side_effect=[failing_star, filtered_star]):
        with pytest.raises(PySparkException):
            publish.export_star(lake)
        assert_same_rows(Star.exported(lake).dim_location, star.dim_location)
        assert_same_rows(
            publish.export_star(lake).dim_location, filtered_star.dim_location
        )
    assert_same_rows(first_export.dim_location, star.dim_location)


def test_readers_see_dimension_versions_matching_published_facts(lake, star):
    publish.publish_star(lake, star)
    publish.publish_table(lake, "dim_location", star.dim_location.filter("adm4 = 'c'"))
    assert_same_rows(Star.published(lake).dim_location, star.dim_location)


def test_sql_file_supports_parameters_and_alternate_table_names(star, tmp_path):
    sql_file = tmp_path / "é.sql"
    sql_file.write_text(
        "-- Désa\nSELECT adm4 FROM fact_prakiraan_cuaca JOIN dim_location USING (wilayah_id)"
        " WHERE kabupaten = :name;\n",
        encoding="utf-8-sig",
    )
    assert collect_rows(
        run_statement_file(star, str(sql_file), {"name": SQL_INJECTION_NAME})
    ) == [("c",)]
    with pytest.raises(MissingInputError):
        run_statement_file(star, str(tmp_path / "absent.sql"))
    for invalid_sql in ("SELEC 1", "SELECT nothing FROM dim_time"):
        with pytest.raises(InvalidStatementError):
            run_statement(star, invalid_sql)


def test_check_keys_detects_duplicate_primary_and_orphaned_foreign_keys(star):
    assert check_keys(star).filter("violations > 0").isEmpty()
    duplicated_time_df = star.dim_time.union(star.dim_time.filter("waktu_id = 1"))
    invalid_star = replace(
        star,
        dim_time=duplicated_time_df,
        dim_location=star.dim_location.filter("adm4 <> 'a'"),
    )
    assert collect_sorted_rows(check_keys(invalid_star).filter("violations > 0")) == [
        ("foreign", "dim_location", 4, 2),
        ("primary", "dim_time", 4, 2),
    ]


@pytest.mark.parametrize(
    ("fact_filter", "fact_ids"),
    [
        (FactFilter(regency="", risk_levels=[], condition=None, date=""), [1, 3, 4, 5]),
        (FactFilter(min_temperature=0), [1, 5]),
        (FactFilter(max_temperature=0, risk_levels=["Tinggi"]), [1, 4]),
        (FactFilter(regency=SQL_INJECTION_NAME), [5]),
        (FactFilter(condition="Cerah Berawan", date="2025-12-31"), [3]),
    ],
)
def test_fact_filter_selects_matching_facts(star, fact_filter, fact_ids):
    assert [
        fact_id
        for (fact_id,) in collect_sorted_rows(fact_filter.apply(star), "fact_id")
    ] == fact_ids


def test_unknown_grouping_falls_back_to_regency(star):
    groups_df = dashboard.get_top_groups(star, FactFilter(), ["populasi"], limit=1)
    assert collect_rows(groups_df) == [("kabupaten", "Kota", 3, 2, -1.5, 70.0, 4.5)]


def test_population_exposure_sums_distinct_values_unless_per_village(star):
    totals = [
        reports.population_exposure(star, per_village).first()[1]
        for per_village in (False, True)
    ]
    assert totals == [1000, 2000]


def test_upsert_preserves_surrogate_keys_and_ignores_late_rows_from_older_runs(
    spark, lake
):
    def upsert_and_collect(*rows):
        dimension_df = upsert_villages(lake, table(spark, "forecast_slots", rows))
        return collect_sorted_rows(
            dimension_df, "wilayah_id", "adm4", "nama_desa", "action"
        )

    upsert_and_collect(
        make_archive_row(1, "m", run=5, desa="M"),
        make_archive_row(2, "x", run=5, desa="X"),
    )
    second_batch = [
        make_archive_row(3, "m", run=4, desa="Old"),
        make_archive_row(4, "x", run=6, desa=None),
        make_archive_row(5, "a"),
    ]
    expected_villages = [(1, "m", "M"), (2, "x", None), (3, "a", "Desa a")]
    assert upsert_and_collect(*second_batch) == [
        (*village, action)
        for village, action in zip(expected_villages, ["kept", "updated", "inserted"])
    ]
    assert upsert_and_collect(*second_batch) == [
        (*village, "kept") for village in expected_villages
    ]
