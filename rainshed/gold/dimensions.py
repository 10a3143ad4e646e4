"""The location, weather and time dimensions of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, hour, lit, month, weekday, year

from rainshed.functions.literals import collection_literal, literal_table
from rainshed.operators.dedup import first_per_key
from rainshed.operators.numbering import number_rows
from rainshed.schemas import GOLD_TABLES
from rainshed.silver.matching import select_primary_profiles
from rainshed.weather import CONDITIONS

# The Indonesian names of the weekdays, Monday first.
WEEKDAYS = ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]

# Silver-to-Gold mapping for the location columns whose names differ.
LOCATION_NAMES = {"desa": "nama_desa", "kotkab": "kabupaten"}


def select_gold_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the Gold table's columns that are present in ``df``, in schema order."""
    input_columns = set(df.columns)
    return df.select(
        *[name for name in GOLD_TABLES[table_name].names if name in input_columns]
    )


def build_weather_dimension(spark: SparkSession) -> DataFrame:
    """Build the dimension of known weather codes with their descriptions and risk levels."""
    codes, descriptions, risk_levels = zip(*CONDITIONS)
    conditions = literal_table(
        spark,
        cuaca_id=list(range(1, len(codes) + 1)),
        kode_cuaca=[str(code) for code in codes],
        deskripsi=list(descriptions),
        kategori_risiko=list(risk_levels),
    )
    return conditions.to(GOLD_TABLES["dim_weather"])


def extract_local_times(forecasts: DataFrame) -> DataFrame:
    """Return the distinct local forecast times with their calendar fields. Gaps are not filled."""
    times = forecasts.selectExpr("local_datetime AS datetime").dropna().distinct()
    return times.withColumns(
        {
            "tanggal": col("datetime").cast("date").cast("string"),
            "jam": hour("datetime"),
            "hari": get(
                collection_literal(WEEKDAYS, "array<string>"), weekday("datetime")
            ),
            "bulan": month("datetime"),
            "tahun": year("datetime"),
        }
    )


def extract_villages(
    forecasts: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Return one row per village from its earliest slot, with its profile's population and area."""
    earliest = first_per_key(forecasts, ["adm4"], "datetime").withColumnsRenamed(
        LOCATION_NAMES
    )
    if profiles is None:
        null_columns = {
            "populasi": lit(None).cast("bigint"),
            "area_km2": lit(None).cast("double"),
        }
        return select_gold_columns(earliest.withColumns(null_columns), "dim_location")
    profile_attributes = select_primary_profiles(profiles).select(
        "adm4", "populasi", "area_km2"
    )
    return select_gold_columns(
        earliest.join(profile_attributes, "adm4", "left"), "dim_location"
    )


def build_time_dimension(forecasts: DataFrame) -> DataFrame:
    """Build the time dimension, with surrogate keys starting at 1 in local time order."""
    return _with_surrogate_key(extract_local_times(forecasts), "datetime", "dim_time")


def build_location_dimension(
    forecasts: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Build the location dimension, with surrogate keys starting at 1 in village code order."""
    return _with_surrogate_key(
        extract_villages(forecasts, profiles), "adm4", "dim_location"
    )


def build_natural_key_time_dimension(forecasts: DataFrame) -> DataFrame:
    """Build the time dimension, using the local time as its key."""
    return extract_local_times(forecasts).withColumn("waktu_id", col("datetime"))


def build_natural_key_location_dimension(
    forecasts: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Build the location dimension, using the village code as its key."""
    return extract_villages(forecasts, profiles).withColumn("wilayah_id", col("adm4"))


def _with_surrogate_key(df: DataFrame, natural_key: str, table_name: str) -> DataFrame:
    key = GOLD_TABLES[table_name][0]
    numbered = number_rows(df, [natural_key], key.name)
    return select_gold_columns(
        numbered.withColumn(key.name, col(key.name).cast(key.dataType)), table_name
    )
