"""The fact table: one row per village and slot, with foreign keys to the three dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from rainshed.functions.times import whole_seconds
from rainshed.gold.dimensions import (
    select_gold_columns,
    extract_local_times,
    build_weather_dimension,
)
from rainshed.operators.numbering import number_rows
from rainshed.schemas import SLOT_KEY
from rainshed.storage.scratch import stage

# Silver-to-Gold mapping for the measure column names.
MEASURE_NAMES = {"t": "suhu", "hu": "kelembaban", "ws": "kecepatan_angin"}
FACT_SOURCE_COLUMNS = [*SLOT_KEY, "local_datetime", "weather", *MEASURE_NAMES, "wd"]


def assign_fact_ids(forecasts: DataFrame) -> DataFrame:
    """Assign each Silver row a ``fact_id``. Rows that are later dropped leave gaps in the ids."""
    return number_rows(forecasts, SLOT_KEY, "fact_id")


def look_up_dimension_ids(
    forecasts: DataFrame,
    dim_location: DataFrame | None,
    dim_weather: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Add the three dimension ids, each null where its lookup finds no match.

    Without a location dimension the village code itself is the id. Only the weather dimension has a
    fixed size; the planner broadcasts the other two when their stored size allows it.
    """
    weather_ids = dim_weather.selectExpr("bigint(kode_cuaca) AS weather", "cuaca_id")
    time_ids = dim_time.selectExpr("datetime AS local_second", "waktu_id")
    joined = (
        forecasts.withColumn("local_second", whole_seconds(col("local_datetime")))
        .join(broadcast(weather_ids), "weather", "left")
        .join(time_ids, "local_second", "left")
        .drop("local_second")
    )
    if dim_location is None:
        return joined.withColumn("wilayah_id", col("adm4"))
    return joined.join(dim_location.select("adm4", "wilayah_id"), "adm4", "left")


def build_fact_table(
    forecasts: DataFrame,
    dim_location: DataFrame | None,
    dim_weather: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Build facts from forecasts that match all three dimensions, with the available measures."""
    matched = look_up_dimension_ids(
        forecasts, dim_location, dim_weather, dim_time
    ).filter(has_all_ids())
    return select_gold_columns(
        matched.withColumns(fact_measures(forecasts)), "fact_forecast"
    )


def has_all_ids() -> Column:
    """Check whether all three dimension lookups succeeded. The result is never null."""
    return expr(
        "wilayah_id IS NOT NULL AND cuaca_id IS NOT NULL AND waktu_id IS NOT NULL"
    )


def fact_measures(forecasts: DataFrame) -> dict[str, Column]:
    """Map Gold measure names to expressions for the Silver measures present in ``forecasts``."""
    input_columns = forecasts.columns
    measures = {
        new: col(old).cast("double")
        for old, new in MEASURE_NAMES.items()
        if old in input_columns
    }
    if "wd" in input_columns:
        measures["arah_angin"] = coalesce("wd", lit(""))
    return measures


def find_rejected_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the Silver rows that produce no fact, flagging failed weather and time lookups."""
    slots = stage(forecasts.select(*SLOT_KEY, "local_datetime", "weather"), "forecasts")
    times = stage(
        extract_local_times(slots).selectExpr("datetime", "datetime AS waktu_id"),
        "times",
    )
    return (
        look_up_dimension_ids(
            slots, None, build_weather_dimension(slots.sparkSession), times
        )
        .selectExpr(
            *slots.columns,
            "cuaca_id IS NULL AS weather_missed",
            "waktu_id IS NULL AS time_missed"
        )
        .filter("weather_missed OR time_missed")
    )
