"""Data-quality reports on the Silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from rainshed.bronze.snapshots import get_latest_snapshots
from rainshed.functions.coercion import coerce
from rainshed.functions.numbers import percent
from rainshed.functions.text import name_key
from rainshed.gold.dimensions import build_weather_dimension
from rainshed.schemas import SLOT_FIELDS, SLOT_KEY, TEXT
from rainshed.silver.cleaning import cleaning_counts, has_key
from rainshed.silver.documents import flatten_snapshots, parse_documents
from rainshed.silver.profiles import flatten_bindings, is_named_entity


def build_cleaning_report(snapshots: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Count what each Silver cleaning rule drops or sets to null, with one row per ``metric``."""
    distinct_slot_count = count_distinct(when(has_key(), struct(*SLOT_KEY))).alias(
        "slots_kept"
    )
    slot_metrics = flatten_snapshots(get_latest_snapshots(snapshots)).agg(
        *cleaning_counts(), distinct_slot_count
    )
    slot_metrics = slot_metrics.withColumn(
        "duplicates", expr("slots_read - missing_key - slots_kept")
    )
    profile_metrics = flatten_bindings(raw_profiles).agg(
        count("*").alias("bindings_read"),
        count_if(is_named_entity()).alias("bindings_kept"),
        count_distinct(when(is_named_entity(), col("entity_id"))).alias("profiles"),
    )
    return slot_metrics.unpivot([], None, "metric", "n").union(
        profile_metrics.unpivot([], None, "metric", "n")
    )


def find_parse_failures(snapshots: DataFrame) -> DataFrame:
    """Count parse failures per ``field`` and ``raw_value``, with the first and last run seen."""
    typed_fields = {name: dtype for name, dtype in SLOT_FIELDS.items() if dtype != TEXT}

    def get_slot_failures(slot: Column) -> Column:
        failures = [
            when(
                slot[name].isNotNull() & coerce(slot[name], dtype).isNull(),
                struct(lit(name).alias("field"), slot[name].alias("raw_value")),
            )
            for name, dtype in typed_fields.items()
        ]
        return array_compact(array(*failures))

    return (
        parse_documents(snapshots, typed_fields)
        .select("run_stamp", inline(flatten(transform("slots", get_slot_failures))))
        .groupBy("field", "raw_value")
        .agg(
            count("*").alias("slots"),
            F.min("run_stamp").alias("first_run"),
            F.max("run_stamp").alias("last_run"),
        )
    )


def compute_completeness(forecasts: DataFrame) -> DataFrame:
    """Return per-column completeness with the table's row count, village count and time range."""
    columns = forecasts.columns
    by_village = forecasts.groupBy(col("adm4").alias("village")).agg(
        count("*").alias("total_rows"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        *[count(name).alias(name) for name in columns],
    )
    overall = by_village.agg(
        zeroifnull(F.sum("total_rows")).alias("total_rows"),
        count("village").alias("villages"),
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
        *[zeroifnull(F.sum(name)).alias(name) for name in columns],
    )
    summary_cols = overall.drop(*columns).columns
    non_null_pct = percent(col("non_null"), col("total_rows")).alias("percent_non_null")
    per_column = overall.unpivot(summary_cols, columns, "column_name", "non_null")
    return per_column.select("column_name", "non_null", non_null_pct, *summary_cols)


def detect_label_drift(forecasts: DataFrame) -> DataFrame:
    """Compare each weather code and label in the feed with the weather dimension's description."""
    labels = forecasts.groupBy("weather", "weather_desc").agg(
        count("*").alias("slots"), count_distinct("adm4").alias("villages")
    )
    dimension = build_weather_dimension(forecasts.sparkSession)
    descriptions = broadcast(
        dimension.selectExpr("bigint(kode_cuaca) AS weather", "deskripsi")
    )
    status = (
        when(isnull("weather"), "no_code")
        .when(isnull("deskripsi"), "unknown_code")
        .when(name_key(col("weather_desc")) == name_key(col("deskripsi")), "same")
        .otherwise("differs")
    )
    return labels.join(descriptions, "weather", "left").select(
        "weather",
        "weather_desc",
        "deskripsi",
        status.alias("status"),
        "slots",
        "villages",
    )
