"""Cleaning rules that transform typed slots into Silver forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnan, isnotnull, when

from rainshed.functions.numbers import finite_or_null
from rainshed.operators.dedup import first_per_key
from rainshed.schemas import FORECAST_COLUMNS, SLOT_KEY
from rainshed.session import once_per_application
from rainshed.storage.scratch import stage

# Physically valid range of each measure, inclusive: temperature in degrees Celsius, relative
# humidity in percent, wind speed and precipitation.
VALID_RANGES = {
    "t": (-5, 55),
    "hu": (0, 100),
    "ws": (0, float("inf")),
    "tp": (0, float("inf")),
}


def has_village() -> Column:
    """Check whether a slot has a non-empty village code. Never evaluates to null."""
    return expr("adm4 IS NOT NULL AND adm4 <> ''")


def has_key() -> Column:
    """Check whether a slot has both a village code and a timestamp. Never evaluates to null."""
    return has_village() & isnotnull("datetime")


def is_impossible(measure: str) -> Column:
    """Check whether a measure is out of range. Null and NaN count as missing and return false."""
    value = col(measure)
    return value.isNotNull() & ~isnan(value) & ~value.between(*VALID_RANGES[measure])


def nullify_invalid_values(slots: DataFrame) -> DataFrame:
    """Replace NaN, infinite and out-of-range values with null in any Silver columns present."""
    columns = [
        name
        for name, dtype in slots.dtypes
        if dtype == "double" or name in VALID_RANGES
    ]
    return slots.withColumns({name: _valid_or_null(name) for name in columns})


@once_per_application
def _valid_or_null(name: str) -> Column:
    value = col(name)
    if name in VALID_RANGES:
        return when(value.between(*VALID_RANGES[name]), finite_or_null(value))
    return finite_or_null(value)


def current_slots(archive: DataFrame) -> DataFrame:
    """Return the cleaned row from the latest run for each village and timestamp.

    Ties are broken by document order. This can be applied incrementally: running it on its own
    output plus new rows is equivalent to running it on all rows at once.
    """
    keyed_slots = archive.filter(has_key())
    return nullify_invalid_values(
        first_per_key(keyed_slots, SLOT_KEY, desc("run_ts"), "slot_id")
    )


def clean_archive(archive: DataFrame) -> DataFrame:
    """Build Silver forecasts from an archive of flattened slots."""
    return current_slots(archive).select(*FORECAST_COLUMNS)


def earliest_slots(archive: DataFrame) -> DataFrame:
    """Return each village's earliest current slot without cleaning its other slots.

    The earliest timestamps are computed from the key columns, so only matching rows are sorted.
    """
    keyed_slots = archive.filter(has_key())
    min_times = stage(
        keyed_slots.groupBy("adm4").agg(F.min("datetime").alias("datetime")),
        "earliest-times",
    )
    return current_slots(
        keyed_slots.join(min_times, SLOT_KEY, "left_semi").select(archive.columns)
    )


def slot_versions(archive: DataFrame) -> DataFrame:
    """Return the full forecast history: one cleaned row per village, timestamp and run."""
    keyed_slots = archive.filter(has_key())
    return nullify_invalid_values(
        first_per_key(keyed_slots, [*SLOT_KEY, "run_ts"], "slot_id")
    )


def clean_flattened(flattened: DataFrame) -> DataFrame:
    """Build Silver forecasts, including ``run_stamp``, from the flattened latest snapshots.

    Slots are deduplicated by lowest object path, then by document order.
    """
    deduplicated = first_per_key(
        flattened.filter(has_key()), SLOT_KEY, "object_path", "slot_no"
    )
    return nullify_invalid_values(deduplicated.select(*FORECAST_COLUMNS, "run_stamp"))


def cleaning_counts() -> list[Column]:
    """Return aggregates that count dropped slots and nulled values in flattened snapshots."""
    is_slot = isnotnull("slot_no")
    return [
        count_if(is_slot).alias("slots_read"),
        count_if(is_slot & ~has_key()).alias("missing_key"),
        *[
            count_if(has_key() & is_impossible(m)).alias(f"{m}_nulled")
            for m in VALID_RANGES
        ],
    ]
