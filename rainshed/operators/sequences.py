"""Time-ordered window operations for data with skewed keys.

A window partitioned by the key alone would sort a hot key in a single task. These operators work
within each minute first and then across minutes, using at most two rows per minute, so window
partition size is bounded by the time range and resolution. Timestamps must be non-null and unique
within a key.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    desc,
    explode,
    first,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from rainshed.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    period_number,
)

BUCKET_SECONDS = 10 * MINUTE

_PARTIAL_AGGREGATES = ("sum", "count")


def _window_specs(keys: Sequence[str], time_col: str) -> tuple[WindowSpec, WindowSpec]:
    """Return a per-minute window and a cross-minute window over the boundary rows (``_envoy``)."""
    minute_window = Window.partitionBy(*keys, "_minute").orderBy(time_col)
    boundary_window = Window.partitionBy(
        *keys, when(~F.col("_envoy"), F.col("_minute"))
    ).orderBy(time_col)
    return minute_window, boundary_window


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's previous row, or null for its first row."""
    minute_window, boundary_window = _window_specs(keys, time_col)
    is_first_in_minute = lag(time_col).over(minute_window).isNull()
    is_last_in_minute = lead(time_col).over(minute_window).isNull()
    bucketed = df.withColumn(
        "_minute", period_number(F.col(time_col), MINUTE)
    ).withColumns(
        {
            output_col: lag(value).over(minute_window),
            "_opens": is_first_in_minute,
            "_envoy": is_first_in_minute | is_last_in_minute,
        }
    )
    previous = when(F.col("_opens"), lag(value).over(boundary_window)).otherwise(
        F.col(output_col)
    )
    return bucketed.withColumn(output_col, previous).drop("_minute", "_opens", "_envoy")


def _with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate each key's preceding rows into ``_this_minute`` and ``_past_minutes``."""
    minute_window, boundary_window = _window_specs(keys, time_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        df.withColumn("_minute", period_number(F.col(time_col), MINUTE))
        .withColumns(
            {
                "_this_minute": aggregate(value).over(
                    minute_window.rowsBetween(*preceding_frame)
                ),
                "_total": aggregate(value).over(minute_window.rowsBetween(*full_frame)),
                "_envoy": row_number().over(minute_window) == 1,
            }
        )
        .withColumn(
            "_past_minutes",
            aggregate(F.col("_total")).over(
                boundary_window.rowsBetween(*preceding_frame)
            ),
        )
        .withColumn(
            "_past_minutes",
            first("_past_minutes").over(minute_window.rowsBetween(*full_frame)),
        )
        .drop("_minute", "_total", "_envoy")
    )


def with_last_non_null(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the latest non-null ``value`` among the key's preceding rows."""
    aggregated = _with_preceding_aggregates(
        df, keys, time_col, value, lambda col: last(col, ignorenulls=True)
    )
    partial_cols = ["_this_minute", "_past_minutes"]
    return aggregated.withColumn(output_col, coalesce(*partial_cols)).drop(
        *partial_cols
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add a per-key running count of rows that meet the condition, including the current row."""
    indicator = when(condition, 1).otherwise(0)
    running_count = indicator + zeroifnull("_this_minute") + zeroifnull("_past_minutes")
    aggregated = _with_preceding_aggregates(df, keys, time_col, indicator, F.sum)
    return aggregated.withColumn(output_col, running_count).drop(
        "_this_minute", "_past_minutes"
    )


def rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    durations: Mapping[str, int],
) -> DataFrame:
    """Return each row's keys and timestamp, with a ``sum`` and ``count`` struct per named window.

    Each trailing window aggregates the non-null values up to and including the row's timestamp.
    Durations are in seconds and must be multiples of ``BUCKET_SECONDS``. A window combines the
    suffix of one bucket, full buckets, and the prefix of the row's own bucket, so the work is
    linear and no total is computed by subtraction.
    """
    if any(
        seconds <= BUCKET_SECONDS or seconds % BUCKET_SECONDS
        for seconds in durations.values()
    ):
        raise ValueError(
            f"A span must be two or more whole buckets of {BUCKET_SECONDS} seconds"
        )

    def sum_over(window: WindowSpec) -> Column:
        return struct(
            *(
                F.sum(f"_own.{field}").over(window).alias(field)
                for field in _PARTIAL_AGGREGATES
            )
        )

    # For each row, also emit a marker row with no value at the start of each trailing window.
    lookback = F.col("_back")
    is_data_row = F.col("_back") == 0
    row_totals = struct(
        F.col(value_col).alias("sum"),
        isnotnull(value_col).cast("bigint").alias("count"),
    )
    entries = df.select(
        *keys,
        time_col,
        value_col,
        explode(lit([0, *durations.values()])).alias("_back"),
    )
    entries = entries.withColumns(
        {
            "_bucket": floor((unix_seconds(time_col) - lookback) / BUCKET_SECONDS),
            "_at": unix_micros(time_col) - lookback.cast("bigint") * MICROS_PER_SECOND,
            "_own": when(is_data_row, row_totals),
        }
    )
    bucket_window = Window.partitionBy(*keys, "_bucket")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    prefix_window = bucket_window.orderBy("_at", "_back").rowsBetween(*running_frame)
    suffix_window = bucket_window.orderBy(desc("_at"), desc("_back")).rowsBetween(
        *running_frame
    )
    partial_totals = entries.withColumns(
        {
            "_partial": when(is_data_row, sum_over(prefix_window)).otherwise(
                sum_over(suffix_window)
            ),
            "_closes": is_data_row & (count_if(is_data_row).over(suffix_window) == 1),
        }
    )

    def get_partial_totals(seconds: int) -> Column:
        matched = when(lookback == seconds, F.col("_partial"))
        return struct(
            *(F.max(matched[field]).alias(field) for field in _PARTIAL_AGGREGATES)
        )

    boundary_totals = partial_totals.groupBy(*keys, time_col).agg(
        get_partial_totals(0).alias("_own"),
        F.max("_closes").alias("_closes"),
        *(
            get_partial_totals(seconds).alias(name)
            for name, seconds in durations.items()
        ),
    )
    # The last row in a bucket holds the bucket's total. Only those rows share a window partition.
    boundary_window = Window.partitionBy(
        *keys, when(~F.col("_closes"), F.col(time_col))
    ).orderBy("_bucket")
    full_bucket_totals = {
        f"_{name}": sum_over(
            boundary_window.rangeBetween(1 - seconds // BUCKET_SECONDS, -1)
        )
        for name, seconds in durations.items()
    }

    def combine_totals(name: str) -> Column:
        total, count = (
            zeroifnull(f"{name}.{field}")
            + zeroifnull(F.max(f"_{name}.{field}").over(bucket_window))
            + zeroifnull(f"_own.{field}")
            for field in _PARTIAL_AGGREGATES
        )
        return struct(when(count > 0, total).alias("sum"), count.alias("count")).alias(
            name
        )

    bucketed = boundary_totals.withColumn(
        "_bucket", period_number(F.col(time_col), BUCKET_SECONDS)
    )
    return bucketed.withColumns(full_bucket_totals).select(
        *keys, time_col, *map(combine_totals, durations)
    )


def iter_by_time(df: DataFrame, time_col: str) -> Iterator[DataFrame]:
    """Yield one DataFrame per distinct timestamp, oldest first."""
    timestamps = (
        df.select(unix_micros(time_col).alias("micros")).distinct().orderBy("micros")
    )
    return (
        df.filter(F.col(time_col) == timestamp_literal(micros))
        for (micros,) in timestamps.collect()
    )


def time_slices(df: DataFrame, time_col: str, max_slices: int) -> list[DataFrame]:
    """Split the rows into consecutive time ranges with similar numbers of distinct timestamps.

    If there are at most ``max_slices`` distinct timestamps, each gets its own slice.
    """
    micros = unix_micros(time_col)
    quantiles = [(index + 1) / max_slices for index in range(max_slices)]
    timestamps = df.select(micros.alias("micros")).distinct()
    (upper_bounds,) = timestamps.agg(percentile_approx("micros", quantiles)).first()

    slices, remaining = [], df
    for upper_bound in sorted(set(upper_bounds or []))[:-1]:
        within_bound = F.col(time_col) <= timestamp_literal(upper_bound)
        slices.append(remaining.filter(within_bound))
        remaining = df.filter(~within_bound)
    return [*slices, remaining]
