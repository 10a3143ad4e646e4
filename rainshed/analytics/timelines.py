"""Per-village time-series analysis of Silver forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from rainshed.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)
from rainshed.operators.sequences import rolling_totals
from rainshed.schemas import SLOT_KEY
from rainshed.weather import is_risky, is_thunderstorm, score_to_risk_level, risk_score

SLOT_SECONDS = 3 * HOUR

_SLOT_MICROS = SLOT_SECONDS * MICROS_PER_SECOND


def build_daily_outlook(forecasts: DataFrame) -> DataFrame:
    """Summarize temperature, rain, wind, modal weather and peak risk per village and local day."""
    local_date = col("local_datetime").cast("date").alias("local_date")
    by_code = (
        forecasts.filter("local_datetime IS NOT NULL")
        .groupBy("adm4", local_date, "weather")
        .agg(
            count("*").alias("slots"),
            F.min("t").alias("t_min"),
            F.max("t").alias("t_max"),
            F.sum("t").alias("t_sum"),
            count("t").alias("t_count"),
            F.sum("tp").alias("tp_sum"),
            F.max("ws").alias("ws_max"),
        )
    )
    most_frequent = F.max(when(isnotnull("weather"), struct("slots", "weather")))
    return by_code.groupBy("adm4", "local_date").agg(
        F.sum("slots").alias("slots"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        try_divide(F.sum("t_sum"), F.sum("t_count")).alias("t_mean"),
        F.sum("tp_sum").alias("tp_sum"),
        F.max("ws_max").alias("ws_max"),
        most_frequent["weather"].alias("main_weather"),
        score_to_risk_level(F.max(risk_score(col("weather")))).alias("peak_risk"),
    )


def sessionize_risk_episodes(forecasts: DataFrame) -> DataFrame:
    """Sessionize each village's risky slots into episodes with a maximum gap of three hours.

    Slots in the same three-hour period always share an episode, so they are pre-aggregated. This
    limits the window input to eight rows per village and day, regardless of sampling frequency.
    """
    weather = col("weather")
    slots = forecasts.filter(is_risky(weather)).select(
        "adm4",
        period_number(col("datetime"), SLOT_SECONDS).alias("period"),
        col("datetime").alias("starts_at"),
        col("datetime").alias("last_at"),
        lit(1).alias("slots"),
        is_thunderstorm(weather).cast("int").alias("extreme_slots"),
        col("tp").alias("tp_sum"),
        col("ws").alias("ws_max"),
    )
    agg_exprs = [
        F.min("starts_at").alias("starts_at"),
        F.max("last_at").alias("last_at"),
        F.sum("slots").alias("slots"),
        F.sum("extreme_slots").alias("extreme_slots"),
        F.sum("tp_sum").alias("tp_sum"),
        F.max("ws_max").alias("ws_max"),
    ]
    village_window = Window.partitionBy("adm4").orderBy("period")
    gap_micros = micros_between(lag("last_at").over(village_window), col("starts_at"))
    return (
        slots.groupBy("adm4", "period")
        .agg(*agg_exprs)
        .withColumn("episode", count_if(gap_micros > _SLOT_MICROS).over(village_window))
        .groupBy("adm4", "episode")
        .agg(*agg_exprs)
        .withColumn("last_at", timestamp_micros(unix_micros("last_at") + _SLOT_MICROS))
        .withColumnRenamed("last_at", "ends_at")
        .drop("episode")
    )


def compute_rolling_rainfall(
    forecasts: DataFrame, hours: Sequence[int] = (24, 72)
) -> DataFrame:
    """Return rainfall sums and non-null counts over trailing windows, including the current slot."""
    window_seconds = {f"past_{duration}h": duration * HOUR for duration in hours}
    output_cols = [
        col(f"past_{duration}h.{stat}").alias(f"{prefix}_{duration}h")
        for duration in hours
        for prefix, stat in (("rain", "sum"), ("slots", "count"))
    ]
    return rolling_totals(forecasts, ["adm4"], "datetime", "tp", window_seconds).select(
        *SLOT_KEY, *output_cols
    )


def interpolate_temperatures(
    forecasts: DataFrame, max_gap_hours: int = 24
) -> DataFrame:
    """Linearly interpolate temperatures every three hours across gaps of up to ``max_gap_hours``.

    ``reason`` is null_value if the village has a slot at that timestamp, and missing_slot
    otherwise.

    A gap cannot fit within a three-hour period, so each period is pre-aggregated to its first and
    last non-null reading. This limits the window input to eight rows per village and day.
    """
    reading = struct(unix_micros("datetime").alias("micros"), "t")
    periods = (
        forecasts.filter("t IS NOT NULL")
        .groupBy("adm4", period_number(col("datetime"), SLOT_SECONDS).alias("period"))
        .agg(F.min(reading).alias("end"), F.max(reading).alias("last"))
    )
    village_window = Window.partitionBy("adm4").orderBy("period")
    gaps = (
        periods.withColumn("start", lag("last").over(village_window))
        .withColumn("length", expr("end.micros - start.micros"))
        .filter(
            col("length").between(
                _SLOT_MICROS + 1, max_gap_hours * HOUR * MICROS_PER_SECOND
            )
        )
    )
    step = lit(_SLOT_MICROS)
    gap_offsets = gaps.withColumn(
        "elapsed", explode(sequence(step, col("length") - 1, step))
    )
    estimates = gap_offsets.selectExpr(
        "adm4",
        "timestamp_micros(start.micros + elapsed) AS datetime",
        "start.t + (end.t - start.t) * elapsed / length AS t",
    )
    null_slots = forecasts.filter("t IS NULL").selectExpr(
        *SLOT_KEY, "'null_value' AS reason"
    )
    return estimates.join(null_slots, SLOT_KEY, "left").fillna(
        {"reason": "missing_slot"}
    )
