"""Streams of flattened slots.

No row is too late for these jobs, so their memory is a table rather than streaming state that could
never be dropped. The tables are split by the day of the slot, and a batch reads and rewrites only
the days that it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from rainshed.functions.times import HOUR, period_start, utc_date
from rainshed.operators.dedup import first_per_key
from rainshed.schemas import SLOT_KEY
from rainshed.silver.cleaning import current_slots, has_key
from rainshed.silver.matching import select_primary_profiles
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage
from rainshed.streaming.job import StreamJob, input_schema
from rainshed.weather import is_risky, is_thunderstorm

_VERSION_COLUMNS = [*SLOT_KEY, "slot_id", "run_ts"]
_RISK_WINDOW_SECONDS = 6 * HOUR


class CurrentSlots(StreamJob):
    """Keeps each village and slot's latest forecast, whatever the order in which rows arrive."""

    name = "current_slots"
    schema = input_schema(
        "forecast_slots", *_VERSION_COLUMNS, "weather", "t", "hu", "ws", "tp"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_key())

    def apply(self, batch: DataFrame) -> None:
        table = self.lake.mart(self.name, utc_date(col("datetime")))
        table.merge_partitions(batch, current_slots)

    def result(self) -> DataFrame:
        return self.lake.mart(self.name).read()


class RiskWindows(StreamJob):
    """Keeps risk counts per regency and six hours.

    The touched days are counted afresh from the current slots. That is how a revision withdraws a
    slot's earlier contribution, even from a distinct count or from another regency.
    """

    name = "risk_windows"
    schema = input_schema("forecast_slots", *_VERSION_COLUMNS, "kotkab", "weather")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_key())

    def apply(self, batch: DataFrame) -> None:
        current = self.lake.mart(f"{self.name}_slots", utc_date(col("datetime")))
        window_start = period_start(col("datetime"), _RISK_WINDOW_SECONDS).alias(
            "window_start"
        )
        risky = is_risky(col("weather"))
        counts = (
            current.merge_partitions(batch, current_slots)
            .groupBy("kotkab", window_start)
            .agg(
                count("*").alias("slots"),
                count_if(risky).alias("risky_slots"),
                count_distinct(when(risky, col("adm4"))).alias("risky_villages"),
            )
        )
        self.lake.mart(self.name, utc_date(col("window_start"))).replace_partitions(
            counts
        )

    def result(self) -> DataFrame:
        return self.lake.mart(self.name).read()


class ThunderstormAlerts(StreamJob):
    """Appends one alert per village and slot, when a thunderstorm is first forecast for it.

    Rows must arrive in the order received. Each alert takes the population at stake from linked
    ``profiles``, by default the lake's Silver profiles as they are when the job is made.
    """

    name = "thunderstorm_alerts"
    needs_order = True
    schema = input_schema(
        "forecast_slots", *SLOT_KEY, "slot_id", "received_at", "weather"
    )

    def __init__(self, lake: Lake, profiles: DataFrame | None = None):
        super().__init__(lake)
        profiles = lake.silver_profile.read() if profiles is None else profiles
        self._alerts = lake.mart(self.name, utc_date(col("datetime")))
        self._people = stage(
            select_primary_profiles(profiles).select("adm4", "populasi"), "populations"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_key() & is_thunderstorm(col("weather")))

    def apply(self, batch: DataFrame) -> None:
        first = first_per_key(batch, SLOT_KEY, "received_at", "slot_id")
        if self._alerts.exists():
            raised = self._alerts.read(
                columns=SLOT_KEY, partitions=self._alerts.partitions_of(batch)
            )
            first = first.join(raised, SLOT_KEY, "left_anti")
        alerts = first.join(self._people, "adm4", "left").selectExpr(
            *SLOT_KEY,
            "received_at AS alerted_at",
            "weather",
            "received_at < datetime AS in_time",
            "populasi",
        )
        self._alerts.append(alerts)

    def result(self) -> DataFrame:
        return self._alerts.read()
