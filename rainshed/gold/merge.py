"""Incrementally merge batches of slots into the star schema, keeping surrogate keys stable.

A ledger stores the current slot for each village and time, with the id and last values of its
active or deleted fact. The ledger and facts are partitioned by slot date, and a merge rewrites only
the affected partitions. The dimensions, which never lose rows, are committed first, then the facts,
then the ledger: after an interruption, referential integrity holds and the batch can be retried.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rainshed.functions.times import utc_date
from rainshed.gold.dimensions import extract_local_times, build_weather_dimension
from rainshed.gold.facts import (
    FACT_SOURCE_COLUMNS,
    fact_measures,
    has_all_ids,
    look_up_dimension_ids,
)
from rainshed.gold.slowly_changing import upsert_villages
from rainshed.operators.numbering import number_rows
from rainshed.schemas import BOOLEAN, GOLD_TABLES, LONG, SLOT_KEY, make_schema
from rainshed.session import run_concurrently
from rainshed.silver.cleaning import current_slots, has_key
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage_with_metrics

log = logging.getLogger(__name__)

_SLOT_COLUMNS = [*FACT_SOURCE_COLUMNS, "run_ts", "slot_id"]
_VALUE_COLUMNS = GOLD_TABLES["fact_forecast"].names[1:]
_FACT_STATE = make_schema(
    fact_id=LONG, is_fact=BOOLEAN, values=GOLD_TABLES["fact_forecast"][1:]
)
_PREVIOUS_STATE_COLUMNS = ["fact_id", "is_fact AS was_fact", "values AS old_values"]
_CHANGE_ACTIONS = ("inserted", "updated", "deleted")


@dataclass(frozen=True)
class FactMergeResult:
    """Every fact present before or after a merge with its ``action``, plus change counts.

    ``counts`` also includes ``dropped``: slots in the affected partitions that failed a lookup.
    """

    facts: DataFrame
    counts: dict[str, int]


class IncrementalStar:
    """Maintains a lake's village and time dimensions and fact table through incremental merges."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self._day = utc_date(col("datetime")).cast("string")
        self.locations = lake.stable_locations
        self.times = lake.gold("dim_time_stable")
        self.facts = lake.gold("fact_forecast_stable", self._day)
        self.ledger = lake.incremental("fact_ledger", self._day)

    def merge(self, batch: DataFrame) -> FactMergeResult:
        """Insert, update and delete facts. Late-arriving rows never overwrite a newer run's."""
        (slots, days), _ = run_concurrently(
            self.lake.spark,
            lambda: self._stage_slots(batch),
            lambda: upsert_villages(self.lake, batch),
        )
        self._extend_times(slots)
        if self.ledger.exists():
            # A new time dimension row can resolve a pending slot in a partition outside the batch.
            pending = self._look_up(
                self.ledger.read().filter("NOT is_fact").select(_SLOT_COLUMNS)
            )
            backfill_days = (
                self.ledger.partitions_of(pending.filter(has_all_ids())) - days
            )
            existing = self.ledger.read(partitions=backfill_days)
            slots = slots.unionByName(
                existing.selectExpr(*_SLOT_COLUMNS, *_PREVIOUS_STATE_COLUMNS)
            )
            days |= backfill_days

        highest_id = self.ledger.properties().get("highest_id", 0)
        numbered = _with_fact_ids(self._look_up(slots), highest_id)
        counts = self._store(
            _classify_changes(self._as_facts(numbered)), days, highest_id
        )
        log.info("Fact merge: %s", counts)

        action = when(self._day.isin(days), col("action")).when(col("is_fact"), "kept")
        ledger = self.ledger.read()
        fact_actions = ledger.select(
            *SLOT_KEY, "fact_id", "values.*", action.alias("action")
        )
        return FactMergeResult(fact_actions.filter("action IS NOT NULL"), counts)

    def _stage_slots(self, batch: DataFrame) -> tuple[DataFrame, set[str]]:
        """Stage the current slots of the batch's partitions with their previous fact state.

        Return the staged slots and the days they cover.
        """
        incoming = batch.filter(has_key()).select(_SLOT_COLUMNS)
        partitions = (
            self.ledger.partitions_of(incoming) if self.ledger.exists() else set()
        )
        existing = self.ledger.read_or_empty(
            StructType([*incoming.schema, *_FACT_STATE]), partitions
        )
        current = current_slots(incoming.unionByName(existing.select(_SLOT_COLUMNS)))
        slots, metrics = stage_with_metrics(
            current.join(
                existing.selectExpr(*SLOT_KEY, *_PREVIOUS_STATE_COLUMNS),
                SLOT_KEY,
                "left",
            ),
            "current-slots",
            collect_set(self._day).alias("days"),
        )
        return slots, set(metrics["days"])

    def _extend_times(self, slots: DataFrame) -> None:
        existing = self.times.read_or_empty(GOLD_TABLES["dim_time"])
        new_times = extract_local_times(slots).join(existing, "datetime", "left_anti")
        numbered = number_rows(
            new_times, ["datetime"], "waktu_id", first=existing.count() + 1
        )
        self.times.append(numbered.to(GOLD_TABLES["dim_time"]))

    def _look_up(self, slots: DataFrame) -> DataFrame:
        """Add the weather and time ids, which may be null. The village always has a match."""
        return look_up_dimension_ids(
            slots, None, build_weather_dimension(self.lake.spark), self.times.read()
        )

    def _as_facts(self, slots: DataFrame) -> DataFrame:
        """Add the village id and the fact's ``values``. The village join may cause a shuffle."""
        village_ids = self.locations.read(columns=["adm4", "wilayah_id"])
        joined = slots.drop("wilayah_id").join(village_ids, "adm4", "left")
        values = when(has_all_ids(), struct(_VALUE_COLUMNS))
        with_measures = joined.withColumns(fact_measures(slots))
        return with_measures.withColumns({"is_fact": has_all_ids(), "values": values})

    def _store(
        self, entries: DataFrame, days: set[str], highest_id: int
    ) -> dict[str, int]:
        """Overwrite the fact and ledger partitions for ``days``, counting changes while writing."""
        observation = Observation()
        aggregations = [
            *(
                count_if(col("action") == action).alias(action)
                for action in _CHANGE_ACTIONS
            ),
            count_if(~col("is_fact")).alias("dropped"),
            count("*").alias("entries"),
            greatest(F.max("fact_id"), lit(highest_id)).alias("highest_id"),
        ]
        draft = self.ledger.draft(entries.observe(observation, *aggregations))
        written, metrics = self.ledger.read_draft(draft), observation.get
        if metrics["entries"] != draft.rows:
            # A task that is retried after losing its shuffle files is counted twice in the metrics.
            metrics = written.agg(*aggregations).first()

        facts = written.filter("is_fact").select(*SLOT_KEY, "fact_id", "values.*")
        self.facts.replace_partitions(facts, days)
        properties = {**draft.properties, "highest_id": metrics["highest_id"]}
        self.ledger.commit_partitions(replace(draft, properties=properties), days)
        return {name: metrics[name] for name in (*_CHANGE_ACTIONS, "dropped")}


def _with_fact_ids(slots: DataFrame, highest_id: int) -> DataFrame:
    """Assign a ``fact_id`` to each slot that becomes a fact for the first time.

    Those slots sort first, so they get consecutive ids after ``highest_id``. The remaining slots
    pass through unchanged, which avoids a second scan.
    """
    flagged = slots.withColumn("settled", isnotnull("fact_id") | ~has_all_ids())
    numbered = number_rows(flagged, ["settled", *SLOT_KEY], "number", highest_id + 1)
    fact_id = expr("if(settled, fact_id, number)")
    return numbered.withColumn("fact_id", fact_id).drop("settled", "number")


def _classify_changes(slots: DataFrame) -> DataFrame:
    """Build each slot's new ledger entry, labeled with its merge ``action``."""
    was_fact = col("was_fact").eqNullSafe(True)
    is_fact = col("is_fact")
    action = (
        when(is_fact & was_fact, expr("if(values = old_values, 'kept', 'updated')"))
        .when(is_fact, "inserted")
        .when(was_fact, "deleted")
    )
    values = coalesce("values", "old_values").alias("values")
    return slots.select(
        *_SLOT_COLUMNS, "is_fact", values, "fact_id", action.alias("action")
    )
