"""Slowly changing village dimension: Type 1 upserts and Type 2 history of names and coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from rainshed.gold.dimensions import LOCATION_NAMES
from rainshed.operators.combine import union_all
from rainshed.operators.dedup import first_per_key
from rainshed.operators.numbering import number_rows
from rainshed.operators.sequences import with_previous, with_running_count
from rainshed.silver.cleaning import has_village, nullify_invalid_values
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage

_NAMES = ["desa", "kecamatan", "kotkab"]
_COORDINATES = ["lat", "lon"]
_STATE = [*_NAMES, *_COORDINATES]


def _extract_observations(archive_df: DataFrame) -> DataFrame:
    """Select each row's village code, lineage and ``state``, a struct for null-safe comparison."""
    cleaned_df = nullify_invalid_values(archive_df.filter(has_village()))
    return cleaned_df.select(
        "adm4", "run_ts", "slot_id", struct(*_STATE).alias("state")
    )


def _first_observations_per_run(archive_df: DataFrame) -> DataFrame:
    """Return the first observation for each village, run and set of names.

    A document repeats its names in every slot. Grouping by the names leaves only numeric columns to
    aggregate, so Spark uses a hash aggregate and avoids a sort. Rows with a null ``slot_id`` are
    grouped separately, because nulls sort first but ``min`` ignores them.
    """
    coord_aggs = [
        min_by(name, zeroifnull("slot_id")).alias(name) for name in _COORDINATES
    ]
    return (
        _extract_observations(archive_df)
        .select("adm4", "run_ts", "slot_id", "state.*")
        .groupBy("adm4", "run_ts", *_NAMES, isnull("slot_id"))
        .agg(F.min("slot_id").alias("slot_id"), *coord_aggs)
        .select("adm4", "run_ts", "slot_id", struct(*_STATE).alias("state"))
    )


def upsert_villages(lake: Lake, df: DataFrame) -> DataFrame:
    """Upsert a batch of slots into the village dimension, preserving existing surrogate keys.

    New villages get the next ids in code order. Each village stores the ``run_ts`` and ``slot_id``
    of its state, so late-arriving rows from an older run never overwrite it. Returns the dimension
    with the ``action`` that this batch took on each village: inserted, updated or kept.
    """
    table = lake.stable_locations
    latest_df = first_per_key(
        _first_observations_per_run(df), ["adm4"], desc("run_ts"), "slot_id"
    )
    source_df = stage(latest_df, "villages")

    updated_dfs, new_df, max_id = [], source_df, None
    if table.exists():
        target_df = table.read()
        updated_dfs = [_apply_updates(target_df, source_df)]
        new_df = source_df.join(target_df, "adm4", "left_anti")
        (max_id,) = target_df.agg(F.max("wilayah_id")).first()
    inserted_df = number_rows(new_df, ["adm4"], "wilayah_id", first=(max_id or 0) + 1)

    merged_df = union_all(
        [*updated_dfs, inserted_df.withColumn("action", lit("inserted"))]
    )
    output_df = merged_df.selectExpr(
        "int(wilayah_id) AS wilayah_id",
        "adm4",
        "state.*",
        "action",
        "run_ts",
        "slot_id",
    )
    version = table.overwrite(output_df.withColumnsRenamed(LOCATION_NAMES))
    return table.read(version.number).drop("run_ts", "slot_id")


def _apply_updates(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Update existing villages where the source row is newer, and add the ``action`` taken."""
    existing = struct("run_ts", "slot_id", struct(*_STATE).alias("state"))
    is_newer = expr(
        "new.run_ts > run_ts OR new.run_ts = run_ts AND new.slot_id < slot_id"
    )
    action = when(col("final.state") == existing["state"], "kept").otherwise("updated")
    return (
        target_df.withColumnsRenamed(
            {gold: silver for silver, gold in LOCATION_NAMES.items()}
        )
        .join(
            source_df.selectExpr("adm4", "struct(run_ts, slot_id, state) AS new"),
            "adm4",
            "left",
        )
        .withColumn("final", when(is_newer, col("new")).otherwise(existing))
        .select("wilayah_id", "adm4", "final.*", action.alias("action"))
    )


def build_village_history(archive_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per village and period of unchanged names and coordinates.

    A period is valid from its first run until the next period starts. The current period has a null
    ``valid_to``.
    """
    runs_df = first_per_key(
        _first_observations_per_run(archive_df), ["adm4", "run_ts"], "slot_id"
    )
    runs_df = with_previous(runs_df, ["adm4"], "run_ts", col("state"), "previous")
    runs_df = runs_df.withColumn("opens", ~col("state").eqNullSafe(col("previous")))
    runs_df = with_running_count(
        runs_df, ["adm4"], "run_ts", col("opens"), "own_period"
    )

    # A run that starts a period is also emitted for the previous period, to set its valid_to.
    period_no = expr(
        "explode(if(opens, array(own_period - 1, own_period), array(own_period)))"
    )
    is_own_period = expr("period_no = own_period")
    return (
        runs_df.withColumn("period_no", period_no)
        .filter("period_no > 0")
        .groupBy("adm4", "period_no")
        .agg(
            min_by("state", "run_ts").alias("state"),
            F.min("run_ts").alias("valid_from"),
            F.max(when(~is_own_period, col("run_ts"))).alias("valid_to"),
            count_if(is_own_period).alias("runs"),
        )
        .selectExpr(
            "adm4",
            "int(period_no) AS period_no",
            "state.*",
            "valid_from",
            "valid_to",
            "runs",
        )
    )
