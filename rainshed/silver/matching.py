"""Match profiles, which have no village code, to villages in the forecast feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rainshed.bronze.snapshots import get_latest_snapshots
from rainshed.functions.numbers import percent
from rainshed.functions.text import name_key
from rainshed.operators.combine import skew_join
from rainshed.operators.dedup import first_per_key
from rainshed.operators.proximity import find_nearest_site
from rainshed.operators.spelling import fuzzy_join_names
from rainshed.session import run_concurrently
from rainshed.silver.cleaning import has_village
from rainshed.silver.documents import parse_documents
from rainshed.storage.scratch import stage, stage_counting

# Maximum distance in degrees for a coordinate match: about 5 km.
NEAR_DEGREES = 0.05

MATCH_METHODS = ("exact", "exact_coord", "coord", "unmatched", "no_master", "skipped")

_NAME_KEYS = ["village", "district"]
_HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"


def village_master(snapshots: DataFrame) -> DataFrame:
    """Return the village code, normalized names and coordinates from each key's latest snapshot.

    A snapshot without a valid location produces no row; there is no fallback to older snapshots.
    """
    return build_village_master(
        parse_documents(get_latest_snapshots(snapshots)).select(
            "snapshot_key", "place.*"
        )
    )


def build_village_master(places: DataFrame) -> DataFrame:
    """Build the village master from each key's parsed location fields."""
    return places.filter(has_village()).select(
        "snapshot_key",
        "adm4",
        name_key(col("desa")).alias("village"),
        name_key(col("kecamatan")).alias("district"),
        "lat",
        "lon",
    )


def with_name_keys(profiles: DataFrame) -> DataFrame:
    """Add the ``village`` and ``district`` join keys, normalized to match the village master."""
    return profiles.withColumns(
        {
            "village": name_key(col("nama_wilayah")),
            "district": name_key(col("kecamatan")),
        }
    )


def nearest_villages(
    profiles: DataFrame, master: DataFrame, radius: float = NEAR_DEGREES
) -> DataFrame:
    """Find each profile's nearest village within the radius, using only coordinates."""
    probes, sites = run_concurrently(
        profiles.sparkSession,
        lambda: stage(
            profiles.filter(_HAS_COORDINATES).select("entity_id", "lat", "lon"),
            "profiles",
        ),
        lambda: stage(
            master.filter(_HAS_COORDINATES).selectExpr("adm4 AS label", "lat", "lon"),
            "master",
        ),
    )
    return find_nearest_site(probes, sites, radius).selectExpr(
        "entity_id", "label AS adm4", "d2", "in_range"
    )


def link_profiles(
    profiles: DataFrame, master: DataFrame | None, radius: float = NEAR_DEGREES
) -> DataFrame:
    """Add the matched village code (``adm4``) and ``match_method`` to each profile.

    * exact: exactly one village matches on name and district, regardless of distance.
    * exact_coord: several villages match, and the nearest is chosen, regardless of distance.
    * coord: name matching is inconclusive, so the nearest village within the radius is chosen.
    * unmatched: none of the above applies.
    * no_master: the master is empty.
    * skipped: no master was provided.
    """
    if master is None:
        return _mark_unlinked(profiles, "skipped")
    spark = profiles.sparkSession
    columns = profiles.columns
    keyed_profiles, (villages, village_count) = run_concurrently(
        spark,
        lambda: stage(with_name_keys(profiles), "profiles"),
        lambda: stage_counting(master, "master"),
    )
    if not village_count:
        return _mark_unlinked(keyed_profiles.select(*columns), "no_master")

    name_lookup = villages.groupBy(*_NAME_KEYS).agg(
        when(count("*") == 1, F.min("adm4")).alias("only_namesake"),
        bool_or(expr(_HAS_COORDINATES)).alias("namesake_located"),
    )
    keyed_profiles = skew_join(keyed_profiles, name_lookup, _NAME_KEYS, "left")
    unresolved = keyed_profiles.filter(f"only_namesake IS NULL AND {_HAS_COORDINATES}")
    ambiguous = unresolved.filter("namesake_located").select(
        "entity_id", *_NAME_KEYS, "lat", "lon"
    )
    unmatched = unresolved.filter("namesake_located IS NOT TRUE").select(
        "entity_id", "lat", "lon"
    )
    sites = villages.filter(_HAS_COORDINATES).withColumnRenamed("adm4", "label")
    exact_coord_matches, coord_matches = run_concurrently(
        spark,
        lambda: find_nearest_site(ambiguous, sites, by=_NAME_KEYS).select(
            "entity_id", "label"
        ),
        lambda: find_nearest_site(unmatched, sites, radius).select(
            "entity_id", "label"
        ),
    )

    method = (
        when(isnotnull("only_namesake"), "exact")
        .when(isnull("label"), "unmatched")
        .when(col("namesake_located"), "exact_coord")
        .otherwise("coord")
    )
    return keyed_profiles.join(
        exact_coord_matches.unionByName(coord_matches), "entity_id", "left"
    ).select(
        *columns,
        coalesce("only_namesake", "label").alias("adm4"),
        method.alias("match_method"),
    )


def select_primary_profiles(linked_profiles: DataFrame) -> DataFrame:
    """Select the profile with the lowest entity ID for each village."""
    return first_per_key(
        linked_profiles.filter("adm4 IS NOT NULL"), ["adm4"], "entity_id"
    )


def match_rates(linked_profiles: DataFrame) -> DataFrame:
    """Count profiles and villages per match method, with its percentage and the overall rate."""
    method_counts = linked_profiles.groupBy("match_method").agg(
        count("*").alias("profiles"),
        count_distinct("adm4").alias("villages"),
        count("adm4").alias("matched"),
    )
    columns = ["match_method", "profiles", "villages"]
    totals = method_counts.agg(
        collect_list(struct(*columns)).alias("methods"),
        F.sum("profiles").alias("total"),
        F.sum("matched").alias("matched"),
    )
    return totals.select(inline("methods"), "total", "matched").select(
        *columns,
        percent(col("profiles"), col("total")).alias("percent_of_profiles"),
        percent(col("matched"), col("total")).alias("percent_matched"),
    )


def find_match_conflicts(linked_profiles: DataFrame) -> DataFrame:
    """Find villages matched by multiple profiles, with the primary profile and population range."""
    return (
        linked_profiles.filter("adm4 IS NOT NULL")
        .groupBy("adm4")
        .agg(
            count("*").alias("profiles"),
            count_if(col("match_method").isin("exact", "exact_coord")).alias("by_name"),
            F.min("entity_id").alias("chosen_entity_id"),
            min_by("match_method", "entity_id").alias("chosen_method"),
            min_by("populasi", "entity_id").alias("chosen_populasi"),
            F.min("populasi").alias("min_populasi"),
            F.max("populasi").alias("max_populasi"),
        )
        .filter("profiles > 1")
    )


def spelling_suggestions(
    profiles: DataFrame, master: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the best fuzzy match in the same district for profiles with no exact name match."""
    has_names = "village <> '' AND district <> ''"
    keyed_profiles, villages = run_concurrently(
        profiles.sparkSession,
        lambda: stage(
            with_name_keys(profiles).select("entity_id", *_NAME_KEYS), "profiles"
        ),
        lambda: stage(master.select("adm4", *_NAME_KEYS).distinct(), "master"),
    )
    unmatched = skew_join(
        keyed_profiles, villages.select(*_NAME_KEYS).distinct(), _NAME_KEYS, "left_anti"
    )
    profile_names = unmatched.filter(has_names).withColumnRenamed("village", "typed")
    master_names = villages.filter(has_names).withColumnRenamed("village", "known")
    suggestions = (
        fuzzy_join_names(profile_names, master_names, max_edits, by=["district"])
        .join(master_names, ["district", "known"])
        .groupBy("district", "typed")
        .agg(
            F.min(struct("edits", "adm4")).alias("best"),
            count_distinct("adm4").alias("candidates"),
        )
    )
    return skew_join(profile_names, suggestions, ["district", "typed"]).select(
        "entity_id", "best.adm4", "best.edits", "candidates"
    )


def _mark_unlinked(profiles: DataFrame, method: str) -> DataFrame:
    return profiles.withColumns(
        {"adm4": lit(None).cast("string"), "match_method": lit(method)}
    )
