"""Extract a territory's villages from a knowledge base's entity graph."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from rainshed.bronze.profiles import ProfileIngest
from rainshed.errors import EmptyInputError
from rainshed.operators.combine import grid_join, skew_join
from rainshed.operators.hierarchy import compute_depths
from rainshed.operators.numbering import number_rows
from rainshed.storage.scratch import stage, stage_counting

log = logging.getLogger(__name__)

ENTITY_PREFIX = "http://kb.example/entity/"

# Maps each extract column to its binding variable in a profile pull.
_VARIABLES = {
    "item": "item",
    "item_label": "itemLabel",
    "type_label": "typeLabel",
    "parent": "parent",
    "parent_label": "parentLabel",
    "pop": "pop",
    "area": "area",
    "lat": "lat",
    "lon": "lon",
}


@dataclass(frozen=True)
class Territory:
    """Extraction scope: the root entity, village types and label languages in priority order."""

    root: str = "Q9000000001"
    village_types: Sequence[str] = ("Q9000000011", "Q9000000012")
    languages: Sequence[str] = ("id", "en")


def get_claims(statements: DataFrame, property_name: str) -> DataFrame:
    """Return a property's distinct ``entity_id`` and ``claim`` pairs, excluding null claims."""
    claims = statements.filter((col("property") == property_name) & isnotnull("claim"))
    return claims.select("entity_id", "claim").distinct()


def build_parent_edges(statements: DataFrame) -> DataFrame:
    """Build and stage the ``node`` to ``parent`` edges for the hierarchy operators."""
    return stage(
        get_claims(statements, "parent").toDF("node", "parent"), "parent-links"
    )


def village_types(statements: DataFrame, territory: Territory) -> DataFrame:
    """Return the type claims that identify an entity as a village, regardless of location."""
    return get_claims(statements, "type").filter(
        col("claim").isin(list(territory.village_types))
    )


def get_preferred_labels(labels: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each entity's ``label`` in the highest-priority language available."""
    labels_by_language = [
        F.max(when(col("lang") == lang, col("label"))) for lang in languages
    ]
    candidates = labels.filter(col("lang").isin(list(languages)))
    return candidates.groupBy("entity_id").agg(
        coalesce(*labels_by_language).alias("label")
    )


def extract_profiles(
    statements: DataFrame, labels: DataFrame, territory: Territory
) -> DataFrame:
    """Return one row per village and combination of type, parent, population, area and coordinates.

    Missing properties are null, and missing labels fall back to the entity ID. Raises
    ``EmptyInputError`` if no villages are found, since that indicates a wrong root or corrupt dump.
    """
    edges = build_parent_edges(statements)
    territory_nodes = compute_depths(edges, territory.root).selectExpr("node AS item")
    all_villages = village_types(statements, territory).toDF("item", "type_id")
    villages, village_count = stage_counting(
        all_villages.join(territory_nodes, "item", "left_semi"), "villages"
    )
    if not village_count:
        raise EmptyInputError(
            f"The extract failed: no village lies within {territory.root}"
        )

    entity_labels = get_preferred_labels(labels, territory.languages)
    type_labels = entity_labels.filter(
        col("entity_id").isin(list(territory.village_types))
    )
    parent_labels = entity_labels.toDF("parent", "parent_label")
    parents = skew_join(edges.toDF("item", "parent"), parent_labels, ["parent"], "left")
    coordinates = statements.filter(
        "property = 'coordinate' AND lat IS NOT NULL AND lon IS NOT NULL"
    )
    labeled_villages = villages.join(
        broadcast(type_labels.toDF("type_id", "type_label")), "type_id", "left"
    )
    property_dfs = [
        labeled_villages.join(entity_labels.toDF("item", "item_label"), "item", "left"),
        parents,
        get_claims(statements, "population").toDF("item", "pop"),
        get_claims(statements, "area").toDF("item", "area"),
        coordinates.selectExpr("entity_id AS item", "lat", "lon").distinct(),
    ]
    return grid_join(property_dfs, "item").selectExpr(
        "item",
        "coalesce(item_label, item) AS item_label",
        "type_id",
        "coalesce(type_label, type_id) AS type_label",
        "parent",
        "coalesce(parent_label, parent) AS parent_label",
        "pop",
        "area",
        "lat",
        "lon",
    )


def to_pull_bindings(extract: DataFrame, pulled_at: datetime) -> DataFrame:
    """Convert an extract to sparse, deterministically numbered bindings for the profile ingest."""

    def build_term(col_name: str) -> Column:
        term_type, prefix = (
            ("uri", ENTITY_PREFIX)
            if col_name in ("item", "parent")
            else ("literal", "")
        )
        value = concat(lit(prefix), col(col_name).cast("string"))
        return when(
            isnotnull(col_name),
            struct(lit(term_type).alias("type"), value.alias("value")),
        )

    binding_cols = [
        build_term(col_name).alias(variable)
        for col_name, variable in _VARIABLES.items()
    ]
    return number_rows(stage(extract, "extract"), extract.columns, "binding_id").select(
        "binding_id",
        lit(pulled_at).alias("pulled_at"),
        to_json(struct(*binding_cols), {"ignoreNullFields": "true"}).alias("binding"),
    )


def ingest_extract(
    ingest: ProfileIngest,
    statements: DataFrame,
    labels: DataFrame,
    territory: Territory,
    pulled_at: datetime,
) -> str:
    """Extract the territory's profiles and ingest them as one pull.

    Returns "stored", "skipped" (profiles unchanged) or "failed" (no profiles, nothing written).
    """
    try:
        extract = extract_profiles(statements, labels, territory)
    except EmptyInputError as exc:
        log.error("%s", exc)
        return "failed"
    return ingest.run(to_pull_bindings(extract, pulled_at)).first().status
