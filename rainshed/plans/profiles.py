"""Jobs that process village profiles and their source entity graph.

Jobs that write take the lake's ``root`` path and use a temporary lake if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from rainshed.analytics import territory
from rainshed.bronze.extract import Territory
from rainshed.plans.inputs import Inputs
from rainshed.silver import matching
from rainshed.silver.profiles import flatten_bindings, diff_pulls
from rainshed.silver.publish import compare_formats, publish_profiles
from rainshed.storage.lake import Lake


def silver_profile_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the latest pull, match profiles to villages by name or coordinates and publish them."""
    inputs = Inputs(spark, data_dir)
    return publish_profiles(Lake.at(spark, root), inputs.pull(), inputs.master())


def format_sizes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare the profiles' storage size as raw JSON, plain Parquet and a versioned table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.at(spark, root)
    publish_profiles(lake, inputs.pull(), inputs.master())
    return compare_formats(lake, inputs.pull())


def bindings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the bindings from every pull into nine typed columns."""
    return flatten_bindings(Inputs(spark, data_dir).table("profile_bindings"))


def profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest pull's bindings into one profile per entity, dropping placeholder labels."""
    return Inputs(spark, data_dir).profiles()


def profile_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities added, removed or updated between consecutive pulls."""
    return diff_pulls(Inputs(spark, data_dir).table("profile_bindings"))


def location_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the village master data, with normalized names, from the latest forecast documents."""
    return Inputs(spark, data_dir).master()


def match_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each profile's nearest village within 0.05 degrees, regardless of name."""
    inputs = Inputs(spark, data_dir)
    return matching.nearest_villages(inputs.profiles(), inputs.master())


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many profiles were matched to a village, by match method."""
    return matching.match_rates(Inputs(spark, data_dir).linked_profiles())


def match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find villages matched to multiple profiles; the location dimension keeps only one profile."""
    return matching.find_match_conflicts(Inputs(spark, data_dir).linked_profiles())


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled profile names to villages, as a cross-check on spatial matching."""
    inputs = Inputs(spark, data_dir)
    return matching.spelling_suggestions(inputs.profiles(), inputs.master())


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entity in the territory with its depth from the root."""
    return territory.find_territory_entities(
        _read_entity_statements(spark, data_dir), Territory()
    )


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that form cycles in the hierarchy, grouped by cycle for repair."""
    return territory.find_cyclic_entities(_read_entity_statements(spark, data_dir))


def hierarchy_population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up village counts and population to every district, regency and other ancestor."""
    return territory.rollup_population(
        _read_entity_statements(spark, data_dir), Territory()
    )


def _read_entity_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("entity_statements")
