"""Build one typed profile per entity from sparse knowledge base bindings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnotnull, when

from rainshed.functions.jsontext import VALUE_PATH, string_at, with_parsed
from rainshed.functions.numbers import parse_double, parse_whole
from rainshed.functions.text import last_segment
from rainshed.operators.dedup import first_non_null_per_key
from rainshed.operators.sequences import with_previous
from rainshed.storage.scratch import stage

# The knowledge base uses the entity ID as the label for unnamed entities.
_PLACEHOLDER_LABEL = r"\AQ[0-9]+\z"


def flatten_bindings(bindings: DataFrame) -> DataFrame:
    """Replace each ``binding`` with nine typed columns, null where unbound or unparsable."""

    def get_value(variable: str) -> Column:
        return string_at(col("parsed"), f"{VALUE_PATH}.{variable}.value")

    extracted = with_parsed(bindings, col("binding"), "parsed").withColumns(
        {
            "entity_id": get_value("item"),
            "nama_wilayah": get_value("itemLabel"),
            "tipe": get_value("typeLabel"),
            "parent_id": get_value("parent"),
            "kecamatan": get_value("parentLabel"),
            "populasi": get_value("pop"),
            "area_km2": get_value("area"),
            "lat": get_value("lat"),
            "lon": get_value("lon"),
        }
    )
    typed_columns = {
        name: last_segment(col(name)) for name in ("entity_id", "parent_id")
    }
    typed_columns |= {
        name: parse_double(col(name)) for name in ("area_km2", "lat", "lon")
    }
    typed_columns["populasi"] = parse_whole(col("populasi"))
    return extracted.drop("binding", "parsed").withColumns(typed_columns)


def is_named_entity() -> Column:
    """Check that a flattened binding has an ID and a non-placeholder name. Null names pass."""
    name = col("nama_wilayah")
    return isnotnull("entity_id") & (name.isNull() | ~name.rlike(_PLACEHOLDER_LABEL))


def merge_profiles(pull: DataFrame) -> DataFrame:
    """Build one profile per entity, taking each column's first non-null value in binding order."""
    valid_rows = flatten_bindings(pull.select("binding_id", "binding")).filter(
        is_named_entity()
    )
    return first_non_null_per_key(valid_rows, ["entity_id"], "binding_id")


def diff_pulls(bindings: DataFrame) -> DataFrame:
    """Return the entities added, removed or edited in each pull relative to the previous one.

    Each row is assigned to both its own pull and the next. A row present on only one side of the
    comparison is a change, so one aggregation replaces a self-join of consecutive pulls.
    """
    pulls = bindings.select("pulled_at").distinct()
    pull_pairs = with_previous(
        pulls, [], "pulled_at", col("pulled_at"), "previous"
    ).dropna()
    pull_mapping = pull_pairs.selectExpr(
        "pulled_at", "stack(2, pulled_at, true, previous, false)"
    )
    pull_mapping = stage(
        pull_mapping.toDF("pulled_at", "from_pull", "own"), "successive-pulls"
    )

    rows = flatten_bindings(bindings.selectExpr("pulled_at AS from_pull", "binding"))
    compare_columns = rows.drop("from_pull").columns
    presence = (
        rows.filter("entity_id IS NOT NULL")
        .join(pull_mapping, "from_pull")
        .groupBy("pulled_at", *compare_columns)
        .agg(expr("bool_or(own) AS now"), expr("bool_or(NOT own) AS before"))
    )
    change_type = when(~bool_or("before"), "added").when(~bool_or("now"), "removed")
    return (
        presence.groupBy("pulled_at", "entity_id")
        .agg(
            change_type.otherwise("edited").alias("change"),
            expr("count_if(NOT before) AS rows_added"),
            expr("count_if(NOT now) AS rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
    )
