"""Feature assembly and holdout helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, substring


def feature_vector(columns: Sequence[Column], fill_value: float = 0.0) -> Column:
    """Assemble numeric and boolean columns into a dense vector, using ``fill_value`` for nulls."""
    return array_to_vector(
        array(*[coalesce(c.cast("double"), lit(fill_value)) for c in columns])
    )


def is_held_out_entity() -> Column:
    """Return whether an entity is in the holdout set (about 30% of entities, selected by id)."""
    return substring("entity_id", -1, 1).isin("0", "1", "2")
