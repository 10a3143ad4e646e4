"""Per-village fact aggregates that the reports roll up.

Pre-aggregating by village before joining leaves one row per village, regardless of its fact count.
Dimension attributes are joined only to those rows, and distinct village counts become plain row
counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from rainshed.functions.numbers import round_half_up
from rainshed.gold.facts import MEASURE_NAMES
from rainshed.gold.star import Star
from rainshed.weather import RISKY_LEVELS


def is_risky_level() -> Column:
    """Return whether a row's ``kategori_risiko`` is high or extreme."""
    return col("kategori_risiko").isin(RISKY_LEVELS)


def filter_risky_facts(star: Star) -> DataFrame:
    """Return the facts with a high or extreme risk level."""
    return star.facts_with("kategori_risiko").filter(is_risky_level())


def fact_aggregates(facts: DataFrame) -> list[Column]:
    """Return aggregate expressions that can be rolled up further. The optimizer prunes unused ones.

    These are the ``facts`` count, the ``risky_facts`` count if the risk level column is present,
    and each measure's sum, count, min and max.
    """
    agg_exprs = [count("*").alias("facts")]
    for name in facts.columns:
        if name in MEASURE_NAMES.values():
            agg_exprs += [
                expr(f"{f}({name}) AS {name}_{f}")
                for f in ("sum", "count", "min", "max")
            ]
        elif name == "kategori_risiko":
            agg_exprs.append(count_if(is_risky_level()).alias("risky_facts"))
    return agg_exprs


def aggregate_by_village(facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate facts by village and any additional grouping keys."""
    return facts.groupBy("wilayah_id", *keys).agg(*fact_aggregates(facts))


def mean(measure: str, places: int | None = None) -> Column:
    """Compute a measure's mean from per-village sums and counts, or null if it has no values."""
    unrounded = try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
    return unrounded if places is None else round_half_up(unrounded, places)
