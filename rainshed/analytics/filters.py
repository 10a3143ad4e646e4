"""Fact table filters for the dashboard."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from rainshed.gold.star import Star


@dataclass(frozen=True)
class FactFilter:
    """Six optional predicates, combined with AND.

    None, an empty string or an empty list disables a predicate, but 0 is a valid bound. Null column
    values never match an active predicate. ``date`` is the local date, e.g. 2025-12-30.
    """

    regency: str | None = None
    risk_levels: Sequence[str] | None = None
    condition: str | None = None
    min_temperature: float | None = None
    max_temperature: float | None = None
    date: str | None = None

    def _tests(self) -> list[tuple[str, Column]]:
        predicates = []
        for name, value in (
            ("kabupaten", self.regency),
            ("deskripsi", self.condition),
            ("tanggal", self.date),
        ):
            if value:
                predicates.append((name, col(name) == value))
        if self.risk_levels:
            predicates.append(
                ("kategori_risiko", col("kategori_risiko").isin(list(self.risk_levels)))
            )
        if self.min_temperature is not None:
            predicates.append(("suhu", col("suhu") >= float(self.min_temperature)))
        if self.max_temperature is not None:
            predicates.append(("suhu", col("suhu") <= float(self.max_temperature)))
        return predicates

    def columns(self) -> list[str]:
        """Return the columns referenced by the active predicates."""
        return [name for name, _ in self._tests()]

    def predicate(self) -> Column:
        """Combine the predicates with AND. Values are literals, never interpolated into SQL."""
        return reduce(and_, [expr for _, expr in self._tests()], lit(True))

    def apply(self, star: Star) -> DataFrame:
        """Return the matching facts, including the filter columns."""
        return star.facts_with(*self.columns()).filter(self.predicate())


def apply_filters(
    star: Star, filters: Mapping[str, FactFilter], *columns: str
) -> DataFrame:
    """Return a row per ``filter_name`` and matching fact in one scan, with dimension ``columns``."""
    filter_cols = [
        name for fact_filter in filters.values() for name in fact_filter.columns()
    ]
    predicates = {
        name: fact_filter.predicate() for name, fact_filter in filters.items()
    }
    matched_filters = array(
        *[when(predicate, name) for name, predicate in predicates.items()]
    )
    return (
        star.facts_with(*filter_cols, *columns)
        .filter(reduce(or_, predicates.values()))
        .withColumn("filter_name", explode(matched_filters))
        .filter("filter_name IS NOT NULL")
    )
