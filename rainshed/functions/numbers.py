"""Strict number parsing, and arithmetic helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_substr, try_divide, when

# Spark's own cast also accepts padding, "NaN", hexadecimal and suffixes such as "1d".
_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_PLAIN_WHOLE = r"\A[+-]?\d+(?=(?:\.0*)?\z)"
_SUM_NOISE_PLACES = 10


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal, with optional sign and exponent, as a double, or null if invalid."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued decimal as a bigint: "+63", "63.0" and "6.3e1", but not "63.5"."""
    number = parse_double(text)
    return coalesce(
        regexp_substr(text, lit(_PLAIN_WHOLE)).try_cast("bigint"),
        when((number % 1 == 0) & (F.abs(number) < 2.0**63), number.cast("bigint")),
    )


def round_half_up(number: Column, places: int) -> Column:
    """Round half away from zero.

    Floating-point error in a sum depends on the order of its terms. It is rounded off first, so
    that a mean of exactly 12.35 gives 12.4 regardless of partitioning.
    """
    return F.round(F.round(number, _SUM_NOISE_PLACES), places)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` (a double), or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)
