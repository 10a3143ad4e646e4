"""Supported weather codes and their risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, when

from rainshed.functions.literals import collection_literal

# Risk levels from low to extreme. A level's score is its 1-based index.
RISK_LEVELS = ["Rendah", "Sedang", "Tinggi", "Ekstrem"]
RISKY_LEVELS = ["Tinggi", "Ekstrem"]

# The forecast feed's weather conditions, as (code, description, risk level).
CONDITIONS = [
    (0, "Cerah", "Rendah"),
    (1, "Cerah Berawan", "Rendah"),
    (2, "Cerah Berawan", "Rendah"),
    (3, "Berawan", "Sedang"),
    (4, "Berawan Tebal", "Sedang"),
    (5, "Udara Kabur", "Sedang"),
    (10, "Asap", "Sedang"),
    (45, "Berkabut", "Sedang"),
    (60, "Hujan Ringan", "Tinggi"),
    (61, "Hujan Sedang", "Tinggi"),
    (63, "Hujan Lebat", "Tinggi"),
    (80, "Hujan Lokal", "Tinggi"),
    (95, "Hujan Petir", "Ekstrem"),
    (97, "Hujan Petir Lebat", "Ekstrem"),
]


def _has_level(weather: Column, *levels: str) -> Column:
    codes = [code for code, _, level in CONDITIONS if level in levels]
    return weather.isNotNull() & weather.isin(codes)


def is_risky(weather: Column) -> Column:
    """Return whether a code indicates high or extreme risk. False for null and unknown codes."""
    return _has_level(weather, *RISKY_LEVELS)


def is_thunderstorm(weather: Column) -> Column:
    """Return whether a code indicates extreme risk. False for null and unknown codes."""
    return _has_level(weather, "Ekstrem")


def risk_score(weather: Column) -> Column:
    """Map a code to a risk score from 1 (low) to 4 (extreme). Null for null and unknown codes."""
    scores = enumerate(RISK_LEVELS, start=1)
    return coalesce(
        *[when(_has_level(weather, level), score) for score, level in scores]
    )


def risk_level_to_score(level: Column) -> Column:
    """Map a risk level name to its score."""
    return array_position(collection_literal(RISK_LEVELS, "array<string>"), level).cast(
        "int"
    )


def score_to_risk_level(score: Column) -> Column:
    """Map a score to its risk level name."""
    return get(collection_literal(RISK_LEVELS, "array<string>"), score - 1)
