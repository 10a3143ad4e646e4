"""Run ad hoc SQL against the star schema."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rainshed.errors import InvalidStatementError, MissingInputError
from rainshed.gold.star import Star
from rainshed.storage.location import Location

# Each table also has an Indonesian alias, to match its column names.
TABLE_ALIASES = {
    "dim_location": "dim_wilayah",
    "dim_weather": "dim_cuaca",
    "dim_time": "dim_waktu",
    "fact_forecast": "fact_prakiraan_cuaca",
}


def run_statement(
    star: Star, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run one Spark SQL statement, binding ``parameters`` to its ``:name`` markers."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(TABLE_ALIASES[name])
    try:
        return star.fact_forecast.sparkSession.sql(sql, args=dict(parameters or {}))
    except AnalysisException as exc:
        raise InvalidStatementError(exc.getMessage()) from exc


def run_statement_file(
    star: Star, path: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run the SQL statement in a UTF-8 file."""
    sql_file = Location(star.fact_forecast.sparkSession, str(path))
    if not sql_file.exists():
        raise MissingInputError(f"No SQL file at {path}")
    return run_statement(star, sql_file.read_text(), parameters)
