"""Type coercion for string columns. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.types import DataType

from rainshed import schemas
from rainshed.functions.numbers import parse_double, parse_whole
from rainshed.functions.times import parse_instant, parse_wall_clock

_PARSERS = {
    schemas.DOUBLE: parse_double,
    schemas.LONG: parse_whole,
    schemas.TIMESTAMP: parse_instant,
    schemas.TIMESTAMP_NTZ: parse_wall_clock,
}


def coerce(text: Column, data_type: DataType) -> Column:
    """Convert a string column to one of the data types used by the Silver tables."""
    return text if data_type == schemas.TEXT else _PARSERS[data_type](text)
