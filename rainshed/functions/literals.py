"""Literals for nested values and small tables."""

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a literal from a list or dict. Unlike ``lit``, this sends it to the JVM in one call."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, **columns: list) -> DataFrame:
    """Build a table embedded in the plan. Unlike a list of rows, it needs no Python workers."""
    return spark.createDataFrame(pa.table(columns))
