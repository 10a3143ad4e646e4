"""Helpers for building small tables and for comparing results."""

import math
import os
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainshed.schemas import INPUT_TABLES
from rainshed.storage.versioned import Version, VersionedTable


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Fields missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, name_or_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame whose schema is given by an input table name or a DDL string."""
    schema = INPUT_TABLES.get(name_or_ddl) or StructType.fromDDL(name_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, converting timezone-aware timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = []
    for column in result.select(columns or result.column_names).columns:
        is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
        values.append(
            (
                column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column
            ).to_pylist()
        )
    return list(zip(*values))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(
        collect_rows(result, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match as multisets on the expected columns, with a tolerance for floats."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    actual_rows, expected_rows = (
        sorted(collect_rows(result, *columns), key=sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n  found {actual_row}\n wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(
    target_table: VersionedTable, after: int = 0
) -> AbstractContextManager:
    """Return a patch that raises ``Stopped`` before the table commits any version >= ``after``."""
    original_commit = VersionedTable.commit

    def commit_or_fail(self: VersionedTable, draft: Version) -> Version:
        if self.location == target_table.location and draft.number >= after:
            raise Stopped
        return original_commit(self, draft)

    return patch.object(VersionedTable, "commit", commit_or_fail)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
