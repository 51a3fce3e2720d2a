"""Helpers for comparing Spark results with DuckDB reference results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.queries.expected_sql import with_definitions
from playledger.schemas import INPUT_SCHEMAS


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def query_reference_rows(folder: str, query: str) -> list[dict]:
    """Run a query that may use the shared SQL definitions and return its rows as dicts."""
    return run_sql(folder, with_definitions(query)).to_pylist()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert sorted(actual.column_names) == sorted(expected.column_names)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    for got, wanted in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{columns}: {got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    sorted_table = table.sort_by([(name, "ascending") for name in columns])
    return list(zip(*(sorted_table[name].to_pylist() for name in columns)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
