"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import sys
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gemtally.sources.tables import ALL_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        path = Path(table.path(data_dir))
        if path.exists():
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if it is not defined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def fetch(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance because summation order can vary."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            raise AssertionError(
                f"{actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"
            )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, connect_duckdb(data_dir).sql(sql).to_arrow_table())


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    floats_last = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in floats_last]
    )
