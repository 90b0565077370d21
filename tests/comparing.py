"""Assertions for comparing results with reference SQL queries and expected rows."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_TOLERANCE = 1e-9


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result, ignoring row order."""
    assert_tables_equal(df.toArrow(), run_sql(data_dir, query))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring row order."""
    actual = df.toArrow()
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(rows, actual.schema))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, with a tolerance for doubles only. Null and NaN are distinct."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        matches = _to_numpy(left.is_null()) == _to_numpy(right.is_null())
        if pa.types.is_floating(left.type):
            tolerance = _TOLERANCE if pa.types.is_float64(left.type) else 0
            matches &= np.isclose(
                _to_numpy(left), _to_numpy(right), tolerance, tolerance, equal_nan=True
            )
        else:
            matches &= _to_numpy(pc.fill_null(pc.equal(left, right), True))
        if not matches.all():
            index = int(np.argmin(matches))
            actual_row = actual.slice(index, 1).to_pylist()
            expected_row = expected.slice(index, 1).to_pylist()
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first {actual_row} against {expected_row}"
            )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-double columns first, so that floating-point error rarely affects the order."""
    exact_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_float64(f.type)
    }
    rounded_columns = {
        f.name: pc.round(table[f.name], 6)
        for f in table.schema
        if pa.types.is_float64(f.type)
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
