"""Test helpers for comparing results with DuckDB and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.awkward_tables import TABLE_CORRUPTORS

SPARK_TYPES = {"VARCHAR": "string", "DOUBLE[]": "array<double>"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Register the source tables in ``data_dir`` as DuckDB views and run ``sql`` against them."""
    for table_name in TABLE_CORRUPTORS:
        path = Path(data_dir, f"{table_name}.parquet")
        duckdb.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return duckdb.sql(sql)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _sort_key(row: Sequence) -> list:
    """Return a sort key with exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    return [
        exact_values,
        [round(item, 6) for item in flattened if isinstance(item, float)],
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 relative tolerance for doubles."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} instead of {expected.description}"
    assert_same_rows(df.collect(), expected.fetchall())


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
