"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections.abc import Callable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dicts. Converting via Arrow keeps timestamps in UTC regardless of the system time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(result)), key=_sort_key)


def _sort_key(values) -> tuple:
    exact_keys = [
        (value is not None, value) for value in values if not isinstance(value, float)
    ]
    floats = [value for value in values if isinstance(value, float)]
    rounded_keys = [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 4))
        for value in floats
    ]
    return [isinstance(value, float) for value in values], exact_keys, rounded_keys


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _type_family(data_type: pa.DataType) -> str:
    return (
        "list"
        if pa.types.is_list(data_type)
        else str(data_type).split("[")[0].removeprefix("large_")
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerances: Mapping[str, Callable[[dict], float]] | None = None,
    min_match_fraction: float = 1.0,
) -> None:
    """Assert that both results have the same columns, types and rows.

    ``tolerances`` maps each approximate column to a function that computes its allowed absolute error from the
    expected row. At least ``min_match_fraction`` of the rows must be within tolerance.
    """
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, _type_family(f.type)) for f in actual.schema] == [
        (f.name, _type_family(f.type)) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    tolerances = tolerances or {}
    exact_cols = [name for name in actual.column_names if name not in tolerances]

    def sort_records(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: _sort_key([row[name] for name in exact_cols]),
        )

    n_matches = 0
    for row, expected_row in zip(sort_records(actual), sort_records(expected)):
        assert all(
            _values_match(row[name], expected_row[name]) for name in exact_cols
        ), f"{row} differs from {expected_row}"
        n_matches += all(
            abs(row[name] - expected_row[name]) <= tolerance(expected_row)
            for name, tolerance in tolerances.items()
        )
    assert n_matches >= min_match_fraction * len(expected)
