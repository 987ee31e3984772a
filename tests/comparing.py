"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return pa.string() if pa.types.is_large_string(data_type) else data_type


def _normalize_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples(_normalize_table(df.toArrow()))


def _order(row: Sequence) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_order
    )
    expected_rows = sorted(map(tuple, expected), key=_order)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return _normalize_table(connection.sql(query).to_arrow_table())


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    return _to_tuples(_run_sql(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    actual = _normalize_table(df.toArrow())
    expected = _run_sql(query, data_dir)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def assert_quantile(
    estimate: float, values: Sequence[float], quantile: float, error: float
) -> None:
    """Assert that the estimate is in ``values`` and its relative rank error is within ``error``."""
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    assert ranks, f"{estimate} is not among the values"
    assert (
        min(abs(rank - quantile * len(values)) for rank in ranks)
        <= error * len(values) + 1
    )


def group_by_key(pairs: Iterable[Sequence]) -> dict[object, list]:
    """Group key-value pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)
