"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def records(result: DataFrame) -> list[dict]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return result.toArrow().to_pylist()


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(result: DataFrame) -> list[tuple]:
    return _table_to_tuples(result.toArrow())


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the data directory without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(row: tuple) -> list[float]:
        return [value for value in row if isinstance(value, float)]

    def group_floats_by_masked_row(rows: list[tuple]) -> dict[tuple, list[float]]:
        grouped = {}
        for row in sorted(rows, key=extract_floats):
            grouped.setdefault(mask_floats(row), []).extend(extract_floats(row))
        return grouped

    actual_rows = collect_rows(result)
    expected_rows = [tuple(row) for row in expected]
    actual_counts = Counter(map(mask_floats, actual_rows))
    expected_counts = Counter(map(mask_floats, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    expected_floats = group_floats_by_masked_row(expected_rows)
    for key, actual_floats in group_floats_by_masked_row(actual_rows).items():
        assert not actual_floats or actual_floats == pytest.approx(
            expected_floats[key], rel=1e-9
        ), key


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result is non-empty and has the columns and rows of a DuckDB query over ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query).to_arrow_table()
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_rows_equal(result, _table_to_tuples(expected))
