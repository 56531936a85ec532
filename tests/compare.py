"""Helpers for asserting on Spark results and computing expected rows with DuckDB."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sectorpulse.sources.tables import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps as naive UTC datetimes."""
    table = df.toArrow()
    naive_type = pa.timestamp("us")
    fields = (
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    )
    return table.cast(pa.schema(fields)).to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[column] for row in collect_rows(df.select(column))),
        key=lambda value: (value is None, value),
    )


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against a dataset's tables."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = conn.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding error."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def _row_sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
