"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same raw tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.definitions import get_sql_definition, with_common_ctes

RAW_TABLES = (
    "flowlog_north",
    "flowlog_south",
    "quota_records",
    "load_control",
    "run_results",
    "cluster_apps",
)


def run_sql(raw_location: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(raw_location) / table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(raw_location: str, statement: str) -> list[tuple]:
    """Run a statement and return its rows. It may reference the common CTEs for flows, records and matches."""
    return _to_tuples(run_sql(raw_location, with_common_ctes(statement)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return sorted(
        _to_tuples(df.select(*columns or df.columns).toArrow()), key=_sort_key
    )


def assert_matches_reference_sql(
    query: Callable, result_df: DataFrame, raw_location: str
) -> int:
    """Assert that the schema and rows, including duplicates, match the query's reference SQL. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(raw_location, get_sql_definition(query))
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    rows_match = len(extra) == len(missing) and all(
        all(map(_is_close, *pair)) for pair in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_to_hashable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    return tuple(value) if isinstance(value, list) else value


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else "list" if pa.types.is_list(dtype) else str(dtype)
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
