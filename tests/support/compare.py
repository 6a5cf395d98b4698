"""Helpers for exact comparison of query results, ignoring row order."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carepace.queries.statements import expand_placeholders
from tests.support.rows import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Expand any ``{{name}}`` placeholders and run the SQL in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(expand_placeholders(sql)).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC rather than the local time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted with nulls last."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row. NaN is replaced with a string so that NaN values compare equal."""
    return Counter(
        tuple(value if value == value else "NaN" for value in row.values())
        for row in collect_records(result)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} are not {expected.schema.names}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"
