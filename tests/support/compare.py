"""Helpers for comparing results as multisets of rows."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from smeltery.equivalent_sql import equivalent_sql
from tests.support.tables import SCHEMAS


def as_rows(result):
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def run_job_sql(name, folder, **overrides):
    """Run a job's SQL on `folder` in DuckDB. Arrow tables in `overrides` replace inputs or intermediate results."""
    connection = duckdb.connect()
    for table in SCHEMAS.keys() - overrides.keys():
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    for table, arrow_table in overrides.items():
        connection.register(table, arrow_table)
    result = connection.sql(equivalent_sql(name, given=tuple(overrides)))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def without_suffix(row):
    """Return the row with the arbitrary suffix stripped from its transaction ID, if the ID was generated."""
    if (row.get("transaction_id") or "").startswith("TEMP-"):
        return {**row, "transaction_id": row["transaction_id"].rpartition("-")[0]}
    return row


def assert_same_rows(actual, expected, ignore=()):
    """Assert that both results have the same columns and multiset of rows, ignoring generated ID suffixes."""

    def normalise_row(row):
        cells = without_suffix(row).items()
        return frozenset(
            (name, value if value == value else "NaN")
            for name, value in cells
            if name not in ignore
        )

    actual_counts, expected_counts = (
        Counter(map(normalise_row, as_rows(result))) for result in (actual, expected)
    )
    extra, missing = (
        [sorted(row) for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in as_rows(rows)]


def values(result, *columns):
    """Return the selected columns as tuples in a deterministic order."""
    return sorted(
        (
            tuple(without_suffix(row)[column] for column in columns)
            for row in as_rows(result)
        ),
        key=repr,
    )
