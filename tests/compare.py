"""Helpers for asserting on Spark results and computing reference results with DuckDB."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.plans.sql import build_query
from ratewright.sources.schemas import SCHEMAS

# Force multiple partitions and shuffle joins, even for very small inputs.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def query(folder: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB on the tables in ``folder``, replacing any given in ``overrides``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Load the files into tables so DuckDB doesn't rely on Parquet statistics, which omit NaN.
        for name in SCHEMAS.keys() - overrides.keys():
            if name in statement:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'"
                )
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(folder: str, name: str) -> pd.DataFrame:
    """Run the named reference query and return the result as a pandas DataFrame."""
    return query(folder, build_query(name)).to_pandas()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    doubles = [
        (value != value, value == value and value)
        for value in row
        if type(value) is float
    ]
    return (["" if type(value) is float else str(value) for value in row], doubles)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert rows_match, f"{row}, expected {expected_row}"


def assert_matches_reference_sql(actual: DataFrame, folder: str, name: str) -> None:
    """Assert that ``actual`` matches the named reference query run on the tables in ``folder``."""
    assert_same_table(actual, query(folder, build_query(name)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names, table.schema.names
    assert table.schema.types == expected.schema.types, (table.schema, expected.schema)
    assert_same_rows(table, expected)
