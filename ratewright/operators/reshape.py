"""DataFrame reshaping helpers shared by the reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_rows(
    label_col: str, row_exprs: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator column that expands each row into one row per entry of ``row_exprs``.

    Each entry's key goes in ``label_col``, and its value maps output column names to expressions.
    """
    structs = (
        struct(
            lit(key).alias(label_col),
            *(expr.alias(name) for name, expr in exprs.items())
        )
        for key, exprs in row_exprs.items()
    )
    return inline(array(*structs))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    join_key = struct(*keys)
    keyed_right = right.withColumn("join_key", join_key).drop(*keys)
    return (
        left.withColumn("join_key", join_key)
        .join(keyed_right, "join_key")
        .drop("join_key")
    )


def row_counts(tables: Mapping[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Return one row per table with its ``table_name``, ``row_count`` and any ``extra_aggs``."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), *extra_aggs
        )
        for name, df in tables.items()
    )


def sort_report(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a per-band or per-year aggregate, which is small for any book, in a single partition.

    ``orderBy`` would run an extra job and a shuffle to range-partition these few rows.
    """
    return df.coalesce(1).sortWithinPartitions(*sort_cols)
