"""Cluster tables by key so that selective lookups read only a few Parquet pages."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import IntegralType

from ratewright.operators.skew import semi_join

# Above this many keys little data can be skipped, so lookups fall back to a full scan.
_MAX_LISTED_KEYS = 100_000
_MAX_RANGES = 64


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` so that each output file holds a sorted key range."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def lookup_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the stored table ``df`` with ``keys`` on all columns of ``keys``.

    If the leading key is an integer, range predicates covering its values are pushed down.
    """
    leading_key = keys.schema[0]
    if isinstance(leading_key.dataType, IntegralType):
        values = (
            keys.select(leading_key.name)
            .limit(_MAX_LISTED_KEYS + 1)
            .toArrow()
            .column(0)
        )
        if len(values) <= _MAX_LISTED_KEYS:
            pruned_df = df.filter(
                _build_range_filter(leading_key.name, np.unique(values.drop_null()))
            )
            return pruned_df.join(broadcast(keys), keys.columns, "left_semi")
    return semi_join(df, keys)


def _build_range_filter(column: str, values: np.ndarray) -> Column:
    """Build a predicate covering sorted ``values`` with a few ranges, split at the widest gaps."""
    if not len(values):
        return lit(False)
    gap_indices = np.argsort(-np.diff(values.astype(float)), kind="stable")[
        : _MAX_RANGES - 1
    ]
    ranges = np.split(values, np.sort(gap_indices) + 1)
    predicates = (
        f"`{column}` >= {part[0]} AND `{column}` <= {part[-1]}" for part in ranges
    )
    return expr(" OR ".join(predicates))
