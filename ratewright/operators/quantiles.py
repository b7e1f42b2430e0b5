"""Exact quantiles for groups too large to fit in a single task's memory.

Spark's ``percentile`` collects a group's distinct values in one buffer. This module instead counts
each distinct value, computes distributed cumulative counts, and evaluates a quantile as a regular
aggregate that selects the two values around its position.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from ratewright.functions.numeric import or_zero, safe_divide
from ratewright.operators.ordering import running_totals

# Probabilities are exact to five decimal places.
_FINEST_PROBABILITY = 100_000


def describe(
    df: DataFrame,
    value: Column,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``mean``, ``maximum`` and the named quantiles for each group.

    Null values contribute to ``row_count`` only. Each entry in ``conditions`` is a predicate on
    the ``value`` column and adds a column with the number of matching rows.
    """
    value_counts = df.groupBy(*by, value.alias("value")).agg(count("*").alias("copies"))
    non_null_count = when(col("value").isNotNull(), col("copies")).otherwise(0)
    ranked = running_totals(
        value_counts, [asc_nulls_last("value")], {"values": non_null_count}, by
    )
    return ranked.groupBy(*by).agg(
        _weighted_count_if(lit(True)).alias("row_count"),
        *(
            _weighted_count_if(cond).alias(name)
            for name, cond in (conditions or {}).items()
        ),
        safe_divide(F.sum(col("value") * col("copies")), F.max("total_values")).alias(
            "mean"
        ),
        *(
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        F.max("value").alias("maximum"),
    )


def _weighted_count_if(condition: Column) -> Column:
    return or_zero(F.sum(when(condition, col("copies"))))


def _quantile(probability: float) -> Column:
    """Linearly interpolate the value at zero-based position ``probability * (n - 1)``."""
    # Scale positions by the denominator to keep them integers.
    numer, denom = (
        Fraction(probability).limit_denominator(_FINEST_PROBABILITY).as_integer_ratio()
    )
    position = (col("total_values") - 1) * numer
    end_position = (col("running_values") - 1) * denom
    lower = F.min(when(end_position + denom > position, col("value")))
    upper = F.min(when(end_position >= position, col("value")))
    return lower + F.max(position % denom) / denom * (upper - lower)
