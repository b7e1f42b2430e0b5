"""Data quality tests. Each test returns its failing rows, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, isnull, lit, when

from ratewright.functions.numeric import (
    decimal_literal,
    decimal_sum,
    finite_or_null,
    round_to_double,
)
from ratewright.operators.marts import stack_marts

# Allowed rounding differences between mart totals, in policy-years and euros respectively.
EXPOSURE_TOLERANCE = 1.0
LOSS_TOLERANCE = 5.0
EXPOSURE_MARTS = ("mart_by_age", "mart_by_bonus_malus")
MISMATCH = "exposure or losses mismatch across marts"

_MART_PREFIXES = {
    "mart_by_age": "age",
    "mart_by_bonus_malus": "bm",
    "mart_heatmap": "heatmap",
}


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(isnull(column))


def unique(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate non-null keys with their ``n_records`` counts."""
    # count() skips null keys. An equivalent filter would be pushed down to the scan and
    # prevent this test from reusing the same shuffle as the other tests.
    counts = df.groupBy(*keys).agg(call_function("count", *keys).alias("n_records"))
    return counts.filter(col("n_records") > 1)


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return non-null values that are not in ``values``, with their ``n_records`` counts."""
    invalid_df = df.filter(~col(column).isin(*values))
    return invalid_df.groupBy(column).agg(count("*").alias("n_records"))


def valid_regions(policies: DataFrame, regions: DataFrame) -> DataFrame:
    """Return policies with a non-null region that does not exactly match a canonical name."""
    non_null_df = policies.select("idpol", "region").dropna(subset="region")
    return non_null_df.join(
        regions, col("region") == col("region_canonical"), "left_anti"
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`unique`, but distinguish exact duplicates from ``conflicting`` versions.

    Rows are first counted per version, which distributes a skewed key across tasks. NaN and
    infinite values are treated as null.
    """
    normalized_columns = {
        name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    versions = (
        df.dropna(subset=key)
        .withColumns(normalized_columns)
        .groupBy(*df.columns)
        .count()
    )
    counts = versions.groupBy(key).agg(
        F.sum("count").alias("n_records"), count("*").alias("n_versions")
    )
    return counts.filter(col("n_records") > 1).withColumn(
        "conflicting", col("n_versions") > 1
    )


def mart_total(mart: str, column: str) -> Column:
    """Return the exact sum of one mart's column over stacked marts, or null for an empty mart."""
    return decimal_sum(when(col("mart") == mart, col(column)))


def reconcile_exposure(
    marts: Mapping[str, DataFrame],
    tolerance: float = EXPOSURE_TOLERANCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exposure totals for ``EXPOSURE_MARTS`` and whether they reconcile, per ``by`` group."""
    age_exposure, bm_exposure = (
        mart_total(name, "earned_exposure") for name in EXPOSURE_MARTS
    )
    abs_diff = F.abs(age_exposure - bm_exposure)
    stacked_df = stack_marts({name: marts[name] for name in EXPOSURE_MARTS})
    return stacked_df.groupBy(*by).agg(
        coalesce(abs_diff <= decimal_literal(tolerance), lit(False)).alias("passed"),
        round_to_double(age_exposure, 2).alias("age_mart_exposure_py"),
        round_to_double(bm_exposure, 2).alias("bm_mart_exposure_py"),
        round_to_double(abs_diff, 6).alias("absolute_diff_py"),
        lit(float(tolerance)).alias("tolerance_py"),
    )


def reconcile_marts(
    marts: Mapping[str, DataFrame],
    exposure_tolerance: float = EXPOSURE_TOLERANCE,
    loss_tolerance: float = LOSS_TOLERANCE,
) -> DataFrame:
    """Return one row with the mart totals and whether the age mart reconciles with the other two.

    An empty mart has null totals and fails the check.
    """
    measures = {
        "exposure": ("earned_exposure", exposure_tolerance),
        "losses": ("total_capped_losses", loss_tolerance),
    }
    totals = stack_marts(marts).agg(
        *(
            mart_total(mart, column).alias(f"{prefix}_{measure}")
            for measure, (column, _) in measures.items()
            for mart, prefix in _MART_PREFIXES.items()
        )
    )
    totals_match = lit(True)
    for measure, (_, tolerance) in measures.items():
        for other_prefix in ("bm", "heatmap"):
            abs_diff = F.abs(col(f"age_{measure}") - col(f"{other_prefix}_{measure}"))
            totals_match &= coalesce(abs_diff <= decimal_literal(tolerance), lit(False))
    return totals.select(
        *(col(name).cast("double") for name in totals.columns),
        totals_match.alias("passed"),
        when(~totals_match, MISMATCH).alias("failure_reason"),
    )
