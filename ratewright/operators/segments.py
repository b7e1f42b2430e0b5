"""Unrounded loss cost by segment, computed from policy-level exposure and losses.

Bands and years have fixed cardinality, so windows over their aggregates are safe. Regions, brands
and other string columns arrive dirty and have unbounded cardinality, so groups keyed by them are
only aggregated or joined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    grouping_id,
    least,
    lit,
    sqrt,
    when,
)

from ratewright.basis import (
    BASE_YEAR,
    LATEST_YEAR,
    MOVEMENT_THRESHOLD,
    RELIABLE_CELL_POLICIES,
    Z_95,
)
from ratewright.functions.numeric import finite_or_null, or_zero, safe_divide
from ratewright.functions.periods import sum_in_year
from ratewright.operators.mart_analysis import pricing_action
from ratewright.operators.reshape import unpivot_rows
from ratewright.session import materialize


def segment_sums(base: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate ``policy_count``, ``exposure``, ``claim_count`` and capped ``losses`` by key."""
    return base.groupBy(*keys).agg(
        count("*").alias("policy_count"),
        F.sum("exposure").alias("exposure"),
        F.sum("claim_count").alias("claim_count"),
        F.sum("policy_loss_capped").alias("losses"),
    )


def _pooled_cost() -> Column:
    return safe_divide(F.sum("losses"), F.sum("exposure"))


def one_way_tables(base: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute frequency, severity, burning cost and relativity for each factor level."""
    levels = {name: {"factor_level": col(name).cast("string")} for name in factors}
    unpivoted = base.select("*", unpivot_rows("factor_name", levels))
    totals = materialize(segment_sums(unpivoted, ["factor_name", "factor_level"]))
    book_cost = (
        totals.filter(col("factor_name") == factors[0]).agg(_pooled_cost()).scalar()
    )
    return totals.select(
        "factor_name",
        "factor_level",
        "policy_count",
        col("exposure").alias("earned_exposure"),
        "claim_count",
        safe_divide("claim_count", "exposure").alias("frequency"),
        safe_divide("losses", "claim_count").alias("severity"),
        safe_divide("losses", "exposure").alias("burning_cost"),
        safe_divide(safe_divide("losses", "exposure"), book_cost).alias("relativity"),
    )


def segment_cube(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute burning cost with all subtotals; ``pooled`` is the bitmask of rolled-up keys.

    Pre-aggregating to the finest grain avoids replicating each policy once per grouping set.
    """
    return (
        segment_sums(base, keys)
        .cube(*keys)
        .agg(
            grouping_id().cast("int").alias("pooled"),
            F.sum("policy_count").alias("policy_count"),
            F.sum("exposure").alias("earned_exposure"),
            F.sum("losses").alias("capped_losses"),
            _pooled_cost().alias("burning_cost"),
        )
        .select(
            "pooled",
            *keys,
            "policy_count",
            "earned_exposure",
            "capped_losses",
            "burning_cost",
        )
    )


def thin_segments(
    policies: DataFrame, grains: Mapping[str, tuple[Sequence[str], int]]
) -> DataFrame:
    """Flag segments with too few policies. Each grain maps to (band columns, minimum count)."""
    bands = sorted({band for columns, _ in grains.values() for band in columns})
    segments = {
        grain: {"segment": concat_ws("|", *columns), "minimum": lit(min_count)}
        for grain, (columns, min_count) in grains.items()
    }
    counts = (
        policies.groupBy(*bands)
        .count()
        .select("count", unpivot_rows("grain", segments))
        .groupBy("grain", "segment", "minimum")
        .agg(F.sum("count").alias("policy_count"))
    )
    book_size = F.sum("policy_count").over(Window.partitionBy("grain"))
    return counts.select(
        "grain",
        "segment",
        "policy_count",
        safe_divide("policy_count", book_size).alias("share_of_book"),
        (col("policy_count") < col("minimum")).alias("thin"),
    )


def burning_cost_confidence(
    base: DataFrame, keys: Sequence[str], z: float = Z_95
) -> DataFrame:
    """Compute each segment's burning cost and its ratio-estimator standard error in one pass."""
    loss = col("policy_loss_capped")
    exposure = col("exposure")
    moments = base.groupBy(*keys).agg(
        count("*").alias("policy_count"),
        F.sum(exposure).alias("exposure"),
        safe_divide(F.sum(loss), F.sum(exposure)).alias("burning_cost"),
        F.sum(loss * loss).alias("loss_loss"),
        F.sum(loss * exposure).alias("loss_exposure"),
        F.sum(exposure * exposure).alias("exposure_exposure"),
    )
    cost = col("burning_cost")
    sample_size = col("policy_count")
    raw_rss = (
        col("loss_loss")
        - 2 * cost * col("loss_exposure")
        + cost * cost * col("exposure_exposure")
    )
    # A zero residual sum of squares (RSS) leaves floating-point cancellation error of either sign.
    rss = when(raw_rss > col("loss_loss") * 1e-14, raw_rss).otherwise(0.0)
    std_error = sqrt(safe_divide(sample_size, sample_size - 1) * rss) / exposure
    return moments.select(
        *keys,
        "policy_count",
        "burning_cost",
        std_error.alias("std_error"),
        (cost - z * std_error).alias("ci_low"),
        (cost + z * std_error).alias("ci_high"),
    )


def credibility_costs(
    base: DataFrame,
    detail_key: str,
    parent_keys: Sequence[str],
    full_credibility: int = RELIABLE_CELL_POLICIES,
) -> DataFrame:
    """Blend each cell's burning cost with its parent's using square-root credibility."""
    cells = materialize(segment_sums(base, [detail_key, *parent_keys]))
    parent_costs = cells.groupBy(*parent_keys).agg(_pooled_cost().alias("parent_bc"))
    cell_cost = safe_divide("losses", "exposure")
    weight = least(sqrt(col("policy_count") / full_credibility), lit(1.0))
    return cells.join(parent_costs, list(parent_keys)).select(
        detail_key,
        *parent_keys,
        "policy_count",
        cell_cost.alias("own_bc"),
        "parent_bc",
        weight.alias("credibility"),
        (weight * cell_cost + (1 - weight) * col("parent_bc")).alias("blended_bc"),
    )


def _pivot_years(
    base: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Pivot to ``exposure_<year>`` and ``bc_<year>`` per segment, null in years with no policies."""
    totals = base.groupBy(*keys).agg(
        *(sum_in_year(year, "exposure").alias(f"exposure_{year}") for year in years),
        *(
            sum_in_year(year, "policy_loss_capped").alias(f"losses_{year}")
            for year in years
        ),
    )
    costs = {
        f"bc_{year}": safe_divide(f"losses_{year}", f"exposure_{year}")
        for year in years
    }
    return totals.withColumns(costs).dropna(how="all", subset=list(costs))


def mix_shift(
    base: DataFrame,
    bands: Sequence[str],
    base_year: int = BASE_YEAR,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Decompose the book's change in burning cost into mix and cost effects per segment."""

    def exposure_share(accident_year: int) -> Column:
        exposure = col(f"exposure_{accident_year}")
        return or_zero(
            safe_divide(exposure, F.sum(exposure).over(Window.partitionBy()))
        )

    # A segment missing in one year falls back to the other year's cost, giving only a mix effect.
    cost_before = coalesce(f"bc_{base_year}", f"bc_{year}")
    cost_after = coalesce(f"bc_{year}", f"bc_{base_year}")
    return _pivot_years(base, bands, [base_year, year]).select(
        *bands,
        exposure_share(base_year).alias(f"share_{base_year}"),
        exposure_share(year).alias(f"share_{year}"),
        cost_before.alias(f"bc_{base_year}"),
        cost_after.alias(f"bc_{year}"),
        ((exposure_share(year) - exposure_share(base_year)) * cost_before).alias(
            "mix_effect"
        ),
        (exposure_share(year) * (cost_after - cost_before)).alias("cost_effect"),
    )


def appetite_movement(
    base: DataFrame,
    appetite: DataFrame,
    base_year: int = BASE_YEAR,
    year: int = LATEST_YEAR,
    default_threshold: float = MOVEMENT_THRESHOLD,
) -> DataFrame:
    """Compare each segment's change in burning cost with its ``threshold`` in ``appetite``.

    The other columns of ``appetite`` are the join keys that identify the segment.
    """
    keys = [name for name in appetite.columns if name != "threshold"]
    cost_before = col(f"bc_{base_year}")
    cost_after = col(f"bc_{year}")
    threshold = coalesce(finite_or_null("threshold"), lit(default_threshold))
    comparable_segments = _pivot_years(base, keys, [base_year, year]).dropna()
    return comparable_segments.join(appetite, keys, "left").select(
        *keys,
        cost_before,
        cost_after,
        (safe_divide(cost_after, cost_before) - 1).alias("relative_change"),
        threshold.alias("threshold"),
        pricing_action(cost_before, cost_after, threshold),
    )
