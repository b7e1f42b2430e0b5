"""Analyses built on a published mart.

They use the mart's rounded measures, so anyone with the exported file can reproduce them. A mart
has only one row per year and band, so unpartitioned windows are safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from ratewright.basis import BASE_YEAR, CORE_LOSS_SHARE, LATEST_YEAR, MOVEMENT_THRESHOLD
from ratewright.functions.numeric import (
    decimal_literal,
    decimal_part,
    decimal_sum,
    exceeds_decimal_range,
    safe_divide,
    round_to_double,
    rounded_ratio,
    round_float_noise,
)
from ratewright.functions.periods import sum_in_year
from ratewright.operators.losses import filter_accident_year


def _roll_up_mart(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    return mart.groupBy(*keys).agg(
        decimal_sum("earned_exposure").alias("exposure"),
        decimal_sum("total_capped_losses").alias("losses"),
    )


def pooled_costs(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the mart to ``keys``, with burning cost as an unrounded ratio of sums."""
    return _roll_up_mart(mart, keys).select(
        *keys,
        col("exposure").cast("double").alias("earned_exposure"),
        col("losses").cast("double").alias("total_capped_losses"),
        safe_divide("losses", "exposure").alias("burning_cost"),
    )


def segment_totals(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the mart to ``keys``, with burning cost rounded to two decimal places."""
    return _roll_up_mart(mart, keys).select(
        *keys,
        col("losses").cast("double").alias("segment_losses"),
        col("exposure").cast("double").alias("segment_exposure"),
        rounded_ratio("losses", "exposure", 2).alias("burning_cost_capped"),
    )


def pareto(
    mart: DataFrame, keys: Sequence[str], core_share: float = CORE_LOSS_SHARE
) -> DataFrame:
    """Rank segments by loss. Core segments have a cumulative share of at most ``core_share``."""
    rank_window = Window.orderBy(desc("losses"), *keys)
    cumulative_losses = F.sum("losses").over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_losses = F.sum("losses").over(Window.partitionBy())
    share_label = f"{core_share * 100:g}%"
    group = when(
        cumulative_losses <= total_losses * decimal_literal(core_share),
        f"core (in {share_label})",
    )
    return _roll_up_mart(mart, keys).select(
        row_number().over(rank_window).cast("long").alias("loss_rank"),
        *keys,
        round_to_double("losses", 0).alias("segment_losses_eur"),
        rounded_ratio(col("losses") * 100, total_losses, 2).alias("pct_of_total"),
        rounded_ratio(cumulative_losses * 100, total_losses, 1).alias("cumulative_pct"),
        rounded_ratio("losses", "exposure", 2).alias("burning_cost_capped"),
        group.otherwise(f"tail (>{share_label})").alias("pareto_group"),
    )


def pricing_action(before: Column, after: Column, threshold: Column) -> Column:
    """Map a burning cost change to a pricing action. Any increase from 0 exceeds the threshold."""
    change = round_float_noise(safe_divide(after, before) - 1)
    return (
        when(
            (change > threshold) | ((before == 0) & (after > 0)),
            "rate increase indicated",
        )
        .when(change < -threshold, "rate reduction opportunity")
        .otherwise("within tolerance")
        .alias("pricing_action")
    )


def period_movement(
    mart: DataFrame,
    keys: Sequence[str],
    base_year: int = BASE_YEAR,
    year: int = LATEST_YEAR,
    threshold: float = MOVEMENT_THRESHOLD,
) -> DataFrame:
    """Compare two years and compute the burning cost change for each segment present in both."""
    pivoted = mart.groupBy(*keys).agg(
        *(
            sum_in_year(y, source).alias(name)
            for y in (base_year, year)
            for name, source in (
                (f"exposure_{y}_py", "earned_exposure"),
                (f"bc_{y}", "burning_cost_capped"),
                (f"relativity_{y}", "relativity"),
            )
        )
    )
    before = col(f"bc_{base_year}")
    after = col(f"bc_{year}")
    change = _decimal_difference(after, before)
    fallback_pct = when(
        exceeds_decimal_range(greatest(before, after)),
        F.round(safe_divide(change, before) * 100, 1),
    )
    exact_pct = rounded_ratio(decimal_part(change) * 100, decimal_part(before), 1)
    return pivoted.dropna(
        subset=[f"exposure_{y}_py" for y in (base_year, year)]
    ).select(
        "*",
        F.round(change, 2).alias("bc_change_eur"),
        fallback_pct.otherwise(exact_pct).alias("bc_change_pct"),
        pricing_action(before, after, lit(threshold)),
    )


def _decimal_difference(left: Column, right: Column) -> Column:
    """Subtract two published measures exactly, using doubles if either exceeds the decimal range."""
    exact_difference = (decimal_part(left) - decimal_part(right)).cast("double")
    return when(
        exceeds_decimal_range(left) | exceeds_decimal_range(right), left - right
    ).otherwise(exact_difference)


def outlier_cells(
    mart: DataFrame,
    peer_band: str = "age_band",
    cell_band: str = "veh_age_band",
    multiple: float = 1.5,
) -> DataFrame:
    """Find cells costing over ``multiple`` times the unweighted mean for their year and ``peer_band``."""
    peer_window = Window.partitionBy("accident_year", peer_band)
    cost = col("burning_cost_capped")
    fallback_mean = col("rough_mean")
    with_peer_stats = mart.withColumns(
        {
            "peer_sum": F.sum(decimal_part(cost)).over(peer_window),
            "peer_count": count(cost).over(peer_window),
            # Floating-point fallback, set only when a cost is too large for the decimal sum.
            "rough_mean": when(
                exceeds_decimal_range(F.max(cost).over(peer_window)),
                avg(cost).over(peer_window),
            ),
        }
    )
    # Compute cost / (sum / n) as cost * n / sum to avoid rounding the mean.
    scaled_cost = decimal_part(cost) * col("peer_count")
    is_outlier = scaled_cost > col("peer_sum") * decimal_literal(multiple)
    peer_mean = coalesce(
        F.round(fallback_mean, 2), rounded_ratio("peer_sum", "peer_count", 2)
    )
    ratio_to_mean = coalesce(
        F.round(cost / fallback_mean, 3), rounded_ratio(scaled_cost, "peer_sum", 3)
    )
    return with_peer_stats.filter(
        coalesce(cost > fallback_mean * multiple, is_outlier)
    ).select(
        "accident_year",
        peer_band,
        cell_band,
        cost.alias("cell_bc"),
        peer_mean.alias(f"{peer_band}_avg_bc"),
        ratio_to_mean.alias("ratio_to_band_avg"),
        "policy_count",
        col("earned_exposure").alias("earned_exposure_py"),
    )


def _min_by_label(label: str, value: Column) -> Column:
    """Build an aggregate that returns the label with the minimum value, breaking ties by label."""
    return min_by(label, struct(value, label))


def scorecard(
    mart: DataFrame, band: str = "age_band", year: int = LATEST_YEAR
) -> DataFrame:
    """Return one year's KPIs: burning cost, exposure, highest-risk band and relativity spread."""
    exposure = decimal_sum("earned_exposure")
    spread = _decimal_difference(F.max("relativity"), F.min("relativity"))
    return filter_accident_year(mart, year).agg(
        safe_divide(decimal_sum("total_capped_losses"), exposure).alias(
            "portfolio_burning_cost"
        ),
        exposure.cast("double").alias("total_exposure"),
        _min_by_label(band, -col("burning_cost_capped")).alias("highest_risk_band"),
        spread.alias("relativity_spread"),
    )


def pivot_costs(
    mart: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    column_names: Mapping[str | int, str],
) -> DataFrame:
    """Pivot burning cost. ``column_names`` maps each ``pivot_column`` value to its output column."""
    return mart.groupBy(*keys).agg(
        *(
            F.max(when(col(pivot_column) == value, col("burning_cost_capped"))).alias(
                name
            )
            for value, name in column_names.items()
        )
    )


def band_spread(mart: DataFrame, band: str) -> DataFrame:
    """Compute a rating factor's ratio of highest to lowest band cost, pooled across all years."""
    cost = col("burning_cost")
    costs = pooled_costs(mart, [band]).filter(cost.isNotNull())
    return (
        costs.groupBy(lit(band).alias("factor_name"))
        .agg(
            _min_by_label(band, -round_float_noise(cost)).alias("highest_band"),
            F.max(cost).alias("highest_bc"),
            _min_by_label(band, round_float_noise(cost)).alias("lowest_band"),
            F.min(cost).alias("lowest_bc"),
        )
        .withColumn("spread", safe_divide("highest_bc", "lowest_bc"))
    )
