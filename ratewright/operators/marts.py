"""Build the loss cost marts: burning cost and relativity per accident year and rating segment.

Policies are aggregated once into *cells*, which hold exact, unrounded sums. Cells can be merged,
subtracted and rolled up without losing precision; rounding happens last, when a mart is built.
Cells are keyed by year and band, so a mart has a few hundred regardless of portfolio size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from ratewright.functions.numeric import (
    DECIMAL_TYPE,
    overflow_safe_sum,
    safe_sum_to_double,
    or_zero,
    safe_divide,
    round_to_double,
    rounded_ratio,
    round_float_noise,
)
from ratewright.operators.reshape import union_all

# The band columns of each mart.
MART_BANDS = {
    "mart_by_age": ("age_band",),
    "mart_by_bonus_malus": ("bm_band",),
    "mart_heatmap": ("age_band", "veh_age_band"),
}
MEASURES = (
    "policy_count",
    "earned_exposure",
    "total_capped_losses",
    "burning_cost_capped",
    "relativity",
)
CELL_SUMS = ("policy_count", "exposure", "exposure_rest", "losses", "losses_rest")
SUM_TYPES = f"""
    policy_count bigint, exposure {DECIMAL_TYPE}, exposure_rest double, losses {DECIMAL_TYPE}, losses_rest double
"""


def mart_keys(name: str) -> list[str]:
    """Return the key columns of the named mart."""
    return ["accident_year", *MART_BANDS[name]]


def mart_schema(name: str) -> str:
    """Return the schema of the named mart as a DDL string."""
    band_fields = (f"{band} string" for band in MART_BANDS[name])
    measure_fields = (f"{measure} double" for measure in MEASURES[1:])
    return ", ".join(
        ["accident_year int", *band_fields, "policy_count bigint", *measure_fields]
    )


def sum_cells(base: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate policies into cells with ``policy_count`` and exact ``exposure`` and ``losses``."""
    loss = col("policy_loss_capped")
    cells = base.groupBy(*keys).agg(
        count("*").alias("policy_count"),
        *overflow_safe_sum("exposure", "exposure"),
        # Most policies have no loss, and skipping them avoids casting zeros to decimals.
        *overflow_safe_sum(when(loss != 0, loss), "losses"),
    )
    return cells.withColumn("losses", or_zero("losses"))


def roll_up(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum cells grouped by ``keys``."""
    return cells.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in CELL_SUMS))


def with_mart_measures(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the rounded mart measures to cells keyed by year and band.

    Relativity compares each cell with all cells in its ``by`` group, which defaults to the whole
    portfolio. All ratios are computed from unrounded sums.
    """
    portfolio_window = Window.partitionBy(*by)
    exposure = safe_sum_to_double("exposure")
    losses = safe_sum_to_double("losses")
    total_exposure, total_losses = (
        F.sum(name).over(portfolio_window).cast("double")
        + F.sum(f"{name}_rest").over(portfolio_window)
        for name in ("exposure", "losses")
    )
    cost = safe_divide(losses, exposure)
    is_exact = (col("exposure_rest") == 0) & (col("losses_rest") == 0)
    rounded_cost = when(is_exact, rounded_ratio("losses", "exposure", 2)).otherwise(
        F.round(cost, 2)
    )
    return cells.coalesce(1).withColumns(
        {
            "earned_exposure": round_to_double("exposure", 1)
            + F.round("exposure_rest", 1),
            "total_capped_losses": round_to_double("losses", 0)
            + F.round("losses_rest", 0),
            "burning_cost_capped": rounded_cost,
            "relativity": F.round(
                round_float_noise(
                    safe_divide(cost, safe_divide(total_losses, total_exposure))
                ),
                3,
            ),
        }
    )


def mart(cells: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Build the named mart, computing relativities within each ``by`` group, such as each year."""
    keys = list(dict.fromkeys([*by, *mart_keys(name)]))
    return with_mart_measures(roll_up(cells, keys), by).select(*keys, *MEASURES)


def build_marts(cells: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Build the three marts, keyed by name, from cells that have all three band columns."""
    return {name: mart(cells, name, by) for name in MART_BANDS}


def stack_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts, adding the ``mart`` name and concatenating the bands into ``segment``."""
    return union_all(
        mart_df.select(
            lit(name).alias("mart"),
            "accident_year",
            concat_ws("|", *MART_BANDS[name]).alias("segment"),
            *(column for column in mart_df.columns if column not in mart_keys(name)),
        )
        for name, mart_df in marts.items()
    )
