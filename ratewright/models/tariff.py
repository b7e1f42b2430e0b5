"""Derive next year's tariff from the current tariff and the portfolio's loss experience.

1. Losses are developed to ultimate and trended to the rate year.
2. Relativities are refitted on those losses, all factors jointly.
3. Each level's current and indicated multipliers are blended by credibility.
4. Each region and age segment's rate change, relative to the portfolio's, is capped by its appetite.
5. The base rate is set so that the portfolio, large losses included, meets the target loss ratio.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expm1, log, regr_slope, year

from ratewright import basis
from ratewright.functions.bands import BANDINGS
from ratewright.functions.numeric import clamp, finite_or_null, or_zero, safe_divide
from ratewright.functions.periods import quarter_index
from ratewright.models import glm
from ratewright.models.factors import (
    OTHER,
    Factor,
    banded_factor,
    grand_total,
    level_totals,
    categorical_factor,
    aggregate_model_cells,
    region_factor,
)
from ratewright.operators.development import chain_ladder, development_triangle
from ratewright.operators.rating import (
    BASE_ROW,
    SEGMENT_COLUMNS,
    SEGMENT_FACTOR,
    segment_level,
)
from ratewright.session import materialize
from ratewright.sources.tables import create_small_table

_SCHEMA = """
    factor_name string, factor_level string, exposure double, claim_count bigint,
    current_multiplier double, indicated_multiplier double, credibility double, multiplier double
"""


@dataclass(frozen=True)
class TariffPolicy:
    """Pricing parameters set by management rather than estimated from data."""

    rate_year: int = basis.LATEST_YEAR + 1
    target_loss_ratio: float = basis.TARGET_LOSS_RATIO
    # Classical full credibility standard: frequency within 5% of its true value with 90% probability.
    full_credibility_claims: int = 1082
    max_annual_trend: float = 0.15
    default_change_limit: float = basis.MOVEMENT_THRESHOLD


DEFAULT_TARIFF_POLICY = TariffPolicy()


def loss_projection_factors(
    valuations: DataFrame, policy: TariffPolicy = DEFAULT_TARIFF_POLICY
) -> DataFrame:
    """Compute each accident year's ``projection_factor`` from incurred to rate year losses.

    It is the year's chain-ladder ``development_factor`` times the compounded ``annual_trend``.
    ``fitted_trend`` is the annual growth in ultimate cost per claim across loss quarters, and
    ``annual_trend`` clamps it to the limit in ``policy``. With insufficient data, the development
    factor defaults to 1 and the trend to 0.
    """
    triangle = materialize(development_triangle(valuations))
    counts = chain_ladder(triangle, "reported_claims")
    counts = counts.select(
        "loss_quarter", col("ultimate_losses").alias("ultimate_claims")
    )
    quarters = chain_ladder(triangle).join(counts, "loss_quarter")
    quarters = quarters.withColumn("accident_year", year("loss_quarter"))
    quarters = materialize(
        quarters.where(col("accident_year").isin(*basis.ACCIDENT_YEARS))
    )

    log_severity = log(safe_divide("ultimate_losses", "ultimate_claims"))
    fitted_trend = or_zero(
        expm1(regr_slope(log_severity, quarter_index("loss_quarter") / 4))
    )
    annual_trend = clamp(
        "fitted_trend", -policy.max_annual_trend, policy.max_annual_trend
    )
    development = quarters.groupBy("accident_year").agg(
        safe_divide(F.sum("ultimate_losses"), F.sum("latest_incurred")).alias(
            "development_factor"
        )
    )
    years = create_small_table(
        valuations.sparkSession, zip(basis.ACCIDENT_YEARS), "accident_year int"
    )
    trend_factor = F.pow(
        1 + col("annual_trend"), policy.rate_year - col("accident_year")
    )
    return (
        years.join(development, "accident_year", "left")
        .fillna({"development_factor": 1.0})
        .withColumn("fitted_trend", quarters.agg(fitted_trend).scalar())
        .withColumn("annual_trend", annual_trend)
        .withColumn("projection_factor", col("development_factor") * trend_factor)
    )


def propose_tariff(
    base: DataFrame,
    projection: DataFrame,
    tariff: DataFrame,
    appetite: DataFrame,
    regions: DataFrame,
    policy: TariffPolicy = DEFAULT_TARIFF_POLICY,
) -> DataFrame:
    """Build the proposed tariff: a ``multiplier`` per factor and level, with supporting metrics.

    ``indicated_multiplier`` is the value before credibility weighting and capping. Rows of the
    factor ``SEGMENT_FACTOR`` adjust the segments whose rate change was capped. The result can be
    passed directly to :func:`ratewright.operators.rating.rate_policies`. A portfolio without
    losses keeps its current prices.
    """
    cleaned = tariff.select(
        "factor_name", "factor_level", finite_or_null("multiplier").alias("multiplier")
    )
    is_segment = col("factor_name") == SEGMENT_FACTOR
    by_level = cleaned.where(~is_segment).dropna()
    in_force = {(name, level): value for name, level, value in by_level.collect()}
    factors = _tariff_factors(in_force, regions)
    measures = {
        "exposure": col("exposure"),
        "claims": col("claim_count"),
        "capped": col("policy_loss_capped") * col("projection_factor"),
        "uncapped": col("policy_loss_raw") * col("projection_factor"),
    }
    # Broadcast the projection, which has only one row per accident year.
    cells = aggregate_model_cells(
        base.join(broadcast(projection), "accident_year"), factors, measures
    )
    totals = level_totals(cells, factors)
    fit = glm.fit(glm.Model(factors, "capped", "exposure"), cells, totals)

    levels = {
        f: _propose_level_multipliers(f, fit, totals[f.name], in_force, policy)
        for f in factors
    }
    segment_tariff = (
        cleaned.where(is_segment).drop("factor_name").toDF(SEGMENT_FACTOR, "held")
    )
    segments = _with_multipliers_and_thresholds(
        _segment_premiums(cells, levels), segment_tariff, appetite, policy
    )
    segments["limiter"] = change_limit_multipliers(
        (segments.current * segments.held).to_numpy(),
        segments.proposed.to_numpy(),
        segments.threshold.to_numpy(),
    )

    required_premium = grand_total(totals, "uncapped") / policy.target_loss_ratio
    rows = [_base_row(segments, required_premium, in_force.get(BASE_ROW, 1.0))]
    for factor, table in levels.items():
        rows += [
            (factor.name, *row)
            for row in table.drop(OTHER, errors="ignore").itertuples()
        ]
    for row in segments[segments.limiter != 1].itertuples():
        volume = (row.exposure, int(row.claims))
        rows.append(
            (SEGMENT_FACTOR, row.Index, *volume, row.held, 1.0, None, row.limiter)
        )
    return create_small_table(base.sparkSession, rows, _SCHEMA)


def _base_row(
    segments: pd.DataFrame, required_premium: float, current_rate: float
) -> tuple:
    """Build the row with the indicated and proposed base rates that yield ``required_premium``."""

    def solve_base_rate(unit_rate_premium: float) -> float:
        is_solvable = required_premium > 0 and unit_rate_premium > 0
        return required_premium / unit_rate_premium if is_solvable else current_rate

    volume = (segments.exposure.sum(), int(segments.claims.sum()))
    proposed = solve_base_rate((segments.proposed * segments.limiter).sum())
    return (
        *BASE_ROW,
        *volume,
        current_rate,
        solve_base_rate(segments.indicated.sum()),
        1.0,
        proposed,
    )


def _with_multipliers_and_thresholds(
    segments: DataFrame,
    segment_tariff: DataFrame,
    appetite: DataFrame,
    policy: TariffPolicy,
) -> pd.DataFrame:
    """Join each populated segment to its current multiplier and ``threshold``, and collect to pandas.

    Segments in unknown regions cannot have a tariff row, so their threshold is infinite.
    """
    thresholds = appetite.select(
        segment_level(), finite_or_null("threshold").alias("threshold")
    )
    joined = segments.join(segment_tariff, SEGMENT_FACTOR, "left").join(
        thresholds, SEGMENT_FACTOR, "left"
    )
    filled = joined.fillna({"held": 1.0, "threshold": policy.default_change_limit})
    table = filled.toArrow().to_pandas().set_index(SEGMENT_FACTOR).sort_index()
    return table.assign(threshold=table.threshold.where(table.region != OTHER, np.inf))


def _tariff_factors(
    in_force: Mapping[tuple[str, str], float], regions: DataFrame
) -> list[Factor]:
    """Return the rating factors, with all known levels and those in the current tariff."""

    def get_priced_levels(name: str) -> list[str]:
        return sorted(level for factor, level in in_force if factor == name)

    return [
        *(banded_factor(banding) for banding in BANDINGS.values()),
        categorical_factor("area", [*basis.AREAS, *get_priced_levels("area")]),
        categorical_factor("veh_gas", [*basis.FUELS, *get_priced_levels("veh_gas")]),
        region_factor(regions, get_priced_levels("region")),
    ]


def _propose_level_multipliers(
    factor: Factor,
    fit: glm.Fit,
    sums: Mapping[str, np.ndarray],
    in_force: Mapping[tuple[str, str], float],
    policy: TariffPolicy,
) -> pd.DataFrame:
    """Return each level's volume, credibility and current, indicated and proposed multipliers."""
    exposure = sums["exposure"]
    fitted = fit.relativities(factor)
    current = np.array(
        [in_force.get((factor.name, level), 1.0) for level in factor.levels]
    )
    # Rescale fitted relativities to the current exposure-weighted mean so the two can be blended.
    scale = exposure @ fitted
    indicated = fitted * (exposure @ current) / scale if scale > 0 else current
    credibility = np.minimum(
        np.sqrt(sums["claims"] / policy.full_credibility_claims), 1.0
    )
    # Unknown values have no tariff row, so their multiplier stays at 1.
    credibility[np.array(factor.levels) == OTHER] = 0.0
    columns = {
        "exposure": exposure,
        "claims": sums["claims"].astype(int),
        "current": current,
        "indicated": indicated,
        "credibility": credibility,
        "proposed": current + credibility * (indicated - current),
    }
    return pd.DataFrame(columns, index=list(factor.levels))


def _segment_premiums(
    cells: DataFrame, levels: Mapping[Factor, pd.DataFrame]
) -> DataFrame:
    """Sum exposure, claims and premium under each set of multipliers by region and age band."""

    def sum_premium(multiplier_col: str) -> Column:
        product = col("exposure")
        for factor, table in levels.items():
            product *= factor.lookup(table[multiplier_col])
        return F.sum(product).alias(multiplier_col)

    labels = (factor.label() for factor in levels if factor.name in SEGMENT_COLUMNS)
    sums = cells.groupBy(*labels).agg(
        *(F.sum(name).alias(name) for name in ("exposure", "claims")),
        *(sum_premium(name) for name in ("current", "indicated", "proposed")),
    )
    return sums.select(segment_level(), "*")


def change_limit_multipliers(
    current: np.ndarray, proposed: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return multipliers that cap the relative change in each segment's premium share at ``limits``.

    The off-balance from capped segments is redistributed to the others, which may in turn reach
    their limits. Total premium is monotonic in a common scale factor, which is found by bisection.
    """
    multipliers = np.ones(len(current))
    has_premium = (current > 0) & (proposed > 0)
    current, proposed, limits = (
        current[has_premium],
        proposed[has_premium],
        np.abs(limits[has_premium]),
    )

    def scale_and_clip(log_scale: float) -> np.ndarray:
        return np.clip(
            proposed * np.exp(log_scale), current * (1 - limits), current * (1 + limits)
        )

    low, high = -50.0, 50.0
    for _ in range(64):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if scale_and_clip(mid).sum() < current.sum() else (low, mid)
        )
    multipliers[has_premium] = scale_and_clip(high) / (proposed * np.exp(high))
    return multipliers
