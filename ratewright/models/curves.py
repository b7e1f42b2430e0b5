"""Smoothed loss cost curves by driver age and vehicle age, controlling for other rating factors."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.basis import MAX_DRIVER_AGE, MIN_DRIVER_AGE, UNKNOWN_VEHICLE_AGE, Z_95
from ratewright.models import glm
from ratewright.models.factors import (
    Factor,
    grand_total,
    level_totals,
    aggregate_model_cells,
    integer_factor,
)
from ratewright.models.prediction import risk_factors
from ratewright.sources.tables import create_small_table

# Z-score threshold for a significant deviation from trend; strict, to allow for multiple testing.
CURVATURE_SIGNIFICANCE = 3.0

_SCHEMA = """
    factor_name string, factor_value int, exposure double, claim_count bigint,
    observed_relativity double, smooth_relativity double, relativity_low double,
    relativity_high double, trend_relativity double, departs_from_trend boolean
"""


def smooth_factor_curves(base_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Return a row per driver age and per vehicle age with policies, or none if there are no losses.

    ``observed_relativity`` is the observed cost at that age, controlling for all other factors, and
    ``smooth_relativity`` is the smoothed curve, with a 95% interval. Both are 1 for the average
    policy. ``trend_relativity`` is the log-linear trend that best fits the curve.
    ``departs_from_trend`` flags statistically significant deviations from that trend.
    Vehicles of unknown age are excluded when fitting the vehicle age curve.
    """
    curve_factors = [
        integer_factor("driv_age", MIN_DRIVER_AGE, MAX_DRIVER_AGE),
        integer_factor("veh_age", 0, UNKNOWN_VEHICLE_AGE - 1),
    ]
    factors = list(
        (
            risk_factors(regions) | {factor.name: factor for factor in curve_factors}
        ).values()
    )
    loss = col("policy_loss_capped")
    measures = {
        "exposure": col("exposure"),
        "claims": col("claim_count"),
        "losses": loss,
        "losses_squared": loss * loss,
    }
    cells_df = aggregate_model_cells(base_df, factors, measures)
    rows = [
        row for factor in curve_factors for row in _fit_curve(cells_df, factors, factor)
    ]
    return create_small_table(base_df.sparkSession, rows, _SCHEMA)


def _fit_curve(
    cells_df: DataFrame, factors: list[Factor], curve_factor: Factor
) -> Iterator[tuple]:
    """Fit all factors on the cells where ``curve_factor`` is known, and yield its curve rows."""
    known_df = cells_df.filter(col(curve_factor.column) < len(curve_factor.levels) - 1)
    totals = level_totals(known_df, factors)
    if grand_total(totals, "losses") > 0:
        dispersion = grand_total(totals, "losses_squared") / grand_total(
            totals, "losses"
        )
        fit = glm.fit(
            glm.Model(factors, "losses", "exposure", glm.POISSON, dispersion),
            known_df,
            totals,
        )
        totals = level_totals(
            known_df.withColumn("fitted", col("exposure") * fit.rate()), factors
        )
        yield from _curve_rows(fit, curve_factor, totals[curve_factor.name])


def _curve_rows(
    fit: glm.Fit, curve_factor: Factor, totals: dict[str, np.ndarray]
) -> Iterator[tuple]:
    """Yield an output row for each level with exposure, excluding the null level."""
    level_codes = np.flatnonzero(totals["exposure"][:-1] > 0)
    coef_indices = fit.model.block(curve_factor).start + level_codes
    weights = totals["exposure"][level_codes]

    def detrend(degree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the log curve's residuals from a weighted polynomial fit, with standard errors."""
        design = np.vander(level_codes, degree + 1).astype(float)
        weighted_design = design.T * weights
        residual_matrix = (
            np.eye(len(level_codes))
            - design @ np.linalg.pinv(weighted_design @ design) @ weighted_design
        )
        variances = np.diag(
            residual_matrix
            @ fit.covariance[np.ix_(coef_indices, coef_indices)]
            @ residual_matrix.T
        )
        return residual_matrix @ fit.coefficients[coef_indices], np.sqrt(
            np.maximum(variances, 1e-18)
        )

    effects, effect_ses = detrend(0)
    residuals, residual_ses = detrend(1)
    for level, effect, effect_se, residual, residual_se in zip(
        level_codes, effects, effect_ses, residuals, residual_ses
    ):
        yield (
            curve_factor.name,
            curve_factor.levels[level],
            totals["exposure"][level],
            int(totals["claims"][level]),
            np.exp(effect) * totals["losses"][level] / totals["fitted"][level],
            np.exp(effect),
            np.exp(effect - Z_95 * effect_se),
            np.exp(effect + Z_95 * effect_se),
            np.exp(effect - residual),
            bool(abs(residual) > CURVATURE_SIGNIFICANCE * residual_se),
        )
