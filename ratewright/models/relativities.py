"""Relativities fitted on all factors jointly, so that correlated factors are not double counted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, sqrt

from ratewright.basis import AREAS, Z_95
from ratewright.functions.bands import BANDINGS, DRIVER_AGE, VEHICLE_AGE, Banding
from ratewright.functions.numeric import safe_divide
from ratewright.models import glm
from ratewright.models.factors import (
    Factor,
    Totals,
    banded_factor,
    grand_total,
    level_totals,
    categorical_factor,
    aggregate_model_cells,
    region_factor,
)
from ratewright.operators.rating import BASE_ROW
from ratewright.sources.tables import create_small_table


def _band_factors() -> list[Factor]:
    return [banded_factor(banding) for banding in BANDINGS.values()]


def _rating_factors(regions: DataFrame) -> list[Factor]:
    categorical = [
        categorical_factor("area", AREAS),
        categorical_factor("veh_gas", ["Diesel"]),
        region_factor(regions),
    ]
    return [*_band_factors(), *categorical]


def _fit(base: DataFrame, model: glm.Model) -> tuple[glm.Fit, DataFrame, Totals]:
    measures = {
        "exposure": col("exposure"),
        "claim_count": col("claim_count"),
        "capped_losses": col("policy_loss_capped"),
    }
    cells = aggregate_model_cells(
        base, model.factors, {n: measures[n] for n in (model.response, model.weight)}
    )
    totals = level_totals(cells, model.factors)
    return glm.fit(model, cells, totals), cells, totals


def _relativity_table(
    spark: SparkSession,
    fit: glm.Fit,
    totals: Totals,
    volume_col: str,
    dtypes: Mapping[str, str],
) -> DataFrame:
    """Build a table with one row per level with positive weight, plus a base rate row.

    ``dtypes`` maps the totals to include to their output types. Each factor's reference level
    (relativity 1) is the one with the largest ``volume_col`` among those with a positive response.
    """
    model = fit.model
    base_rate = fit.base_rate
    rows = []
    for factor in model.factors:
        sums, relativities = totals[factor.name], fit.relativities(factor)
        candidates = [
            (-round(sums[volume_col][i], 9), level, relativities[i])
            for i, level in enumerate(factor.levels)
            if sums[model.response][i] > 0
        ]
        reference = min(candidates)[2] if candidates else 1.0
        base_rate *= reference
        rows += [
            (
                factor.name,
                level,
                *(sums[name][i] for name in dtypes),
                relativities[i] / reference,
            )
            for i, level in enumerate(factor.levels)
            if sums[model.weight][i] > 0
        ]
    rows.append((*BASE_ROW, *(grand_total(totals, name) for name in dtypes), base_rate))
    metrics_ddl = ", ".join(f"{name} double" for name in (*dtypes, "relativity"))
    table = create_small_table(
        spark, rows, f"factor_name string, factor_level string, {metrics_ddl}"
    )
    return table.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def balanced_relativities(base: DataFrame, regions: DataFrame) -> DataFrame:
    """Fit band and region relativities so that each level's fitted and actual losses are equal.

    These balance equations are the Poisson score equations, so a Poisson GLM solves them.
    """
    model = glm.Model(
        [*_band_factors(), region_factor(regions)], "capped_losses", "exposure"
    )
    fit, _, totals = _fit(base, model)
    dtypes = {"exposure": "double", "capped_losses": "double"}
    return _relativity_table(base.sparkSession, fit, totals, "exposure", dtypes)


def _frequency_model_spec(regions: DataFrame) -> glm.Model:
    return glm.Model(_rating_factors(regions), "claim_count", "exposure")


def frequency_model(base: DataFrame, regions: DataFrame) -> DataFrame:
    """Fit a Poisson GLM of claims per policy-year and return its relativities."""
    fit, _, totals = _fit(base, _frequency_model_spec(regions))
    dtypes = {"exposure": "double", "claim_count": "long"}
    return _relativity_table(base.sparkSession, fit, totals, "claim_count", dtypes)


def severity_model(base: DataFrame, regions: DataFrame) -> DataFrame:
    """Fit a gamma GLM of capped cost per claim and return its relativities.

    The gamma likelihood depends on a cell's claims only through their count and sum, so the fit
    does not need claim-level rows.
    """
    model = glm.Model(
        _rating_factors(regions), "capped_losses", "claim_count", glm.GAMMA
    )
    fit, _, totals = _fit(base.filter(col("claim_count") > 0), model)
    return _relativity_table(
        base.sparkSession, fit, totals, "claim_count", {"claim_count": "long"}
    )


def interaction_loadings(
    base: DataFrame,
    regions: DataFrame,
    bandings: Sequence[Banding] = (DRIVER_AGE, VEHICLE_AGE),
) -> DataFrame:
    """Return the frequency model's actual/expected ratio and its 95% interval per two-way cell."""
    fit, cells, _ = _fit(base, _frequency_model_spec(regions))
    bands = (banded_factor(banding).label() for banding in bandings)
    claims = cells.groupBy(*bands).agg(
        F.sum("claim_count").cast("long").alias("actual_claims"),
        F.sum(col("exposure") * fit.rate()).alias("expected_claims"),
    )
    loading = safe_divide("actual_claims", "expected_claims")
    ci_factor = exp(safe_divide(lit(Z_95), sqrt("actual_claims")))
    return claims.withColumns(
        {
            "loading": loading,
            "loading_low": loading / ci_factor,
            "loading_high": loading * ci_factor,
        }
    )
