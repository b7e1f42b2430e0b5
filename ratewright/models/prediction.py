"""Loss cost and claim probability models that train on one set of policies and score another.

Both use only the rating factors and exposure, never the id or the policy system's claim count.
Null and unseen values have dedicated levels, which shrink to the mean when they lack training data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, sqrt, trim, upper

from ratewright.basis import AREAS, BRANDS, FUELS, MAX_DRIVER_AGE, MIN_DRIVER_AGE
from ratewright.functions.bonus_malus import STANDARD_SCALE
from ratewright.functions.numeric import clamp, safe_divide
from ratewright.models import glm
from ratewright.models.factors import (
    Factor,
    grand_total,
    level_totals,
    categorical_factor,
    log_binned_factor,
    aggregate_model_cells,
    region_factor,
    ordinal_factor,
    with_factor_codes,
)

# Prediction floors: no policy is risk-free, even if the training data has no claims.
MIN_COST = 0.01
MIN_PROBABILITY = 1e-9


def risk_factors(regions: DataFrame) -> dict[str, Factor]:
    """Build the nine rating factors, with lenient parsing and finer bins where risk varies fastest."""

    def build_normalised_factor(name: str, codes: tuple[str, ...]) -> Factor:
        return categorical_factor(
            name, [code.upper() for code in codes], upper(trim(name))
        )

    factors = [
        log_binned_factor("driv_age", MIN_DRIVER_AGE, MAX_DRIVER_AGE, growth=1.09),
        ordinal_factor("veh_age", 0, 10, scaled=2 * sqrt(greatest("veh_age", lit(0)))),
        log_binned_factor(
            "bonus_malus", STANDARD_SCALE.floor, STANDARD_SCALE.ceiling, growth=1.12
        ),
        ordinal_factor("veh_power", 4, 15),
        log_binned_factor("density", 5, 30_000, growth=3.0),
        build_normalised_factor("veh_brand", BRANDS),
        build_normalised_factor("veh_gas", FUELS),
        build_normalised_factor("area", AREAS),
        region_factor(regions),
    ]
    return {factor.name: factor for factor in factors}


def predict_loss_cost(
    training: DataFrame, policies: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``predicted_cost``, the expected capped loss per policy-year, to ``policies``.

    Frequency and severity are fitted separately, since claim counts are much less noisy than
    claim amounts and can support a more detailed model.
    """
    factors = list(risk_factors(regions).values())
    claims = col("claim_count")
    loss = col("policy_loss_capped")
    measures = {
        "exposure": col("exposure"),
        "claims": claims,
        "losses": loss,
        "claims_squared": F.pow(claims, 2),
        "sizes_squared": safe_divide(loss * loss, claims),
    }
    cells_df = aggregate_model_cells(training, factors, measures)
    totals = level_totals(cells_df, factors)
    grand_totals = {name: grand_total(totals, name) for name in measures}
    if grand_totals["losses"] <= 0:
        return policies.withColumn("predicted_cost", lit(MIN_COST))

    frequency_dispersion = grand_totals["claims_squared"] / grand_totals["claims"]
    severity_dispersion = max(
        grand_totals["sizes_squared"]
        * grand_totals["claims"]
        / grand_totals["losses"] ** 2
        - 1,
        0.1,
    )
    frequency_model = glm.Model(
        factors, "claims", "exposure", glm.POISSON, frequency_dispersion
    )
    severity_model = glm.Model(
        factors, "losses", "claims", glm.GAMMA, severity_dispersion
    )
    cost = (
        glm.fit(frequency_model, cells_df, totals)
        .times(glm.fit(severity_model, cells_df, totals))
        .rate()
    )
    prediction = greatest(cost, lit(MIN_COST)).alias("predicted_cost")
    return with_factor_codes(policies, factors).select(*policies.columns, prediction)


def predict_claim_probability(
    training: DataFrame, policies: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``claim_probability``, the probability of at least one claim while a policy is in force.

    Models the hazard rate of the first claim, assuming that a policy with a claim was at risk for
    half its exposure on average. Exposure is also included as a factor, since short-term policies
    may have a different claim rate from full-term ones.
    """
    exposure = col("exposure")
    factors = [
        ordinal_factor("exposure", 0, 4, scaled=exposure * 4),
        *risk_factors(regions).values(),
    ]
    measures = {
        "claimants": col("has_claim"),
        "at_risk": exposure * (1 - col("has_claim") / 2),
    }
    cells_df = aggregate_model_cells(training, factors, measures)
    model = glm.Model(factors, "claimants", "at_risk", glm.POISSON, dispersion=1.0)
    fit = glm.fit(model, cells_df, level_totals(cells_df, factors))
    probability = clamp(
        -expm1(-exposure * fit.rate()), MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    prediction = probability.alias("claim_probability")
    return with_factor_codes(policies, factors).select(*policies.columns, prediction)
