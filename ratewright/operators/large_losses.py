"""Large loss analysis: claim severity, cap selection and the cost of excess losses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    when,
)

from ratewright.basis import CLAIM_CAP, SEVERITY_QUANTILES
from ratewright.functions.numeric import finite_or_null, or_zero, safe_divide
from ratewright.operators.quantiles import describe
from ratewright.operators.reshape import join_null_safe, unpivot_rows
from ratewright.session import materialize

_CLAIM_NAMES = {"mean": "mean_claim", "maximum": "max_claim"}


def severity_profile(
    raw_claims: DataFrame, quantiles: Mapping[str, float] = SEVERITY_QUANTILES
) -> DataFrame:
    """Compute the count, mean, exact quantiles and maximum of the raw claim amounts."""
    profile = describe(raw_claims, finite_or_null("claimamount"), quantiles)
    return profile.withColumnsRenamed({"row_count": "n_claims", **_CLAIM_NAMES})


def segment_severity(
    claims: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    cap: float = CLAIM_CAP,
) -> DataFrame:
    """Compute exact severity quantiles and the number of claims above ``cap`` per segment."""
    above_cap = {"above_cap": col("value") > cap}
    profile = describe(claims, col("claim_amount"), quantiles, keys, above_cap)
    return profile.withColumnsRenamed({"row_count": "claim_count", **_CLAIM_NAMES})


def approx_severity(
    claims: DataFrame,
    segment: Column,
    quantiles: Mapping[str, float] = SEVERITY_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles per non-null segment and for 'all', using sketches merged across tasks.

    Claim rows are not shuffled. The relative rank error of an estimate is at most ``1 / accuracy``.
    """
    estimates = percentile_approx("claim_amount", list(quantiles.values()), accuracy)
    segment_stats = (
        claims.select(segment.cast("string").alias("segment"), "claim_amount")
        .rollup("segment")
        .agg(F.count("*").alias("claim_count"), estimates.alias("estimates"))
    )
    measures = {
        name: {"claim_count": col("claim_count"), "amount": col("estimates")[i]}
        for i, name in enumerate(quantiles)
    }
    return segment_stats.fillna("all").select(
        "segment", unpivot_rows("quantile_name", measures)
    )


def top_claims(claims: DataFrame, keys: Sequence[str], count: int = 10) -> DataFrame:
    """Return each segment's ``count`` largest claims and their share of its total losses.

    Spark applies the ``row_number`` limit in every task before the shuffle, so a large segment
    does not end up in one task.
    """
    claims = materialize(claims)
    rank_window = Window.partitionBy(*keys).orderBy(desc("claim_amount"), "idpol")
    ranked = claims.withColumn("claim_rank", row_number().over(rank_window))
    totals = claims.groupBy(*keys).agg(F.sum("claim_amount").alias("segment_losses"))
    return join_null_safe(
        ranked.filter(col("claim_rank") <= count), totals, keys
    ).select(
        *keys,
        "claim_rank",
        "idpol",
        "claim_amount",
        safe_divide("claim_amount", "segment_losses").alias("share_of_segment"),
    )


def capping_impact(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute capped and uncapped burning cost and the percentage reduction from capping."""
    exposure = F.sum("exposure")
    raw_loss = col("policy_loss_raw")
    capped_loss = col("policy_loss_capped")
    return base.groupBy(*keys).agg(
        exposure.alias("earned_exposure"),
        safe_divide(F.sum(raw_loss), exposure).alias("burning_cost_uncapped"),
        safe_divide(F.sum(capped_loss), exposure).alias("burning_cost_capped"),
        safe_divide(F.sum(raw_loss - capped_loss) * 100, F.sum(raw_loss)).alias(
            "reduction_pct"
        ),
    )


def _sum_exposure_and_claims(
    policies: DataFrame,
    claims: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum policy ``exposure`` and each claim expression in ``amounts`` per segment.

    Claims are pre-aggregated by policy id, so the join is one-to-one regardless of skew.
    """
    per_policy = claims.groupBy("idpol").agg(
        *(F.sum(expr).alias(name) for name, expr in amounts.items())
    )
    sums = (or_zero(F.sum(name)).alias(name) for name in ("exposure", *amounts))
    return policies.join(per_policy, "idpol", "left").groupBy(*keys).agg(*sums)


def compare_caps(
    policies: DataFrame,
    claims: DataFrame,
    bands: Sequence[str],
    caps: Mapping[str, float | None],
) -> DataFrame:
    """Compute each band's capped burning cost, excess cost and relativity under each named cap."""
    limits = {name: lit(cap).cast("double") for name, cap in caps.items()}
    amounts = {}
    for name, limit in limits.items():
        amounts[f"below_{name}"] = least("claim_amount", limit)
        amounts[f"above_{name}"] = greatest(col("claim_amount") - limit, lit(0.0))
    measures = {
        name: {
            "cap": limit,
            "below": col(f"below_{name}"),
            "above": col(f"above_{name}"),
        }
        for name, limit in limits.items()
    }
    sums = _sum_exposure_and_claims(policies, claims, bands, amounts)
    cap_window = Window.partitionBy("cap_name")
    portfolio_cost = safe_divide(
        F.sum("below").over(cap_window), F.sum("exposure").over(cap_window)
    )
    return sums.select(*bands, "exposure", unpivot_rows("cap_name", measures)).select(
        "cap_name",
        *bands,
        "cap",
        safe_divide("below", "exposure").alias("burning_cost"),
        safe_divide("above", "exposure").alias("excess_cost"),
        safe_divide(safe_divide("below", "exposure"), portfolio_cost).alias(
            "relativity"
        ),
    )


def pareto_tail(
    policies: DataFrame,
    claims: DataFrame,
    cap: float = CLAIM_CAP,
    multiples: Sequence[int] = (1, 2, 4, 8),
) -> DataFrame:
    """Fit a Pareto tail above multiples of the cap and price the excess per policy-year.

    The tail index is the maximum likelihood (Hill) estimate. If it is 1 or less, the tail has no
    finite mean and the fitted load is null.
    """
    amount = col("claim_amount")
    amounts, measures = {}, {}
    for multiple in multiples:
        threshold = cap * multiple
        terms = {
            "claims_above": lit(1),
            "log_excess": log(amount / threshold),
            "excess": amount - threshold,
        }
        measures[multiple] = {"threshold": lit(threshold)}
        for name, term in terms.items():
            amounts[f"{name}_{multiple}"] = when(amount > threshold, term)
            measures[multiple][name] = col(f"{name}_{multiple}")

    sums = _sum_exposure_and_claims(
        policies, claims.filter(amount > cap * min(multiples)), [], amounts
    )
    tail_index = safe_divide("claims_above", "log_excess")
    fitted_excess = when(
        tail_index > 1, col("claims_above") * col("threshold") / (tail_index - 1)
    )
    return sums.select("exposure", unpivot_rows("cap_multiple", measures)).select(
        "cap_multiple",
        "threshold",
        "claims_above",
        tail_index.alias("tail_index"),
        or_zero(safe_divide("excess", "exposure")).alias("observed_load"),
        safe_divide(fitted_excess, "exposure").alias("fitted_load"),
    )
