"""Exploratory analysis of the raw tables before cleaning, with duplicates and outliers included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc

from ratewright.functions.bands import Banding
from ratewright.functions.numeric import (
    cap_amount,
    finite_or_null,
    multiply_safe_sum,
    overflow_safe_sum,
    safe_sum_to_double,
    or_zero,
    safe_divide,
    total,
)
from ratewright.operators.cleaning import conform_policies
from ratewright.operators.marts import MEASURES, roll_up, with_mart_measures


def portfolio_burning_cost(raw_policies: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Divide total losses by total exposure. There is no join, so orphan claims are included."""
    losses = raw_claims.agg(total(finite_or_null("claimamount")).alias("total_losses"))
    exposure = raw_policies.agg(
        total(finite_or_null("exposure")).alias("total_exposure")
    )
    totals = losses.unionByName(exposure, allowMissingColumns=True)
    return totals.agg(*(F.max(name).alias(name) for name in totals.columns)).withColumn(
        "burning_cost_per_year", safe_divide("total_losses", "total_exposure")
    )


def raw_cells(
    raw_policies: DataFrame,
    raw_claims: DataFrame,
    bandings: Sequence[Banding],
    cap: float | None = None,
    prefixed: bool = True,
) -> DataFrame:
    """Compute exact sums per band, attributing a policy id's total loss to each of its rows.

    Rows are counted per id and band before the join to losses, so a duplicated id contributes only
    a few rows to it. Exposure needs no join and is summed separately to keep that shuffle narrow.
    """
    bands = [banding.name for banding in bandings]
    policies = conform_policies(raw_policies).select(
        "idpol", "exposure", *(banding.index() for banding in bandings)
    )
    exposure_by_band = policies.groupBy(*bands).agg(
        F.count("*").alias("policy_count"),
        *overflow_safe_sum(finite_or_null("exposure"), "exposure"),
    )

    amount = (
        finite_or_null("claimamount")
        if cap is None
        else cap_amount(finite_or_null("claimamount"), cap)
    )
    losses_by_id = raw_claims.groupBy("idpol").agg(*overflow_safe_sum(amount, "losses"))
    counts_with_losses = (
        policies.groupBy("idpol", *bands).count().join(losses_by_id, "idpol")
    )
    losses = counts_with_losses.select(*bands, *multiply_safe_sum("losses", "count"))

    cells = roll_up(
        exposure_by_band.unionByName(losses, allowMissingColumns=True), bands
    )
    labels = {
        banding.name: banding.label_at(banding.name, prefixed) for banding in bandings
    }
    return cells.withColumns(
        labels | {name: or_zero(name) for name in ("losses", "losses_rest")}
    )


def unrounded_costs(cells: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Return each cell's policy count and unrounded exposure, losses and burning cost."""
    return cells.select(
        *bands,
        "policy_count",
        safe_sum_to_double("exposure").alias("earned_exposure"),
        safe_sum_to_double("losses").alias("total_losses"),
        safe_divide(safe_sum_to_double("losses"), safe_sum_to_double("exposure")).alias(
            "burning_cost"
        ),
    )


def indexed_costs(cells: DataFrame, bands: Sequence[str], index_name: str) -> DataFrame:
    """Return the rounded mart measures, with relativity as an index (portfolio = 100)."""
    index = F.round(col("relativity") * 100, 1).alias(index_name)
    return with_mart_measures(cells).select(*bands, *MEASURES[:-1], index)


def top_policy_losses(
    raw_policies: DataFrame, raw_claims: DataFrame, condition: Column, count: int = 10
) -> DataFrame:
    """Return the top ``count`` policy rows by uncapped loss among those matching ``condition``.

    These rows can only come from the ids with the ``count`` largest losses. Those ids are found
    first, so the policy rows are never shuffled, no matter how many duplicates an id has.
    """
    candidates = (
        conform_policies(raw_policies)
        .filter(condition)
        .select("idpol", "driv_age", "exposure")
    )
    valued_claims = raw_claims.filter(finite_or_null("claimamount").isNotNull())
    losses = valued_claims.groupBy("idpol").agg(
        total("claimamount").alias("policy_total_loss")
    )

    order = [desc("policy_total_loss"), asc("idpol")]
    candidate_losses = losses.join(candidates.select("idpol").distinct(), "idpol")
    top_losses = candidate_losses.orderBy(*order).limit(count)
    rows = candidates.join(broadcast(top_losses), "idpol")
    return rows.orderBy(
        *order, "driv_age", finite_or_null("exposure").asc_nulls_last()
    ).limit(count)
