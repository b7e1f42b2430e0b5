"""Aggregate claims into policy-level losses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ratewright.basis import CLAIM_CAP
from ratewright.functions.numeric import cap_amount, or_zero, total

LOSS_COLUMNS = ("claim_count", "policy_loss_raw", "policy_loss_capped")
BASE_MEASURES = (*LOSS_COLUMNS, "has_claim")


def cap_claims(claims: DataFrame, cap: float = CLAIM_CAP) -> DataFrame:
    """Return each staged claim's raw and capped amount. Capping stops one loss dominating a segment."""
    return claims.select(
        "idpol",
        col("claim_amount").alias("claim_amount_raw"),
        cap_amount("claim_amount", cap).alias("claim_amount_capped"),
    )


def policy_losses(capped_claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and totals by policy id, including ids with no matching policy."""
    return capped_claims.groupBy("idpol").agg(
        count("*").alias("claim_count"),
        total("claim_amount_raw").alias("policy_loss_raw"),
        total("claim_amount_capped").alias("policy_loss_capped"),
    )


def policy_base(policies: DataFrame, losses: DataFrame) -> DataFrame:
    """Left join policies to their losses, defaulting to 0 for policies with no claims.

    Both sides have one row per id and are already partitioned by it, so the join neither
    duplicates exposure nor needs an extra shuffle.
    """
    return policies.join(losses, "idpol", "left").select(
        *policies.columns,
        *(or_zero(name).alias(name) for name in LOSS_COLUMNS),
        col("claim_count").isNotNull().cast("int").alias("has_claim"),
    )


def filter_accident_year(rows: DataFrame, year: int | None) -> DataFrame:
    """Filter to one accident year, or return all rows if ``year`` is None."""
    return rows if year is None else rows.filter(col("accident_year") == year)
