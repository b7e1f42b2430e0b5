"""Plans for premiums, loss ratios and next year's tariff."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.book import Book
from ratewright.models import tariff
from ratewright.operators import concentration, rating
from ratewright.sources.tables import read_table


def rate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate each cleaned policy's annual and earned premium under the current tariff."""
    policies = Book.open(spark, folder).policies("exposure", *rating.TARIFF_FACTORS)
    rated_df = rating.rate_policies(
        policies, read_table(spark, folder, "tariff_factors")
    )
    return rated_df.select("idpol", "annual_premium", "earned_premium", "defaulted")


def _rated_base(spark: SparkSession, folder: str) -> DataFrame:
    base_df = Book.open(spark, folder).base(*rating.TARIFF_FACTORS)
    return rating.rate_policies(base_df, read_table(spark, folder, "tariff_factors"))


def loss_ratio_indication(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loss ratio and indicated rate change for each age and bonus-malus segment."""
    return rating.loss_ratio_indication(
        _rated_base(spark, folder), ["age_band", "bm_band"]
    )


def loss_projection_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return development and trend factors to project each accident year's losses to next year."""
    return tariff.loss_projection_factors(read_table(spark, folder, "claim_feed"))


def annual_rate_review(spark: SparkSession, folder: str) -> DataFrame:
    """Propose next year's tariff by factor level, with the current and indicated multipliers."""
    book = Book.open(spark, folder)
    return tariff.propose_tariff(
        book.base(),
        loss_projection_factors(spark, folder),
        read_table(spark, folder, "tariff_factors"),
        read_table(spark, folder, "rate_appetite"),
        book.regions,
    )


def rate_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of policy premium changes under the proposed tariff."""
    policies = Book.open(spark, folder).policies("exposure", *rating.TARIFF_FACTORS)
    tariffs = (
        read_table(spark, folder, name)
        for name in ("tariff_factors", "proposed_tariff")
    )
    return rating.premium_changes(policies, *tariffs)


def tariff_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return burning cost by ascending premium decile to show how well the tariff ranks risks."""
    return concentration.lift_table(_rated_base(spark, folder), "annual_premium")
