"""Plans for exploring loss costs and claim severity directly on the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.book import Book
from ratewright.functions.bands import BONUS_MALUS, DRIVER_AGE, VEHICLE_AGE, Banding
from ratewright.operators import exploration, large_losses
from ratewright.operators.reshape import sort_report


def portfolio_burning_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute uncapped losses per policy-year for the whole book from the raw tables."""
    book = Book.open(spark, folder)
    return exploration.portfolio_burning_cost(book.raw_policies, book.raw_claims)


def _age_cost_report(book: Book, cap: float | None) -> DataFrame:
    cells = exploration.raw_cells(
        book.raw_policies, book.raw_claims, [DRIVER_AGE], cap, prefixed=False
    )
    return sort_report(exploration.unrounded_costs(cells, ["age_band"]), "age_band")


def age_cost_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    """Compute uncapped burning cost by driver age band from the raw tables."""
    return _age_cost_report(Book.open(spark, folder), cap=None)


def age_cost_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Compute burning cost by driver age band from the raw tables, capping each claim."""
    book = Book.open(spark, folder)
    column_renames = {
        "total_losses": "total_capped_losses",
        "burning_cost": "burning_cost_capped",
    }
    return _age_cost_report(book, book.cap).withColumnsRenamed(column_renames)


def _indexed_cost_report(
    book: Book, bandings: Sequence[Banding], index_name: str
) -> DataFrame:
    bands = [banding.name for banding in bandings]
    cells = exploration.raw_cells(
        book.raw_policies, book.raw_claims, bandings, book.cap
    )
    return sort_report(exploration.indexed_costs(cells, bands, index_name), *bands)


def bonus_malus_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index capped burning cost by bonus-malus band from the raw tables (book = 100)."""
    return _indexed_cost_report(
        Book.open(spark, folder), [BONUS_MALUS], "burning_cost_index"
    )


def heatmap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index capped burning cost by driver and vehicle age from the raw tables (book = 100)."""
    return _indexed_cost_report(
        Book.open(spark, folder), [DRIVER_AGE, VEHICLE_AGE], "relativity"
    )


def top_policy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest policy losses for drivers under 25 to check the band for outliers."""
    book = Book.open(spark, folder)
    return exploration.top_policy_losses(
        book.raw_policies, book.raw_claims, col("driv_age") < 25
    )


def severity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles of the raw claim amounts, used to choose the large-loss cap."""
    return large_losses.severity_profile(Book.open(spark, folder).raw_claims)
