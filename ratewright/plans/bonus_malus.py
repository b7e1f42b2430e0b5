"""Plans that project the book along the bonus-malus scale."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.book import Book
from ratewright.operators import projection


def bonus_malus_path(spark: SparkSession, folder: str) -> DataFrame:
    """Project each policy's bonus-malus over claim-free years until it reaches the floor."""
    paths = projection.claim_free_paths(
        Book.open(spark, folder).policies("bonus_malus")
    )
    return paths.drop("bonus_malus")


def bonus_malus_path_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's claim-free path with the expected loss cost at each step."""
    book = Book.open(spark, folder)
    return projection.path_costs(
        book.policies("bonus_malus"), book.mart("mart_by_bonus_malus")
    )


def bonus_malus_book_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Project the book's band distribution and expected losses over 25 claim-free years."""
    return projection.book_outlook(Book.open(spark, folder).base("bonus_malus"))


def bonus_malus_renewal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each policy's bonus-malus for next year based on its claims."""
    return projection.renewals(Book.open(spark, folder).base("bonus_malus"))
