"""Incremental change feed ingestion, applying batches in arrival order to the same stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.book import Book
from ratewright.jobs.feeds import ClaimTable, IncrementalMart, PolicyTable
from ratewright.jobs.history import PolicyHistory
from ratewright.jobs.vintages import MartVintages
from ratewright.sources.archive import read_delivery_batches
from ratewright.sources.warehouse import Warehouse


def policy_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned policy table after all nightly inserts, updates and cancellations."""
    book = Book.open(spark, folder)
    table = PolicyTable(Warehouse.scratch(spark, "feed"), book.regions)
    table.start_from(book.policies(in_ranges=True))
    for batch_df in read_delivery_batches(spark, folder, "policy_feed"):
        table.apply(batch_df)
    return table.read()


def claim_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim's current value, handling late and duplicate valuations."""
    table = ClaimTable(Warehouse.scratch(spark, "feed"))
    for batch_df in read_delivery_batches(spark, folder, "claim_feed"):
        table.apply(batch_df)
    return table.read()


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the heatmap mart with all nightly policy changes and return it."""
    book = Book.open(spark, folder)
    mart = IncrementalMart(Warehouse.scratch(spark, "feed"), book.regions)
    mart.start_from(book)
    for batch_df in read_delivery_batches(spark, folder, "policy_feed"):
        mart.apply(batch_df)
    return mart.read()


def policy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each policy with its validity period (SCD Type 2)."""
    book = Book.open(spark, folder)
    history = PolicyHistory(Warehouse.scratch(spark, "feed"), book.regions)
    history.start_from(book.policies(in_ranges=True))
    for batch_df in read_delivery_batches(spark, folder, "policy_feed"):
        history.apply(batch_df)
    return history.read()


def mart_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return snapshots of the three marts after each night's policy changes and claim valuations."""
    book = Book.open(spark, folder)
    vintages = MartVintages(Warehouse.scratch(spark, "feed"), book.regions)
    vintages.start_from(book)
    for batch_df in read_delivery_batches(spark, folder, "policy_feed"):
        if latest_delivery_date := batch_df.agg(F.max("delivered_on")).first()[0]:
            vintages.catch_up(batch_df, book.tables["claim_feed"], latest_delivery_date)
    return vintages.read()
