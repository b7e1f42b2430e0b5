"""Plans that replay a table as a file stream, restarting the streaming job between batches."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.book import Book
from ratewright.sources.archive import read_delivery_batches
from ratewright.sources.warehouse import Warehouse
from ratewright.streaming import claims, policies, valuations
from ratewright.streaming.job import StreamJob


def _replay_stream(job: type[StreamJob], spark: SparkSession, folder: str) -> DataFrame:
    job_instance = job(Warehouse.scratch(spark, "stream"), Book.open(spark, folder))
    return job_instance.replay(read_delivery_batches(spark, folder, job.source))


def stream_claim_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and cap incoming claims and enrich them with their policy's segment."""
    return _replay_stream(claims.ClaimIntake, spark, folder)


def stream_burning_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Update burning cost by year and driver age band as claims arrive."""
    return _replay_stream(claims.BurningCost, spark, folder)


def stream_policy_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate policy changes, since sources resend records and entire nightly batches."""
    return _replay_stream(policies.PolicyDedup, spark, folder)


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing bonus-malus values, out-of-range values and unknown regions per delivery."""
    return _replay_stream(policies.FeedQuality, spark, folder)


def stream_policy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Update each policy's claim count and losses as claims are revalued and closed."""
    return _replay_stream(valuations.PolicyLosses, spark, folder)


def stream_claim_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate valuations over seven-day sliding windows, updating results for late records."""
    return _replay_stream(valuations.ClaimWindows, spark, folder)


def stream_large_loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per claim, on the first valuation received above the large-loss cap."""
    return _replay_stream(valuations.LargeLossAlerts, spark, folder)


def stream_unvalued_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims that remained unvalued for more than 30 days."""
    return _replay_stream(valuations.UnvaluedClaims, spark, folder)
