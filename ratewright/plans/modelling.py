"""Plans that fit models to the cleaned book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.basis import LATEST_YEAR
from ratewright.book import Book
from ratewright.models import banding, curves, prediction, relativities, segmentation


def balanced_relativities(spark: SparkSession, folder: str) -> DataFrame:
    """Fit band and region relativities that reproduce each factor level's observed losses."""
    book = Book.open(spark, folder)
    return relativities.balanced_relativities(book.base(), book.regions)


def frequency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each level's relativity from a multivariate model of claims per policy-year."""
    book = Book.open(spark, folder)
    return relativities.frequency_model(book.base(), book.regions)


def severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each level's relativity from a multivariate model of capped cost per claim."""
    book = Book.open(spark, folder)
    return relativities.severity_model(book.base(), book.regions)


def interaction_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return loadings for driver age by vehicle age cells that the frequency model fits poorly."""
    book = Book.open(spark, folder)
    return relativities.interaction_loadings(book.base(), book.regions)


def _train_test_split(book: Book) -> tuple[DataFrame, DataFrame]:
    base_df = book.base()
    year = col("accident_year")
    return base_df.filter(year < LATEST_YEAR), base_df.filter(year == LATEST_YEAR)


def loss_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier years and predict annual capped loss for the latest year's policies."""
    book = Book.open(spark, folder)
    predictions = prediction.predict_loss_cost(*_train_test_split(book), book.regions)
    return predictions.select("idpol", "exposure", "predicted_cost")


def claim_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier years and predict claim probability for the latest year's policies."""
    book = Book.open(spark, folder)
    predictions = prediction.predict_claim_probability(
        *_train_test_split(book), book.regions
    )
    return predictions.select("idpol", "has_claim", "claim_probability")


def smooth_factor_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit smooth cost curves for driver and vehicle age to separate nonlinear effects from noise."""
    book = Book.open(spark, folder)
    return curves.smooth_factor_curves(book.base(), book.regions)


def merge_thin_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each numeric factor's values into bands until each has enough data to be reliable."""
    factors = ("bonus_malus", "driv_age", "veh_age", "veh_power")
    return banding.merge_sparse_bands(Book.open(spark, folder).base(*factors), factors)


def risk_segment_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Learn up to 16 risk segments that separate low-cost from high-cost policies."""
    factors = ("driv_age", "veh_age", "bonus_malus", "density")
    return segmentation.discover_segments(
        Book.open(spark, folder).base(*factors), factors
    )
