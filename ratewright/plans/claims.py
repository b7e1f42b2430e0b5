"""Plans for claim severity, large losses and loss development."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.basis import SEVERITY_QUANTILES
from ratewright.book import Book
from ratewright.functions.periods import accident_year
from ratewright.operators import development, large_losses
from ratewright.sources.tables import read_table


def _quantiles(*names: str) -> dict[str, float]:
    return {name: SEVERITY_QUANTILES[name] for name in names}


def capping_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the large-loss cap reduces each age band's burning cost."""
    return large_losses.capping_impact(
        Book.open(spark, folder).base("age_band"), ["age_band"]
    )


def cap_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare age relativities under candidate caps taken from the upper severity quantiles."""
    book = Book.open(spark, folder)
    cap_quantiles = _quantiles("p90", "p95", "p99", "p99_5", "p99_9")
    profile = large_losses.severity_profile(book.raw_claims, cap_quantiles)
    caps = profile.select(*cap_quantiles).first().asDict()
    policies = book.policies("age_band", "exposure")
    return large_losses.compare_caps(policies, book.claims(), ["age_band"], caps)


def segment_severity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact severity quantiles by age and bonus-malus band to assess a uniform cap."""
    keys = ("age_band", "bm_band")
    claims = Book.open(spark, folder).insured_claims(*keys)
    return large_losses.segment_severity(claims, keys, _quantiles("p50", "p90", "p99"))


def approx_severity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate severity quantiles, overall and by accident year, in a single scan."""
    return large_losses.approx_severity(
        Book.open(spark, folder).claims(), accident_year()
    )


def top_claims_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest claims per region and age band, with their share of segment losses."""
    keys = ("region", "age_band")
    return large_losses.top_claims(Book.open(spark, folder).insured_claims(*keys), keys)


def large_loss_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Pareto tail above multiples of the cap and compute the large-loss load for each."""
    book = Book.open(spark, folder)
    return large_losses.pareto_tail(book.policies("exposure"), book.claims())


def claim_development_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Build the triangle of capped losses by accident quarter, valued at each later quarter end."""
    return development.development_triangle(read_table(spark, folder, "claim_feed"))


def developed_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Project each accident quarter's capped losses to ultimate with the chain-ladder method."""
    return development.chain_ladder(claim_development_triangle(spark, folder))
