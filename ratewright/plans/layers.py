"""Plans for the staging tables, individual cleaning steps and marts."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.basis import LATEST_YEAR
from ratewright.book import Book
from ratewright.functions.bands import BANDINGS
from ratewright.functions.periods import accident_year
from ratewright.jobs.publish import write_mart
from ratewright.jobs.stage import write_rejected_policies
from ratewright.operators import cleaning
from ratewright.operators.dedup import deduplicate_by_key
from ratewright.operators.reshape import row_counts
from ratewright.sources.tables import read_table
from ratewright.sources.warehouse import Warehouse


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw policies by policy ID, before range validation."""
    return deduplicate_by_key(read_table(spark, folder, "raw_policies"), "idpol")


def filter_valid_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw policies with a valid driver age and exposure, including duplicates."""
    return read_table(spark, folder, "raw_policies").filter(cleaning.in_valid_ranges())


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename and cast raw policy columns to the staging schema and trim the vehicle brand."""
    return cleaning.conform_policies(read_table(spark, folder, "raw_policies"))


def canonicalize_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw policy rows with known regions mapped to their canonical names."""
    book = Book.open(spark, folder)
    return cleaning.canonicalize_region(book.raw_policies, book.regions)


def hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw policy row to an accident year by hashing its ID."""
    return read_table(spark, folder, "raw_policies").select("idpol", accident_year())


def stage_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned policies: one valid row per ID, with canonical region and accident year."""
    return Book.open(spark, folder).policies()


def rejected_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the raw policy rows rejected by cleaning, with rejection reasons."""
    raw_policies = read_table(spark, folder, "raw_policies")
    return write_rejected_policies(Warehouse.scratch(spark, "quarantine"), raw_policies)


def stage_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned claims, excluding those with missing, zero or negative amounts."""
    return Book.open(spark, folder).claims()


def cap_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned claim's amount before and after applying the large-loss cap."""
    return Book.open(spark, folder).capped_claims()


def policy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claim count and the uncapped and capped loss totals per policy ID."""
    return Book.open(spark, folder).policy_losses()


def policy_base(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Return cleaned policies with rating factors, exposure and losses, optionally for one year."""
    return Book.open(spark, folder).base(year=year)


def period_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return policies and their losses for the latest accident year."""
    return policy_base(spark, folder, LATEST_YEAR)


def rating_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver age, vehicle age and bonus-malus bands for each cleaned policy."""
    return Book.open(spark, folder).policies(*BANDINGS)


def band_driver_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver age and its band for each cleaned policy."""
    return Book.open(spark, folder).policies("driv_age", "age_band")


def band_vehicle_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicle age and its band for each cleaned policy."""
    return Book.open(spark, folder).policies("veh_age", "veh_age_band")


def band_bonus_malus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bonus-malus value and its band for each cleaned policy."""
    return Book.open(spark, folder).policies("bonus_malus", "bm_band")


def _write_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return write_mart(
        Warehouse.scratch(spark, "marts"), name, Book.open(spark, folder).mart(name)
    )


def mart_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return capped burning cost and relativity by accident year and driver age band."""
    return _write_mart(spark, folder, "mart_by_age")


def mart_by_bonus_malus(spark: SparkSession, folder: str) -> DataFrame:
    """Return capped burning cost and relativity by accident year and bonus-malus band."""
    return _write_mart(spark, folder, "mart_by_bonus_malus")


def mart_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return capped burning cost and relativity by accident year, driver and vehicle age band."""
    return _write_mart(spark, folder, "mart_heatmap")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Register each layer as a SQL view and return its row count."""
    view_names = Book.open(spark, folder).register_views()
    return row_counts({name: spark.table(name) for name in view_names})


def named_views(spark: SparkSession, folder: str) -> DataFrame:
    """Query the layer views for yearly policy counts, policies with claims and claim frequency."""
    Book.open(spark, folder).register_views()
    return spark.sql("""
        SELECT accident_year, count(*) AS policy_count, sum(has_claim) AS policies_with_claims,
               sum(claim_count) / sum(exposure) AS claim_frequency
        FROM policy_base
        GROUP BY accident_year
        """)
