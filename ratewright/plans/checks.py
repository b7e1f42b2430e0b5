"""Plans for data tests, blocking quality checks and raw table profiling."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ratewright.basis import ACCIDENT_YEARS, FUELS
from ratewright.book import Book
from ratewright.jobs.monitoring import DeliveryMonitor
from ratewright.jobs.publish import GATE_REPORT, PublishBlockedError, publish_marts
from ratewright.operators.marts import build_marts
from ratewright.quality import assertions, gate, profiling
from ratewright.quality.suite import TESTS, Suite
from ratewright.sources.tables import read_table
from ratewright.sources.warehouse import Warehouse


def model_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all thirty data tests on the cleaned tables and marts, and report each result."""
    return Suite(Book.open(spark, folder)).report()


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each required column of the cleaned tables and marts."""
    tests = [test for test in TESTS if test.test_name == "not_null"]
    return Suite(Book.open(spark, folder)).report(tests)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid fuel types in the cleaned policies, with their counts."""
    policies = Book.open(spark, folder).policies("veh_gas")
    return assertions.accepted_values(policies, "veh_gas", FUELS)


def check_valid_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned policies with an unknown region name."""
    book = Book.open(spark, folder)
    return assertions.valid_regions(book.policies("region"), book.regions)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate raw policy ids, distinguishing exact duplicates from conflicting versions."""
    return assertions.duplicate_keys(read_table(spark, folder, "raw_policies"), "idpol")


def check_marts_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Check that total exposure and losses reconcile across the three marts."""
    return assertions.reconcile_marts(
        build_marts(Book.open(spark, folder).compute_cells())
    )


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Check that cleaning retains at least 90% of the distinct policies in the raw table."""
    return gate.row_count_check(*Book.open(spark, folder).volumes())


def check_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the bonus-malus null rate in the cleaned policies is at most 5%."""
    return gate.null_rate_check(Book.open(spark, folder).policy_counts())


def check_exposure_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Check that exposure in the age and bonus-malus marts matches within one policy-year."""
    return gate.exposure_check(Book.open(spark, folder).compute_cells())


def check_partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every accident year, even if empty, is within 50% of the mean policy count."""
    return gate.balance_check(
        Book.open(spark, folder).policy_counts(), expected=ACCIDENT_YEARS
    )


def quality_gate(
    spark: SparkSession, folder: str, baseline: int | None = None
) -> DataFrame:
    """Publish the marts if the four blocking checks pass, and return the stored gate report."""
    warehouse = Warehouse.scratch(spark, "gate")
    with suppress(PublishBlockedError):
        publish_marts(warehouse, Book.open(spark, folder), baseline)
    return warehouse.read(GATE_REPORT)


def check_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Check the null rate of every raw column against the 5% threshold."""
    tables = ("raw_policies", "raw_claims")
    return profiling.null_rates(
        {table: read_table(spark, folder, table) for table in tables}
    )


def defect_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows affected by each of the eight known defect types."""
    book = Book.open(spark, folder)
    return profiling.defect_profile(book.raw_policies, book.raw_claims, book.regions)


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claims with no matching policy, for investigation in the source system."""
    book = Book.open(spark, folder)
    return profiling.orphan_claims(book.raw_claims, book.raw_policies)


def claim_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policies whose reported claim count differs from their number of valued claims."""
    return profiling.claim_count_mismatches(Book.open(spark, folder).base("claim_nb"))


def loss_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile claim counts and amounts from the raw claim table through to the marts."""
    book = Book.open(spark, folder)
    return profiling.loss_waterfall(book.raw_policies, book.raw_claims)


def approx_policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows and approximate distinct policies per region to detect bad extracts early."""
    book = Book.open(spark, folder)
    return profiling.approx_policy_counts(book.raw_policies, book.regions)


def delivery_volume_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare consecutive nightly policy deliveries to detect missing or partial ones."""
    regions = read_table(spark, folder, "region_lookup")
    monitor = DeliveryMonitor(Warehouse.scratch(spark, "monitoring"), regions)
    monitor.record(read_table(spark, folder, "policy_feed"))
    return monitor.drift()
