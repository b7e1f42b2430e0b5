"""Run the data tests against a warehouse, and store the report and failing rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, when

from ratewright.book import Book
from ratewright.jobs.publish import get_published_version, read_published_marts
from ratewright.operators.marts import MART_BANDS, stack_marts
from ratewright.operators.reshape import unpivot_rows
from ratewright.quality.assertions import mart_total
from ratewright.quality.suite import EXPOSURE_TEST, MART_TESTS, TESTS, DataTest, Suite
from ratewright.sources.warehouse import Warehouse

TEST_REPORT = "model_test_report"
AUDIT_REPORT = "audit_report"

_log = logging.getLogger(__name__)


def write_test_report(
    warehouse: Warehouse, report: DataFrame, name: str = TEST_REPORT
) -> set[tuple]:
    """Write a test report, log its failures, and return them as (model, test, column) tuples."""
    failures = warehouse.replace(name, report).filter(~col("passed")).collect()
    for row in failures:
        _log.warning(
            "%s.%s fails %s: %d",
            row.model,
            row.column_name,
            row.test_name,
            row.failures,
        )
    return {(row.model, row.test_name, row.column_name) for row in failures}


def failing_rows_table_name(test: DataTest) -> str:
    """Return the name of the table that stores a test's failing rows."""
    return f"test_failures/{test.model}-{test.test_name}-{test.column_name}"


def run_tests(warehouse: Warehouse, book: Book) -> list[DataTest]:
    """Test the cleaned book and the published marts, and return the failed tests.

    If nothing has been published yet, marts computed from the book are tested instead.
    """
    suite = Suite(
        book,
        read_published_marts(warehouse) if get_published_version(warehouse) else None,
    )
    return _write_failing_rows(
        warehouse, suite, TESTS, write_test_report(warehouse, suite.report())
    )


def audit_marts(warehouse: Warehouse) -> list[DataTest]:
    """Test the stored marts for rows lost or altered since publication.

    No other table is read and no mart is modified. For the two reconciliation tests, the report's
    ``exposure_gap`` is the largest difference between the age mart and the marts it is compared
    with. Returns the failed tests.
    """
    marts = read_published_marts(warehouse)
    tests = (*MART_TESTS, EXPOSURE_TEST)
    age_total, bonus_malus_total, heatmap_total = (
        mart_total(name, "earned_exposure") for name in MART_BANDS
    )
    bonus_malus_gap = F.abs(age_total - bonus_malus_total)
    heatmap_gap = F.abs(age_total - heatmap_total)
    both_non_null = isnotnull(bonus_malus_gap) & isnotnull(heatmap_gap)
    wide_gaps = stack_marts(marts).agg(
        when(both_non_null, greatest(bonus_malus_gap, heatmap_gap)).alias(
            "totals_reconcile"
        ),
        bonus_malus_gap.alias("exposure_reconcile"),
    )
    gaps_by_test = {
        name: {"exposure_gap": col(name).cast("double")} for name in wide_gaps.columns
    }
    gaps = wide_gaps.select(unpivot_rows("test_name", gaps_by_test))

    suite = Suite(None, marts)
    columns = [
        "model",
        "test_name",
        "column_name",
        "failures",
        "exposure_gap",
        "passed",
    ]
    report = suite.report(tests).join(gaps, "test_name", "left").select(columns)
    failed_keys = write_test_report(warehouse, report, AUDIT_REPORT)
    return _write_failing_rows(warehouse, suite, tests, failed_keys)


def _write_failing_rows(
    warehouse: Warehouse,
    suite: Suite,
    tests: Sequence[DataTest],
    failed_keys: set[tuple],
) -> list[DataTest]:
    """Write failing rows, empty the tables of tests that now pass, and return the failed tests."""
    for test in tests:
        if test[:3] in failed_keys:
            warehouse.replace(failing_rows_table_name(test), suite.failing_rows(test))
        elif warehouse.has(failing_rows_table_name(test)):
            warehouse.replace(
                failing_rows_table_name(test), suite.failing_rows(test).filter("false")
            )
    return [test for test in tests if test[:3] in failed_keys]
