"""Test each data quality check with passing and failing inputs around its threshold."""

from decimal import Decimal

import pytest

from ratewright import Book
from ratewright.operators.marts import MART_BANDS, build_marts, mart_schema
from ratewright.plans.checks import approx_policy_counts
from ratewright.plans.sql import build_query
from ratewright.quality import assertions, gate
from ratewright.quality.suite import TESTS, Suite
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows, query, collect_rows
from tests.samples import book, policy

CELL_SCHEMA = """
    accident_year int, policy_count bigint, no_bonus_malus boolean, age_band string,
    bm_band string, exposure decimal(38,18), exposure_rest double, losses decimal(38,18),
    losses_rest double
"""
ZERO_MEASURES = (0.0, Decimal(0), 0.0)


def make_cells(spark, *counts: tuple[int, int, bool]):
    rows = [(*count, "a", "b", Decimal(1), *ZERO_MEASURES) for count in counts]
    return create_small_table(spark, rows, CELL_SCHEMA)


def marts(spark, **totals: tuple[float, float]):
    """Build single-row marts from (exposure, losses) totals, leaving unspecified marts empty."""
    return {
        name: create_small_table(
            spark,
            [(2019, *bands, 1, *totals[name], 1.0, 1.0)] if name in totals else [],
            mart_schema(name),
        )
        for name, bands in MART_BANDS.items()
    }


@pytest.mark.parametrize(("count", "passed"), [(89, False), (90, True), (500, True)])
def test_row_count_check_enforces_only_lower_bound(spark, count, passed):
    result = gate.row_count_check(make_cells(spark, (2019, count, False)), baseline=101)
    assert result.first()[:4] == (passed, count, 101, 90)


@pytest.mark.parametrize(
    ("missing", "passed"), [(5 * 10**8, True), (5 * 10**8 + 1, False)]
)
def test_null_rate_check_uses_unrounded_rate(spark, missing, passed):
    cells_df = make_cells(spark, (2019, missing, True), (2019, 10**10 - missing, False))
    assert collect_rows(gate.null_rate_check(cells_df)) == [(passed, 5.0, 5.0)]


@pytest.mark.parametrize(("bands", "passed"), [(20, True), (22, False)])
def test_exposure_check_tolerates_one_year_difference_between_marts(
    spark, bands, passed
):
    rows = [
        (2019, 1, False, str(n), "b", Decimal("0.05"), *ZERO_MEASURES)
        for n in range(bands)
    ]
    assert (
        gate.exposure_check(create_small_table(spark, rows, CELL_SCHEMA)).first().passed
        == passed
    )


@pytest.mark.parametrize(("counts", "passed"), [((50, 150), True), ((49, 151), False)])
def test_balance_check_reports_earliest_worst_year(spark, counts, passed):
    cells_df = make_cells(spark, (2019, counts[1], False), (2018, counts[0], False))
    result = gate.balance_check(cells_df).first()
    assert (result.passed, result.worst_year) == (passed, 2018)


def test_balance_check_fails_on_missing_year_only_if_expected(spark):
    cells_df = make_cells(spark, (2017, 10, False), (2018, 10, False))
    assert gate.balance_check(cells_df).first().passed
    result = gate.balance_check(cells_df, expected=[2017, 2018, 2019]).first()
    assert (result.passed, result.worst_year, result.rows_2019) == (False, 2019, 0)


def test_one_failed_check_blocks_publication(spark):
    report = gate.gate_report(
        make_cells(spark, (2019, 10, True)), baseline=10
    ).collect()
    assert [check.check_name for check in report if not check.passed] == ["null_rate"]
    assert not any(check.published for check in report)


@pytest.mark.parametrize(
    ("heatmap", "passed"),
    [((1.1, 105.0), True), ((1.2, 100.0), False), ((0.1, 106.0), False)],
)
def test_marts_reconcile_within_tolerances(spark, heatmap, passed):
    totals = {"mart_by_age": (0.1, 100.0), "mart_by_bonus_malus": (0.1, 95.0)}
    result = assertions.reconcile_marts(
        marts(spark, **totals, mart_heatmap=heatmap)
    ).first()
    assert (result.passed, result.failure_reason is None) == (passed, passed)


def test_uniqueness_ignores_null_keys(spark):
    keys = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None)]
    keys_df = create_small_table(spark, keys, "n int, s string")
    assert collect_rows(assertions.unique(keys_df, "n", "s")) == [(1, "a", 2)]


def test_report_counts_match_failing_rows(spark, hostile_book):
    sample = Book.open(spark, hostile_book)
    suite = Suite(sample, build_marts(sample.compute_cells()))
    expected = [(*test[:3], suite.failing_rows(test).count()) for test in TESTS]
    assert_same_rows(suite.report().drop("passed"), expected)
    assert len(expected) == 30 and sum(row[3] > 0 for row in expected) >= 5


def test_invalid_marts_are_reported(spark):
    rows = [(1999, None, 1, 1.0, 1.0, None, None)] * 2
    invalid = {
        **marts(spark),
        "mart_by_age": create_small_table(spark, rows, mart_schema("mart_by_age")),
    }
    assert_same_rows(
        Suite(book(spark, [policy(1)]), invalid)
        .report()
        .filter("NOT passed")
        .drop("passed"),
        [
            ("mart_by_age", "not_null", "age_band", 2),
            ("mart_by_age", "not_null", "burning_cost_capped", 2),
            ("mart_by_age", "accepted_values", "accident_year", 1),
            ("marts", "totals_reconcile", "totals", 1),
        ],
    )


@pytest.mark.parametrize("which", ["medium_book", "hostile_book", "empty_book"])
def test_approx_policy_counts_are_within_tolerance(spark, request, which):
    book_dir = request.getfixturevalue(which)
    known_regions = {
        row.region_canonical for row in Book.open(spark, book_dir).regions.collect()
    }
    ids_by_region = {"all": []}
    for idpol, *_, region in collect_rows(
        query(book_dir, build_query("canonicalize_region"))
    ):
        ids_by_region["all"].append(idpol)
        ids_by_region.setdefault(
            region if region in known_regions else "other", []
        ).append(idpol)
    estimates = collect_rows(approx_policy_counts(spark, book_dir))
    assert sorted(region for region, _, _ in estimates) == sorted(ids_by_region)
    for region, row_count, estimate in estimates:
        assert row_count == len(ids_by_region[region])
        assert estimate == pytest.approx(
            len(set(ids_by_region[region]) - {None}), rel=0.05, abs=2
        )
