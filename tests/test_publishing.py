"""Test the build, quality gate and year-partitioned marts, including interruptions and reruns."""

from dataclasses import replace

import pytest

from ratewright import Warehouse, cli
from ratewright.jobs import publish, yearly
from ratewright.jobs.audit import TEST_REPORT, audit_marts, run_tests
from ratewright.jobs.build import build
from ratewright.jobs.yearly import YearlyMarts
from ratewright.operators.marts import MART_BANDS, stack_marts
from ratewright.plans.builds import full_build, table_replace
from ratewright.plans.sql import build_query
from ratewright.session import materialize
from tests.compare import assert_same_rows, assert_same_table, query, collect_rows
from tests.samples import book, ids_for_year, policy, write_delivery
from tests.stops import get_file_mtimes, stop_at

YEARS = (2017, 2018, 2019)
POLICIES = [
    policy(n, drivage=20 + n % 50) for year in YEARS for n in ids_for_year(year, 10)
]
CLAIMS = [(row[0], 12_000.0) for row in POLICIES[::4]]


@pytest.mark.parametrize("which", ["medium_book", "hostile_book", "empty_book"])
def test_full_build_matches_reference_marts_for_loaded_files(spark, request, which):
    book_dir = request.getfixturevalue(which)
    raw_tables = {
        "raw_policies": query(book_dir, build_query("load_policy_files")),
        "raw_claims": query(book_dir, build_query("load_claim_files")),
    }
    expected = query(book_dir, build_query("csv_export"), **raw_tables)
    published = query(book_dir, build_query("quality_gate"), **raw_tables)["published"][
        0
    ].as_py()
    assert published == (which != "empty_book")
    assert_same_table(full_build(spark, book_dir), expected)


def test_interrupted_build_recovers_on_rerun(spark, tmp_path):
    landing_dir = write_delivery(tmp_path / "in", POLICIES, CLAIMS)
    expected = collect_rows(
        stack_marts(build(spark, landing_dir, str(tmp_path / "unbroken")))
    )
    with stop_at(Warehouse, "replace", "mart_by_bonus_malus"):
        build(spark, landing_dir, str(tmp_path / "out"))
    assert_same_rows(
        stack_marts(build(spark, landing_dir, str(tmp_path / "out"))), expected
    )
    assert {path.stem for path in (tmp_path / "out" / "exports").glob("[!.]*")} == set(
        MART_BANDS
    )
    # The sample's regions are not French, which fails a data test without stopping the build.
    report_df = Warehouse(spark, str(tmp_path / "out")).read(TEST_REPORT)
    assert collect_rows(report_df.filter("NOT passed").select("test_name")) == [
        ("valid_regions",)
    ]


def test_blocked_build_does_not_overwrite_marts_or_exports(spark, tmp_path, warehouse):
    build(spark, write_delivery(tmp_path / "whole", POLICIES, CLAIMS), warehouse.root)
    mtimes = get_file_mtimes(warehouse.root, "mart_")
    partial_dir = write_delivery(tmp_path / "partial", POLICIES[::2], CLAIMS)
    with pytest.raises(publish.PublishBlockedError, match="row_count is 15"):
        build(spark, partial_dir, warehouse.root)
    assert get_file_mtimes(warehouse.root, "mart_") == mtimes
    assert not warehouse.read(publish.GATE_REPORT).first().published


def test_partial_delivery_does_not_lower_baseline(spark, warehouse):
    publish.publish_marts(warehouse, book(spark, POLICIES, CLAIMS))
    mtimes = get_file_mtimes(warehouse.root, "mart_")
    for _ in range(2):
        with pytest.raises(publish.PublishBlockedError):
            publish.publish_marts(warehouse, book(spark, POLICIES[::2], CLAIMS))
    assert get_file_mtimes(warehouse.root, "mart_") == mtimes

    publish.publish_marts(warehouse, book(spark, POLICIES[::2], CLAIMS), baseline=15)
    expected_runs = [
        (1, 30, 30, True),
        (2, 15, 30, False),
        (3, 15, 30, False),
        (4, 15, 15, True),
    ]
    assert_same_rows(warehouse.read(publish.RUN_COUNTS), expected_runs)


def test_yearly_jobs_use_last_published_row_count_as_baseline(spark, warehouse):
    publish.publish_marts(warehouse, book(spark, POLICIES, CLAIMS))
    partial_book = book(spark, POLICIES[::2], CLAIMS)
    marts = YearlyMarts(warehouse)
    with pytest.raises(publish.PublishBlockedError, match="row_count is 15"):
        marts.refresh(partial_book, 2019)
    with pytest.raises(publish.PublishBlockedError, match="row_count is 15"):
        marts.backfill(partial_book, YEARS)


def test_interrupted_publish_preserves_previous_marts(spark, warehouse):
    previous = collect_rows(
        stack_marts(publish.publish_marts(warehouse, book(spark, POLICIES, CLAIMS)))
    )
    claim_free = book(spark, POLICIES)
    with stop_at(Warehouse, "replace", "mart_heatmap"):
        publish.publish_marts(warehouse, claim_free)
    assert_same_rows(stack_marts(publish.read_published_marts(warehouse)), previous)

    publish.publish_marts(warehouse, claim_free)
    assert (
        stack_marts(publish.read_published_marts(warehouse))
        .filter("total_capped_losses > 0")
        .isEmpty()
    )


def test_audit_fails_when_stored_mart_is_missing_rows(spark, warehouse):
    sample = book(spark, POLICIES, CLAIMS)
    age_mart = publish.publish_marts(warehouse, sample)["mart_by_age"]
    assert audit_marts(warehouse) == []
    publish.get_published_version(warehouse).replace(
        "mart_by_age", materialize(age_mart.limit(1))
    )
    assert [test.test_name for test in run_tests(warehouse, sample)] == [
        "totals_reconcile"
    ]
    assert cli.main(["audit", warehouse.root]) == cli.EXIT_TESTS_FAILED


def test_refresh_overwrites_only_target_year_partition(spark, warehouse):
    sample = book(spark, POLICIES, CLAIMS)
    marts = YearlyMarts(warehouse)
    marts.backfill(replace(sample, cap=10_000.0), YEARS)
    mtimes = {
        year: get_file_mtimes(warehouse.root, f"accident_year={year}")
        for year in (2017, 2019)
    }
    for _ in range(2):
        marts.refresh(sample, 2018)
    assert mtimes == {
        year: get_file_mtimes(warehouse.root, f"accident_year={year}")
        for year in mtimes
    }
    for mart in marts.marts().values():
        totals = mart.groupBy("accident_year").sum(
            "policy_count", "total_capped_losses"
        )
        assert_same_rows(
            totals, [(2017, 10, 30_000.0), (2018, 10, 24_000.0), (2019, 10, 30_000.0)]
        )


@pytest.mark.parametrize(
    ("policies", "problem"),
    [
        (POLICIES[:20], "no policies"),
        ([policy(row[0], bonusmalus=None) for row in POLICIES], "null_rate"),
    ],
)
def test_blocked_refresh_preserves_marts_and_records_failure(
    spark, warehouse, policies, problem
):
    marts = YearlyMarts(warehouse)
    marts.backfill(book(spark, POLICIES, CLAIMS), YEARS)
    mtimes = get_file_mtimes(warehouse.root, "mart_")
    with pytest.raises(publish.PublishBlockedError, match=problem):
        marts.refresh(book(spark, policies), 2019, baseline=len(policies))
    assert get_file_mtimes(warehouse.root, "mart_") == mtimes
    [entry] = marts.ledger().filter("run_no = 2").collect()
    assert entry.status == yearly.STATUS_FAILED and problem in entry.detail


def test_backfill_resumes_without_reprocessing_finished_years(
    spark, warehouse, tmp_path
):
    sample = book(spark, POLICIES, CLAIMS)
    marts = YearlyMarts(warehouse)
    assert marts.backfill(sample, [2017]) == [2017]
    mtimes = get_file_mtimes(warehouse.root, "accident_year=2017")
    with stop_at(Warehouse, "replace_partitions", marts.table_name("mart_heatmap")):
        marts.backfill(sample, YEARS)

    assert marts.backfill(sample, [*YEARS, 2020]) == [2018, 2019]
    assert marts.backfill(sample, YEARS) == []
    assert get_file_mtimes(warehouse.root, "accident_year=2017") == mtimes
    expected = YearlyMarts(Warehouse(spark, str(tmp_path / "unbroken")))
    expected.backfill(sample, YEARS)
    assert_same_rows(
        *(stack_marts(store.marts()).drop("run_no") for store in (marts, expected))
    )


def test_interrupted_refresh_leaves_year_unfinished(spark, warehouse):
    sample = book(spark, POLICIES, CLAIMS)
    marts = YearlyMarts(warehouse)
    marts.backfill(sample, YEARS)
    with stop_at(Warehouse, "replace_partitions", marts.table_name("mart_heatmap")):
        marts.refresh(sample, 2019)
    assert marts.finished_years() == {2017, 2018}


def test_table_replace_does_not_duplicate_rows(spark, hostile_book):
    expected = query(hostile_book, build_query("stage_claims"))
    assert_same_table(table_replace(spark, hostile_book), expected)
