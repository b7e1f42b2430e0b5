"""Test that the materialized policy base gives the same results and is never used when stale."""

from dataclasses import replace

import pytest

from ratewright import Book, Warehouse, cli
from ratewright.jobs.stage import REJECTED_POLICIES, write_base_tables
from ratewright.plans.catalog import PLANS
from ratewright.sources.files import Files
from ratewright.sources.tables import region_lookup
from tests import samples
from tests.compare import assert_matches_reference_sql, collect_rows
from tests.stops import stop_at


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> str:
    book_dir = samples.write_tables(
        tmp_path_factory.mktemp("staged"), samples.make_edge_case_tables()
    )
    assert cli.main(["stage", book_dir]) == 0
    return book_dir


@pytest.fixture
def one_policy(spark, warehouse) -> Warehouse:
    warehouse.replace(
        "raw_policies", samples.table(spark, "raw_policies", [samples.policy(1)])
    )
    warehouse.replace("raw_claims", samples.table(spark, "raw_claims", [(1, 100.0)]))
    warehouse.replace("region_lookup", region_lookup(spark))
    write_base_tables(warehouse)
    return warehouse


def loss_and_source(book: Book) -> tuple[float, bool]:
    """Return the single policy's capped loss and whether it was read from the materialized base."""
    [(loss,)] = collect_rows(book.base().select("policy_loss_capped"))
    return loss, all("policy_base" in path for path in book.base().inputFiles())


@pytest.mark.parametrize(
    "name",
    [
        "stage_policies",
        "policy_base",
        "period_slice",
        "mart_heatmap",
        "top_claims_per_segment",
    ],
)
def test_staged_results_match_reference_sql(spark, staged, name):
    assert_matches_reference_sql(PLANS[name](spark, staged), staged, name)


def test_staging_writes_rejected_policies(spark, staged):
    assert_matches_reference_sql(
        Warehouse(spark, staged).read(REJECTED_POLICIES), staged, "rejected_policies"
    )


def test_year_filter_prunes_partitions_without_shuffle(spark, staged, capsys):
    Book.open(spark, staged).base("age_band", year=2018).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(accident_year" in plan and "Exchange" not in plan
    )


def test_different_cap_falls_back_to_raw_tables(spark, one_policy):
    book = Book.open(spark, one_policy.root)
    assert loss_and_source(book) == (100.0, True)
    assert loss_and_source(replace(book, cap=60.0)) == (60.0, False)


def test_reloading_raw_table_invalidates_materialized_base(spark, one_policy):
    one_policy.replace("raw_claims", samples.table(spark, "raw_claims", [(1, 200.0)]))
    assert loss_and_source(Book.open(spark, one_policy.root)) == (200.0, False)
    write_base_tables(one_policy)
    assert loss_and_source(Book.open(spark, one_policy.root)) == (200.0, True)


def test_interrupted_write_falls_back_to_raw_tables(spark, one_policy):
    with stop_at(Files, "touch", "policy_base"):
        write_base_tables(one_policy)
    assert loss_and_source(Book.open(spark, one_policy.root)) == (100.0, False)
