"""Test streaming jobs with out-of-order records, mid-batch failures and restarts."""

import pytest
from pyspark.sql.functions import xxhash64

from ratewright import Book
from ratewright.cli import STREAMING_JOBS
from ratewright.sources.archive import split_by_arrival
from ratewright.streaming import claims, valuations
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    settings,
)
from tests.samples import book, policy, table, valuation
from tests.stops import INJECTED_FAILURE_MESSAGE


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deliver(job, *records: tuple):
    return job.replay([table(job.warehouse.spark, job.source, records)])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_records_and_batch_replay_do_not_change_results(
    spark, warehouse, hostile_book, monkeypatch, name
):
    edge_case_book = Book.open(spark, hostile_book)
    landing_dir = warehouse.folder("landing")
    job = STREAMING_JOBS[name](warehouse, edge_case_book)
    for input_df in split_by_arrival(
        edge_case_book.tables[job.source], xxhash64("*"), batches=3
    ):
        input_df.coalesce(1).write.mode("append").parquet(landing_dir)

    def store_then_fail(batch_df, batch_id, original_store=job.store):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(job, "store", store_then_fail)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        job.start(landing_dir, files_per_batch=1).awaitTermination()

    restarted_job = STREAMING_JOBS[name](warehouse, edge_case_book)
    restarted_job.start(landing_dir, files_per_batch=1).awaitTermination()
    assert_matches_reference_sql(restarted_job.read(), hostile_book, f"stream_{name}")


def test_intake_accepts_or_quarantines_every_claim(spark, warehouse):
    job = claims.ClaimIntake(warehouse, book(spark, [policy(1)]))
    accepted_df = deliver(job, (1, 20_000.0), (2, 5.0), (1, None), (1, 0.0))
    assert_same_rows(
        accepted_df.select("idpol", "claim_amount_capped", "age_band"),
        [(1, 16_793.70, "3_35-44"), (2, 5.0, None)],
    )
    assert_same_rows(
        job.quarantined(), [(1, None, "unvalued"), (1, 0.0, "not_positive")]
    )


def test_mart_includes_exposure_before_claims_arrive(spark, warehouse):
    job = claims.BurningCost(warehouse, book(spark, [policy(1, exposure=0.5)]))
    assert collect_rows(job.read()) == [(2018, "3_35-44", 1, 0.5, 0.0, 0.0, None)]
    assert collect_rows(deliver(job, (1, 5.0), (1, 5.0))) == [
        (2018, "3_35-44", 1, 0.5, 10.0, 20.0, 1.0)
    ]


def test_policy_losses_reflect_claim_reassignment_and_withdrawal(spark, warehouse):
    job = valuations.PolicyLosses(warehouse, book(spark, []))
    assert collect_rows(deliver(job, valuation(1, 9, 1, 100.0))) == [
        (1, 1, 100.0, 100.0)
    ]
    reassigned_df = deliver(
        job, valuation(2, 9, 3, 20_000.0, idpol=2), valuation(3, 9, 2, 7.0)
    )
    assert collect_rows(reassigned_df) == [(2, 1, 20_000.0, 16_793.70)]
    assert deliver(job, valuation(4, 9, 4, 0.0, idpol=2)).isEmpty()


def test_large_loss_alert_is_emitted_once_per_claim(spark, warehouse):
    job = valuations.LargeLossAlerts(warehouse, book(spark, [policy(1)]))
    initial_alerts = collect_rows(
        deliver(job, valuation(1, 9, 1, 16_793.70), valuation(2, 9, 2, 17_000.0))
    )
    assert [row[3:] for row in initial_alerts] == [(17_000.0, "Northmoor", "3_35-44")]
    assert collect_rows(deliver(job, valuation(3, 9, 3, 90_000.0))) == initial_alerts
    assert spark.read.parquet(warehouse.folder(f"{job.name}/alerts/changes")).isEmpty()


def test_unvalued_claim_becomes_overdue_and_is_cleared_by_late_record(spark, warehouse):
    job = valuations.UnvaluedClaims(warehouse, book(spark, []))
    assert deliver(job, valuation(1, 9, 0, None), valuation(2, 8, 720, 5.0)).isEmpty()
    assert collect_rows(deliver(job, valuation(3, 8, 721, 5.0)).select("claim_id")) == [
        (9,)
    ]
    assert deliver(job, valuation(4, 9, 720, 0.0)).isEmpty()
