"""Tests for incremental feed tables, covering late-arriving records, replays and interruptions."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from ratewright import Book
from ratewright.jobs.feeds import ClaimTable, IncrementalMart, PolicyTable
from ratewright.jobs.history import PolicyHistory
from ratewright.jobs.monitoring import DeliveryMonitor
from ratewright.jobs.vintages import GATE_REPORTS, MartVintages
from ratewright.sources.archive import read_delivery_batches
from ratewright.sources.batches import BatchTable, KeyedTable
from ratewright.sources.tables import create_small_table
from tests.compare import assert_matches_reference_sql, assert_same_rows, collect_rows
from tests.samples import START, book, change, ids_for_year, policy, table, valuation
from tests.stops import get_file_mtimes, stop_at
from tests.work import count_scanned_rows

KEY_VALUE_SCHEMA = "key int, value string"


def make_out_of_order_batches(spark, data_dir: str, feed_name: str) -> list:
    """Split a feed into three batches and return them out of order, with one replayed."""
    first, second, third = read_delivery_batches(spark, data_dir, feed_name, batches=3)
    return [third, first, second, first]


def test_batch_without_success_marker_is_ignored(spark, warehouse):
    batch_table = BatchTable(warehouse, "log", KEY_VALUE_SCHEMA)
    batch_table.write(0, create_small_table(spark, [(1, "whole")], KEY_VALUE_SCHEMA))
    writer = create_small_table(spark, [(2, "half")], KEY_VALUE_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(warehouse.folder("log/batch=1"))
    assert (batch_table.last_number(), collect_rows(batch_table.read_all())) == (
        0,
        [(1, "whole")],
    )


def test_keyed_table_upserts_match_dict_across_snapshots(spark, warehouse):
    keyed_table = KeyedTable(
        warehouse, "keyed", KEY_VALUE_SCHEMA, ["key"], max_changes=2
    )
    expected = {}
    for batch_id in range(6):
        previous_state = dict(expected)
        batch = {batch_id % 2: f"a{batch_id}", batch_id + 1: f"b{batch_id}"}
        keyed_table.upsert(
            batch_id,
            create_small_table(
                spark, [(99, "from a stopped attempt")], KEY_VALUE_SCHEMA
            ),
        )
        keyed_table.upsert(
            batch_id, create_small_table(spark, batch.items(), KEY_VALUE_SCHEMA)
        )
        expected |= batch
        assert_same_rows(keyed_table.read(), expected.items())
        assert_same_rows(keyed_table.read(before=batch_id), previous_state.items())
    assert BatchTable(warehouse, "keyed/snapshots", KEY_VALUE_SCHEMA).numbers() == [
        0,
        3,
    ]


def test_small_lookups_and_upserts_avoid_full_scan_and_rewrite(spark, warehouse):
    row_count = 1_000_000
    keyed_table = KeyedTable(
        warehouse, "keyed", KEY_VALUE_SCHEMA, ["key"], max_changes=1
    )
    unsorted_df = spark.range(row_count).selectExpr(
        f"int(id * 7919 % {row_count}) AS key", "string(id) value"
    )
    keyed_table.upsert(0, unsorted_df)
    snapshot_mtimes = get_file_mtimes(warehouse.root, "snapshots")
    initial_bytes = warehouse.files.size(warehouse.root)

    expected = {}
    for batch_id in range(1, 8):
        batch = {
            key + batch_id % 3: f"batch {batch_id}"
            for key in range(0, row_count, row_count // 10)
        }
        keyed_table.upsert(
            batch_id,
            create_small_table(spark, batch.items(), KEY_VALUE_SCHEMA).coalesce(1),
        )
        expected |= batch
    matched_df = keyed_table.rows_for(
        create_small_table(spark, expected.items(), KEY_VALUE_SCHEMA)
    )
    assert_same_rows(matched_df, expected.items())
    assert_same_rows(keyed_table.read().filter("value LIKE 'batch%'"), expected.items())
    assert keyed_table.read().count() == row_count

    assert len(expected) <= count_scanned_rows(matched_df) < row_count / 25
    assert warehouse.files.size(warehouse.root) < 1.01 * initial_bytes
    assert get_file_mtimes(warehouse.root, "snapshots") == snapshot_mtimes


def test_late_change_does_not_override_newer_update_or_cancellation(spark, warehouse):
    sample_book = book(spark, [policy(1), policy(2), policy(3)])
    policy_table = PolicyTable(warehouse, sample_book.regions)
    policy_table.start_from(sample_book.policies())
    snapshot_mtimes = get_file_mtimes(warehouse.root, "snapshots")
    newer = [
        change(1, 1, 9, "cancel"),
        change(2, 2, 9, drivage=50),
        change(3, 8, 9, "cancel"),
    ]
    older = [
        change(4, 1, 5),
        change(5, 2, 5, drivage=30),
        change(6, 8, 5),
        change(7, 9, 5),
    ]
    invalid = [
        change(8, 3, 9, drivage=999),
        change(9, None, 9),
        change(10, 3, 9, "merge"),
    ]
    for batch in (newer + invalid, older + invalid):
        policy_table.apply(table(spark, "policy_feed", batch))

    assert_same_rows(
        policy_table.read().select("idpol", "driv_age"), [(2, 50), (3, 40), (9, 40)]
    )
    expected_reasons = [
        (8, "bad_age"),
        (9, "no_policy_id"),
        (10, "unknown_change_type"),
    ]
    assert_same_rows(
        policy_table.quarantined().select("record_id", "reason"), expected_reasons
    )
    assert get_file_mtimes(warehouse.root, "snapshots") == snapshot_mtimes


def test_policy_table_must_be_initialized_exactly_once(spark, warehouse):
    sample_book = book(spark, [policy(1)])
    policy_table = PolicyTable(warehouse, sample_book.regions)
    batch = [change(1, 1, 0)]
    with pytest.raises(ValueError, match="must be started"):
        policy_table.apply(table(spark, "policy_feed", batch))
    policy_table.start_from(sample_book.policies())
    policy_table.apply(table(spark, "policy_feed", batch))
    with pytest.raises(ValueError, match="already"):
        policy_table.start_from(sample_book.policies())


def test_policy_upserts_are_independent_of_batch_order(spark, warehouse, hostile_book):
    source_book = Book.open(spark, hostile_book)
    PolicyTable(warehouse, source_book.regions).start_from(source_book.policies())
    for batch_df in make_out_of_order_batches(spark, hostile_book, "policy_feed"):
        PolicyTable(warehouse, source_book.regions).apply(batch_df)
    actual_df = PolicyTable(warehouse, source_book.regions).read()
    assert_matches_reference_sql(actual_df, hostile_book, "policy_feed_upsert")


def test_claim_upserts_are_independent_of_batch_order(spark, warehouse, hostile_book):
    for batch_df in make_out_of_order_batches(spark, hostile_book, "claim_feed"):
        ClaimTable(warehouse).apply(batch_df)
    assert_matches_reference_sql(
        ClaimTable(warehouse).read(), hostile_book, "claim_feed_upsert"
    )


def test_policy_update_moves_losses_to_new_mart_cell(spark, warehouse):
    updated_id, cancelled_id, inserted_id = ids_for_year(2019, 3)
    claims = [(updated_id, 100.0), (cancelled_id, 200.0), (inserted_id, 300.0)]
    sample_book = book(
        spark, [policy(updated_id), policy(cancelled_id, drivage=80)], claims
    )
    mart = IncrementalMart(warehouse, sample_book.regions, "mart_by_age")
    mart.start_from(sample_book)
    records = [
        change(1, updated_id, 0, drivage=20),
        change(2, cancelled_id, 0, "cancel"),
        change(3, inserted_id, 0),
    ]
    mart.apply(table(spark, "policy_feed", records))
    assert sorted(collect_rows(mart.read())) == [
        (2019, "1_18-24", 1, 1.0, 100.0, 100.0, 0.5),
        (2019, "3_35-44", 1, 1.0, 300.0, 300.0, 1.5),
    ]


def test_incremental_mart_is_idempotent_across_retries_and_replays(
    spark, warehouse, hostile_book
):
    source_book = Book.open(spark, hostile_book)
    mart = IncrementalMart(warehouse, source_book.regions)
    mart.start_from(source_book)
    for batch_index, batch_df in enumerate(
        make_out_of_order_batches(spark, hostile_book, "policy_feed")
    ):
        if batch_index == 1:
            with stop_at(DataFrameWriter, "parquet", "/mart/"):
                mart.apply(batch_df)
        mart.apply(batch_df)
    assert_matches_reference_sql(mart.read(), hostile_book, "incremental_mart_refresh")


def test_volume_drift_uses_stored_counts_from_previous_deliveries(
    spark, warehouse, hostile_book
):
    monitor = DeliveryMonitor(warehouse, Book.open(spark, hostile_book).regions)
    for batch_df in make_out_of_order_batches(spark, hostile_book, "policy_feed"):
        monitor.record(batch_df)
    assert_matches_reference_sql(monitor.drift(), hostile_book, "delivery_volume_drift")


def test_late_change_corrects_history_validity_periods(spark, warehouse):
    def to_timestamp(hour: int | None):
        return hour and START + timedelta(hours=hour)

    sample_book = book(spark, [policy(1), policy(None)])
    history = PolicyHistory(warehouse, sample_book.regions)
    history.start_from(sample_book.policies())
    initial_changes = [
        change(1, 1, 5),
        change(2, 1, 7, "cancel"),
        change(3, 1, 9, drivage=41),
    ]
    late_changes = [
        change(4, 1, 3, drivage=30),
        change(0, 1, 9, drivage=99),
        change(5, 2, 3, "cancel"),
    ]
    for batch in (initial_changes, late_changes + initial_changes):
        history.apply(table(spark, "policy_feed", batch))

    periods = [(None, 3, 40), (3, 5, 30), (5, 7, 40), (9, None, 41)]
    expected = [
        (1, to_timestamp(start), to_timestamp(end), age) for start, end, age in periods
    ]
    assert_same_rows(
        history.read().select("idpol", "valid_from", "valid_to", "driv_age"), expected
    )
    assert (
        history.as_of(to_timestamp(3)).first().driv_age == 30
        and history.as_of(to_timestamp(7)).isEmpty()
    )


def test_vintages_skip_blocked_run_and_recover_from_interruption(spark, warehouse):
    ids = ids_for_year(2019, 10)
    sample_book = book(spark, [policy(n) for n in ids], [(ids[0], 1.0)])
    cancellations = [change(10 + n, n, 24, "cancel") for n in ids[5:]]
    reinstatements = [change(900 + n, n, 48) for n in ids[6:]]
    feeds = (
        table(
            spark,
            "policy_feed",
            [change(1, ids[0], 0), *cancellations, *reinstatements],
        ),
        table(
            spark,
            "claim_feed",
            [valuation(n, 7, 23 + n, 100.0 + n, ids[1]) for n in (0, 1)],
        ),
    )
    day1, day2, day3 = (START.date() + timedelta(days=n) for n in range(3))
    vintages = MartVintages(warehouse, sample_book.regions)
    vintages.start_from(sample_book)

    def read_vintage_totals() -> list[tuple]:
        by_age_df = vintages.read().filter("mart = 'mart_by_age'")
        return sorted(
            collect_rows(
                by_age_df.select("data_vintage", "policy_count", "total_capped_losses")
            )
        )

    assert vintages.catch_up(*feeds, day1) == []
    day1_mtimes = get_file_mtimes(warehouse.root, f"data_vintage={day1}")
    with stop_at(DataFrameWriter, "parquet", "/runs/"):
        vintages.catch_up(*feeds, day3)
    assert read_vintage_totals() == [(day1, 10, 101.0)]

    assert vintages.catch_up(*feeds, day3) == [day2]
    assert vintages.catch_up(*feeds, day3) == []
    assert read_vintage_totals() == [(day1, 10, 101.0), (day3, 9, 102.0)]
    assert warehouse.read(GATE_REPORTS).count() == 12
    assert get_file_mtimes(warehouse.root, f"data_vintage={day1}") == day1_mtimes
