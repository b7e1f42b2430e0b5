"""Test that large books are processed without unnecessary shuffles, sorts or materialization."""

import math
import re
from itertools import product
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ratewright import Book
from ratewright.jobs import feeds
from ratewright.jobs.history import PolicyHistory
from ratewright.operators import dedup, skew
from ratewright.plans.catalog import PLANS
from ratewright.sources.batches import KeyedTable
from ratewright.sources.tables import create_small_table
from tests.compare import (
    FORCE_SHUFFLE_CONF,
    assert_matches_reference_sql,
    assert_same_rows,
    settings,
)
from tests.samples import book, change, ids_for_year, policy, table
from tests.work import (
    get_physical_plan,
    recorded_plans,
    count_shuffled_rows,
    rows_sorted,
)


@pytest.fixture(autouse=True)
def spread_out(spark):
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


def capture_build_plans(spark, book_dir: str, plan_name: str) -> list[str]:
    with recorded_plans() as pop_plans:
        PLANS[plan_name](spark, book_dir)
        return pop_plans()


def shuffles_materialized_book(plans: list[str]) -> bool:
    return any(
        re.search(r"rangepartitioning\(idpol.*\n.*ExistingRDD", plan) for plan in plans
    )


def test_large_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(skew, "broadcast_if_few", lambda keys, *limit: keys)
    keyed_table = KeyedTable(warehouse, "keyed", "id bigint, value int", ["id"])
    updates_df = spark.range(0, 20_000, 100).withColumn("value", lit(1))
    keyed_table.upsert(0, spark.range(20_000).withColumn("value", lit(0)))
    keyed_table.upsert(1, updates_df)
    assert_same_rows(keyed_table.rows_for(updates_df), updates_df)
    assert_same_rows(
        keyed_table.read(), [(n, int(n % 100 == 0)) for n in range(20_000)]
    )
    assert (
        count_shuffled_rows(
            skew.semi_join(keyed_table.read(before=1), updates_df.select("id"))
        )
        < 2_000
    )
    assert count_shuffled_rows(keyed_table.read()) < 2_000


@pytest.mark.parametrize("words", [1, 50])
def test_semi_and_anti_joins_are_exact_with_saturated_prefilter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", words)
    pairs = [
        (key, name) for key in (None, *range(-50, 50)) for name in (None, "a", "b")
    ]
    df = create_small_table(spark, pairs * 2, "key bigint, name string")
    keys_df = create_small_table(spark, pairs[::4] * 2, "key int, name string")
    assert_same_rows(
        skew.semi_join(df, keys_df), df.join(keys_df, keys_df.columns, "left_semi")
    )
    assert_same_rows(
        skew.anti_join(df, keys_df), df.join(keys_df, keys_df.columns, "left_anti")
    )


def test_hot_and_regular_policies_have_same_validity_periods(spark, warehouse):
    policy_ids = ids_for_year(2019, 2)
    sample_book = book(spark, [policy(n) for n in policy_ids])
    history = PolicyHistory(warehouse, sample_book.regions, min_hot_rows=10)
    history.start_from(sample_book.policies())
    noop_changes = [
        change(100 + hour, policy_ids[0], hour, drivage=41) for hour in range(10, 20)
    ]
    initial_changes, late_changes = [], []
    for n in policy_ids:
        initial_changes += [change(10 + n, n, 5), change(20 + n, n, 7, "cancel")]
        initial_changes += [change(30 + n, n, 9, drivage=41)]
        late_changes += [change(40 + n, n, 3, drivage=30), change(n, n, 9, drivage=99)]
    for batch in (initial_changes + noop_changes, late_changes + initial_changes):
        history.apply(table(spark, "policy_feed", batch))
    hot_df, regular_df = (
        history.read().filter(col("idpol") == n).drop("idpol") for n in policy_ids
    )
    assert_same_rows(hot_df, regular_df)
    assert [row.driv_age for row in hot_df.orderBy("valid_from").collect()] == [
        40,
        30,
        40,
        41,
    ]


def test_policy_history_does_not_shuffle_materialized_book(spark, small_book):
    assert not shuffles_materialized_book(
        capture_build_plans(spark, small_book, "policy_history")
    )


def test_vintages_write_state_without_extra_shuffle(spark, small_book):
    plans = capture_build_plans(spark, small_book, "mart_vintages")
    assert not shuffles_materialized_book(plans)
    assert "max(struct(data_vintage" not in "".join(plans)


def test_initial_mart_load_joins_only_policies_with_claims(
    spark, warehouse, small_book
):
    sample_book = Book.open(spark, small_book)
    mart = feeds.IncrementalMart(warehouse, sample_book.regions)
    with mock.patch.object(
        feeds, "policy_base", wraps=feeds.policy_base
    ) as policy_base_spy:
        mart.start_from(sample_book)
    assert (
        policy_base_spy.call_args.args[0].count()
        == sample_book.base().filter("has_claim = 1").count()
    )
    assert_same_rows(mart.read(), sample_book.mart("mart_heatmap"))


def test_policy_upsert_reuses_range_partitioning_from_staging(spark, small_book):
    plans = capture_build_plans(spark, small_book, "policy_feed_upsert")
    assert "rangepartitioning(idpol" in plans[0] and not shuffles_materialized_book(
        plans
    )


@pytest.mark.parametrize("in_ranges", [False, True])
def test_dedup_sorts_only_bounded_partitions_after_shuffle(
    spark, monkeypatch, in_ranges
):
    monkeypatch.setattr(dedup, "_ROWS_PER_TASK", 10_000)
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id div 2 AS key", "string(id) value"
    )
    deduped_df = dedup.deduplicate_by_key(df, "key", in_ranges)
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(deduped_df).split(
        "Exchange"
    )
    assert "Sort" in post_shuffle_plan and "Sort" not in pre_shuffle_plan
    partition_sizes = [
        size for _, size in deduped_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize(
    ("size", "fewest", "most"), [(300_000, 200, 200), (2_000_000, 1800, 2200)]
)
def test_dedup_caps_partition_count_only_for_moderate_inputs(
    spark, monkeypatch, size, fewest, most
):
    monkeypatch.setattr(dedup, "_ROWS_PER_TASK", 1_000)
    deduped_df = dedup.deduplicate_by_key(
        spark.range(size).selectExpr("id AS key", "id"), "key"
    )
    [num_partitions] = re.findall(
        r"hashpartitioning\(key#\w+, (\d+)\)", get_physical_plan(deduped_df)
    )
    assert fewest <= int(num_partitions) <= most


@pytest.mark.parametrize("hot", [-1, None])
def test_dedup_reduces_hot_key_before_shuffle(spark, hot):
    key_col = when(col("id") < 100, col("id")).otherwise(hot).alias("key")
    deduped_df = dedup.deduplicate_by_key(
        spark.range(100_000).select(key_col, "id"), "key"
    )
    assert_same_rows(deduped_df, [(hot, 100), *((n, n) for n in range(100))])
    assert count_shuffled_rows(deduped_df) < 1_000


@pytest.mark.parametrize(("hot", "versions"), [(-1, 100_000), (None, 100_000), (-1, 1)])
def test_dedup_avoids_full_sort_of_single_key_partition(
    spark, monkeypatch, hot, versions
):
    monkeypatch.setattr(dedup, "_ROWS_PER_TASK", 5_000)
    key_col = lit(hot).cast("long").alias("key")
    value_col = (col("id") % versions).alias("value")
    df = spark.range(100_000, numPartitions=1).select(key_col, value_col)
    df_class = type(df)
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        deduped_df = dedup.deduplicate_by_key(df, "key")
    assert_same_rows(deduped_df, [(hot, 0)])
    checkpointed_dfs = [call.args[0] for call in checkpoint_spy.call_args_list]
    assert sum(map(rows_sorted, [*checkpointed_dfs, deduped_df])) < 6_000


@pytest.mark.parametrize("in_ranges", [False, True])
def test_dedup_keeps_minimum_row_per_hot_key_even_if_rare(
    spark, monkeypatch, in_ranges
):
    monkeypatch.setattr(dedup, "_ROWS_PER_TASK", 5_000)
    schema = "key bigint, share double, age int, name string"
    versions = product(
        [None, 0, 1], [None, math.nan, -math.inf], [None, 2**31 - 1], [None, "b"]
    )
    duplicates_df = (
        create_small_table(spark, versions, schema)
        .crossJoin(spark.range(3_000))
        .drop("id")
    )
    rare_rows = [
        (None, None, 2**31 - 1, "a"),
        (0, 0.5, None, None),
        (2, None, None, None),
    ]
    deduped_df = dedup.deduplicate_by_key(
        duplicates_df.union(create_small_table(spark, rare_rows, schema)),
        "key",
        in_ranges,
    )
    assert_same_rows(deduped_df, [*rare_rows, (1, None, 2**31 - 1, "b")])


@pytest.mark.parametrize("in_ranges", [False, True])
def test_staging_large_book_shuffles_once_without_presorting(
    spark, hostile_book, monkeypatch, in_ranges
):
    monkeypatch.setattr(dedup, "_SMALL_BYTES", 0)
    staged_df = Book.open(spark, hostile_book).policies(in_ranges=in_ranges)
    _, pre_shuffle_plan = re.split(
        r"Exchange \w+partitioning\(idpol", get_physical_plan(staged_df)
    )
    assert "Sort" not in pre_shuffle_plan
    assert_matches_reference_sql(staged_df, hostile_book, "stage_policies")


def test_large_loss_alerts_reuse_range_partitioning_from_staging(spark, small_book):
    plans = capture_build_plans(spark, small_book, "stream_large_loss_alerts")
    assert "rangepartitioning(idpol" in plans[0] and not shuffles_materialized_book(
        plans
    )
