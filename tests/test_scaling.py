"""Test skew-safe operators against naive implementations and check their physical plans."""

import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, count_if, lit, spark_partition_id, when

from ratewright import Book
from ratewright.operators import dedup, skew
from ratewright.operators.ordering import KeyOrderedTable, running_totals
from ratewright.operators.quantiles import describe
from ratewright.plans.catalog import PLANS
from ratewright.sources import tables
from ratewright.sources.tables import create_small_table
from tests.compare import FORCE_SHUFFLE_CONF, assert_same_rows, collect_rows, settings
from tests.work import recorded_plans

HOT_KEY = 7


@pytest.fixture(autouse=True)
def spread_out(spark):
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Skewed data with extreme keys, duplicates, nulls and a hot key on a third of the rows."""
    rng = random.Random(3)
    keys = [HOT_KEY] * 20 + [
        None,
        -(2**63),
        -900,
        0,
        2**63 - 1,
        2**63 - 2,
        *range(1000, 1034),
    ]
    rows = [(rng.choice(keys), rng.choice([None, *range(6)])) for _ in range(600)]
    return create_small_table(spark, rows, "key bigint, value int")


def physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_find_hot_keys_respects_row_threshold(skewed):
    assert skew.find_hot_keys(skewed, "key", min_rows=100) == [HOT_KEY]
    assert skew.find_hot_keys(skewed, "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", [[HOT_KEY, 0, 1001, None], [0, 1001]])
def test_skew_lookup_join_matches_plain_join(spark, skewed, how, known):
    lookup_df = create_small_table(
        spark, [(key, str(key)) for key in known], "key bigint, name string"
    )
    joined_df = skew.skew_lookup_join(skewed, lookup_df, "key", how, min_hot_rows=100)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_skew_lookup_join_spreads_hot_key_across_partitions(spark):
    key_col = when(col("id") % 3 == 0, HOT_KEY).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=6).select(key_col)
    joined_df = skew.skew_lookup_join(
        df, spark.range(60_000).toDF("key"), "key", "left"
    )
    hot_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == HOT_KEY)
    )
    assert max(count for _, count in hot_counts_df.collect()) < 20_000 / 5


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_keys_are_broadcast_only_within_limit(spark, skewed, capsys, limit, broadcast):
    keys_df = skew.broadcast_if_few(
        create_small_table(spark, [(0,), (HOT_KEY,)], "key bigint"), limit
    )
    matched_df = skewed.join(keys_df, "key", "left_semi")
    assert ("Broadcast" in physical_plan(matched_df, capsys)) == broadcast
    assert_same_rows(matched_df, skewed.filter(col("key").isin(0, HOT_KEY)))


def test_large_lookup_table_is_not_broadcast(spark, hostile_book, capsys, monkeypatch):
    expected_df = Book.open(spark, hostile_book).policies()
    assert "Broadcast" in physical_plan(expected_df, capsys)
    monkeypatch.setattr(tables, "MAX_BROADCAST_LOOKUP_BYTES", 0)
    shuffled_df = Book.open(spark, hostile_book).policies()
    assert "Broadcast" not in physical_plan(shuffled_df, capsys)
    assert_same_rows(shuffled_df, expected_df)


@pytest.mark.parametrize("min_hot_rows", [1, 100, 10_000])
def test_flag_first_per_key_matches_dedup_at_any_hot_key_threshold(
    skewed, min_hot_rows
):
    flagged_df = dedup.flag_first_per_key(skewed, "key", min_hot_rows)
    assert_same_rows(flagged_df.drop("chosen"), skewed)
    assert_same_rows(
        flagged_df.filter("chosen").drop("chosen"),
        dedup.deduplicate_by_key(skewed, "key"),
    )


@pytest.mark.parametrize("copies", [1, 10_001, 25_000])
def test_duplicates_are_numbered_consecutively(spark, copies):
    df = spark.range(copies).select(lit(HOT_KEY).alias("key"))
    assert_same_rows(
        dedup.number_duplicates(df), [(HOT_KEY, n + 1) for n in range(copies)]
    )


def test_running_totals_span_partitions_within_groups(spark):
    rows = [
        (group, position, position % 7)
        for group in (None, "a", "b")
        for position in range(50)
    ]
    df = create_small_table(spark, rows, "grp string, place int, amount int")
    totals_df = running_totals(df, [asc("place")], {"sum": col("amount")}, by=["grp"])
    cumulative_sums = list(accumulate(position % 7 for position in range(50)))
    assert_same_rows(
        totals_df,
        [(*row, cumulative_sums[row[1]], cumulative_sums[-1]) for row in rows],
    )


@pytest.mark.parametrize(
    ("offset", "count"),
    [(0, 5), (100, 30), (200, 390), (590, 50), (598, 1), (600, 5), (3, 0)],
)
def test_slice_matches_global_sort(skewed, offset, count):
    sorted_rows = sorted(
        collect_rows(skewed), key=lambda row: [(v is None, v or 0) for v in row]
    )
    expected = [(*row, position) for position, row in enumerate(sorted_rows)][
        offset : offset + count
    ]
    assert_same_rows(KeyOrderedTable(skewed, "key").slice(offset, count), expected)


def test_slice_with_large_ids_ranks_only_nearby_rows(spark):
    first_id = 4_000_000_000_000
    ordered_table = KeyOrderedTable(
        spark.range(first_id, first_id + 100_000).toDF("key"), "key"
    )
    assert (
        sum(bucket.size for _, bucket in ordered_table.buckets_around(60_000, 50)) < 200
    )
    assert_same_rows(
        ordered_table.slice(60_000, 50),
        [(first_id + n, n) for n in range(60_000, 60_050)],
    )


def capture_executed_plan_text(spark, book_dir: str, plan_name: str) -> str:
    with recorded_plans() as pop_plans:
        PLANS[plan_name](spark, book_dir).collect()
        return "".join(pop_plans())


@pytest.mark.parametrize(
    ("name", "needs_claims"),
    [
        ("model_test_suite", True),
        ("quality_gate", True),
        ("check_row_count", False),
        ("check_null_rate", False),
        ("check_partition_balance", False),
    ],
)
def test_checks_scan_and_shuffle_policies_once(spark, small_book, name, needs_claims):
    plan_text = capture_executed_plan_text(spark, small_book, name)
    assert len(re.findall(r"FileScan parquet \[idpol#\d+L,claimnb", plan_text)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(idpol", plan_text))
        == 1 + needs_claims
    )
    assert ("claimamount" in plan_text) == needs_claims


def test_rejected_policies_scans_raw_policies_three_times(spark, small_book):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            capture_executed_plan_text(spark, small_book, "rejected_policies").count(
                "raw_policies.parquet"
            )
            == 3
        )


def test_quantiles_match_numpy(skewed):
    probabilities = {"low": 0.0, "third": 0.333, "p95": 0.95, "top": 1.0}
    summary_df = describe(
        skewed, col("value").cast("double"), probabilities, by=["key"]
    )
    rows, expected = collect_rows(skewed), []
    for key, row_count in Counter(key for key, _ in rows).items():
        values = [float(value) for k, value in rows if k == key and value is not None]
        quantiles = np.quantile(values, list(probabilities.values())).tolist()
        expected.append(
            (key, row_count, sum(values) / len(values), *quantiles, max(values))
        )
    assert_same_rows(summary_df, expected)


def test_mart_shuffles_each_table_once_and_prunes_unused_columns(
    spark, small_book, capsys
):
    plan = physical_plan(Book.open(spark, small_book).mart("mart_heatmap"), capsys)
    assert len(re.findall(r"Exchange hashpartitioning\(idpol", plan)) == 2
    assert (
        re.search(r"partial_(min|max)", plan) and "GreaterThan(claimamount,0.0)" in plan
    )
    assert not re.search("region|vehbrand|bonusmalus|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["fine_cell_pareto", "segment_severity_quantiles", "policy_base"]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, hostile_book, name):
    result_df = PLANS[name](spark, hostile_book)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)
