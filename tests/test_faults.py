"""Tests for fault injection against a brute-force reference, and for cleaning the faulty data."""

import pytest

from ratewright import Book
from ratewright.jobs.drills import row_counts_table_name, write_faulty_copy
from ratewright.operators import faults
from ratewright.operators.cleaning import stage_policies
from ratewright.operators.ordering import KeyOrderedTable
from ratewright.plans import faults as plans
from ratewright.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import book, policy, table, write_tables

REGION, BRAND, AGE, EXPOSURE = 11, 7, 5, 2
FAULT_RULES = [
    (REGION, str.lower, 100, 200),
    (REGION, str.upper, 300, 150),
    (REGION, "  {}  ".format, 450, 100),
    (BRAND, "{} ".format, 550, 100),
    (AGE, 999, 1500, 10),
    (AGE, -5, 1510, 10),
    (EXPOSURE, -0.5, 3000, 5),
    (EXPOSURE, 999.0, 3005, 5),
]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def expected_corrupted_rows(rows: list[tuple]) -> list[list]:
    sorted_rows = [list(row) for row in sort_rows(rows)]
    for col_index, replacement, offset, count in FAULT_RULES:
        target_ids = {row[0] for row in sorted_rows[offset : offset + count]} - {None}
        for row in (row for row in sorted_rows if row[0] in target_ids):
            if not callable(replacement):
                row[col_index] = replacement
            elif row[col_index] is not None:
                row[col_index] = replacement(row[col_index])
    return sorted_rows


@pytest.mark.parametrize(
    "plan", [plans.inject_policy_faults, plans.inject_value_faults]
)
def test_policy_faults_match_brute_force_reference(spark, small_book, plan):
    source_rows = collect_rows(read_table(spark, small_book, "raw_policies"))
    assert_same_rows(plan(spark, small_book), expected_corrupted_rows(source_rows))


def test_faults_apply_in_order_to_id_spanning_multiple_slices(spark):
    rows = [policy(5, region="Côte")] * 1505 + [
        policy(6, region=None, drivage=None)
    ] * 10
    rows += [policy(None)] * 2000
    faulty_df = faults.faulty_policies(table(spark, "raw_policies", rows))
    assert_same_rows(faulty_df, expected_corrupted_rows(rows))
    assert policy(5, region="  CÔTE  ", vehbrand="B1 ", drivage=999) in collect_rows(
        faulty_df
    )


def test_injected_duplicates_are_exact_copies_from_fixed_offset(spark):
    template_df = table(spark, "raw_policies", [policy(0)])
    source_df = template_df.selectExpr(
        "explode(sequence(0L, 300019L)) AS idpol", *template_df.columns[1:]
    )
    duplicates_df = (
        faults.faulty_policies(source_df)
        .groupBy(*source_df.columns)
        .count()
        .filter("count > 1")
    )
    assert_same_rows(duplicates_df, [(*policy(n), 2) for n in range(300_000, 300_020)])


def test_large_table_gets_fifty_duplicates_reflected_in_row_counts(spark, tmp_path):
    row_count = 300_100
    tables = {
        "raw_policies": [policy(n) for n in range(row_count)],
        "raw_claims": [(1, 5.0)],
    }
    data_dir = write_tables(tmp_path, tables)
    faulty_df = plans.inject_duplicates(spark, data_dir)
    duplicates_df = faulty_df.groupBy(*faulty_df.columns).count().filter("count > 1")
    assert_same_rows(duplicates_df, [(*policy(n), 2) for n in range(300_000, 300_050)])
    assert faulty_df.count() == row_count + 50
    assert collect_rows(plans.table_row_counts(spark, data_dir)) == [
        ("raw_claims", 1),
        ("raw_claims_faulty", 1),
        ("raw_policies", row_count),
        ("raw_policies_faulty", row_count + 50),
    ]


def test_no_duplicates_are_injected_when_offset_exceeds_row_count(spark, small_book):
    source_df = Book.open(spark, small_book).raw_policies
    assert_same_rows(plans.inject_duplicates(spark, small_book), source_df)


def test_ordered_slice_matches_middle_page_of_full_sort(spark, small_book):
    sorted_rows = sort_rows(collect_rows(read_table(spark, small_book, "raw_policies")))
    indexed_rows = [(*row, position) for position, row in enumerate(sorted_rows)]
    assert_same_rows(
        plans.ordered_slice(spark, small_book),
        indexed_rows[len(sorted_rows) // 2 :][:50],
    )


@pytest.mark.parametrize("plan", [plans.inject_claim_faults, plans.inject_null_claims])
def test_all_claim_amounts_are_nulled_for_lowest_policy_ids(spark, hostile_book, plan):
    claims = collect_rows(read_table(spark, hostile_book, "raw_claims"))
    target_ids = set(sorted(idpol for idpol, _ in claims if idpol is not None)[:30])
    expected = [
        (idpol, None if idpol in target_ids else amount) for idpol, amount in claims
    ]
    assert_same_rows(plan(spark, hostile_book), expected)


def test_apply_faults_gives_same_result_above_broadcast_threshold(
    spark, hostile_book, monkeypatch
):
    ordered_table = KeyOrderedTable(
        read_table(spark, hostile_book, "raw_claims"), "idpol"
    )
    expected_df = faults.apply_faults(ordered_table, faults.CLAIM_FAULTS)
    monkeypatch.setattr(faults, "MAX_BROADCAST_KEYS", 1)
    assert_same_rows(
        faults.apply_faults(ordered_table, faults.CLAIM_FAULTS), expected_df
    )


def test_cleaning_normalizes_strings_and_drops_out_of_range_rows(spark, warehouse):
    clean_book = book(spark, [policy(n) for n in range(4000)])
    faulty_df = write_faulty_copy(warehouse, "raw_policies", clean_book.raw_policies)
    invalid_predicate = "idpol BETWEEN 1500 AND 1519 OR idpol BETWEEN 3000 AND 3009"
    expected_df = clean_book.policies().filter(f"NOT ({invalid_predicate})")
    assert_same_rows(stage_policies(faulty_df, clean_book.regions), expected_df)
    counts_df = warehouse.read(row_counts_table_name("raw_policies"))
    assert_same_rows(counts_df, [("raw_policies", 4000), ("raw_policies_faulty", 4000)])


def test_row_counts_cover_source_and_faulty_tables(spark, hostile_book):
    expected = [
        (name + suffix, read_table(spark, hostile_book, name).count())
        for name in ("raw_claims", "raw_policies")
        for suffix in ("", "_faulty")
    ]
    assert collect_rows(plans.table_row_counts(spark, hostile_book)) == expected
