"""Tests for staging, claim capping and the policy-loss join, using hand-written rows."""

import itertools

from ratewright.operators import cleaning
from ratewright.sources.tables import FRENCH_REGIONS, region_lookup, create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import INF, NAN, book, ids_for_year, policy, table


def test_filters_out_invalid_ages_and_exposures(spark):
    age_rows = [
        policy(n, drivage=age) for n, age in enumerate([17, 18, 100, 101, None])
    ]
    exposure_rows = [
        policy(n, exposure=e)
        for n, e in enumerate([0.0, 0.01, 1.0, 1.01, None, NAN], 10)
    ]
    assert_same_rows(
        book(spark, age_rows + exposure_rows).policies("idpol"), zip([1, 2, 11, 12])
    )


def test_deduplication_keeps_lowest_sorting_row_regardless_of_input_order(spark):
    versions = [
        policy(1, claimnb=None, drivage=20),
        policy(1, exposure=-INF, drivage=21),
        policy(1, area=None, drivage=22),
        policy(1, area="a", drivage=22),
        policy(1, area="Z", drivage=22),
    ]
    orderings = enumerate(itertools.permutations(versions))
    rows = [(idpol, *row[1:]) for idpol, ordering in orderings for row in ordering]
    staged_df = book(spark, rows).policies("driv_age", "area")
    assert collect_rows(staged_df.groupBy("driv_age", "area").count()) == [
        (22, "Z", 120)
    ]


def test_policy_is_dropped_when_deduplication_keeps_invalid_row(spark):
    rows = [policy(1, drivage=40), policy(1, drivage=-5)]
    assert book(spark, rows).policies().isEmpty()
    rejected_df = cleaning.rejected_policies(table(spark, "raw_policies", rows))
    assert_same_rows(
        rejected_df.select("drivage", "reason"), [(40, "duplicate"), (-5, "bad_age")]
    )


def test_regions_are_normalized_for_case_and_spaces_only(spark):
    expected_by_input = {
        "  northmoor ": "Northmoor",
        "COTE-D'AMBRE": "Cote-D'Ambre",
        "\tNorthmoor ": "\tNorthmoor",
        " Atlantis": "Atlantis",
        None: None,
    }
    rows = [
        policy(n, region=raw_region) for n, raw_region in enumerate(expected_by_input)
    ]
    assert_same_rows(
        book(spark, rows).policies("region"), enumerate(expected_by_input.values())
    )


def test_default_lookup_covers_french_regions(spark):
    uppercase_df = create_small_table(
        spark, [(name.upper(),) for name in FRENCH_REGIONS], "region string"
    )
    canonical_df = cleaning.canonicalize_region(uppercase_df, region_lookup(spark))
    assert_same_rows(canonical_df, zip(FRENCH_REGIONS))


def test_conform_policies_normalizes_column_names_and_types(spark):
    source_schema = "IDpol double, DrivAge double, VehBrand string"
    conformed_df = cleaning.conform_policies(
        create_small_table(spark, [(7.0, 29.5, " B2 ")], source_schema)
    )
    assert conformed_df.dtypes == [
        ("idpol", "bigint"),
        ("driv_age", "int"),
        ("veh_brand", "string"),
    ]
    assert collect_rows(conformed_df) == [(7, 30, "B2")]


def test_keeps_duplicate_claims_and_rejects_invalid_amounts(spark):
    claims = [(1, amount) for amount in (None, NAN, INF, -1.0, 0.0, 0.01, 5.0, 5.0)]
    sample_book = book(spark, [], claims)
    assert_same_rows(sample_book.claims(), claims[5:])
    reason_counts_df = (
        cleaning.rejected_claims(sample_book.raw_claims).groupBy("reason").count()
    )
    assert_same_rows(reason_counts_df, [("unvalued", 3), ("not_positive", 2)])


def test_cap_applies_per_claim_not_per_policy(spark):
    claims = [(1, 10_000.0), (1, 10_000.0), (1, 50_000.0)]
    assert collect_rows(book(spark, [], claims).policy_losses()) == [
        (1, 3, 70_000.0, 36_793.70)
    ]


def test_base_has_one_row_per_policy_and_excludes_orphan_claims(spark):
    claims = [(1, 10.0), (1, 20.0), (9, 99.0), (None, 99.0)]
    base_df = book(
        spark, [policy(1), policy(1), policy(2), policy(None)], claims
    ).base()
    metrics_df = base_df.select("idpol", "claim_count", "policy_loss_raw", "has_claim")
    assert_same_rows(metrics_df, [(1, 2, 30.0, 1), (2, 0, 0.0, 0), (None, 0, 0.0, 0)])


def test_base_can_be_filtered_by_year(spark):
    sample_book = book(
        spark, [policy(n) for n in ids_for_year(2017, 2) + ids_for_year(2018, 3)]
    )
    assert_same_rows(
        sample_book.base(year=2018).select("idpol"), zip(ids_for_year(2018, 3))
    )
