"""Test loss development and bonus-malus costs, and validate next year's tariff by repricing."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest

from ratewright import Book
from ratewright.functions.bands import BONUS_MALUS
from ratewright.models import tariff
from ratewright.operators import development, projection, rating
from ratewright.operators.marts import mart_schema
from ratewright.plans import pricing
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import book, ids_for_year, policy, table

SEGMENT = ["region", "age_band"]


def make_claim_feed(spark, *records: tuple[int, date, date, float]):
    """Build a claim feed from (claim ID, loss date, valuation date, amount) tuples."""
    rows = []
    for record_id, (claim_id, loss_date, valued_on, amount) in enumerate(records):
        valued_at = datetime(valued_on.year, valued_on.month, valued_on.day, tzinfo=UTC)
        rows.append(
            (record_id, valued_at, claim_id, valued_at, 1, loss_date, amount, None)
        )
    return table(spark, "claim_feed", rows)


def test_chain_ladder_applies_historical_factors_to_recent_quarters(spark):
    q1 = date(2019, 1, 5)
    q2 = date(2019, 4, 5)
    q3 = date(2019, 7, 5)
    q1_records = [(1, q1, q1, 100.0), (1, q1, q2, 150.0), (1, q1, q3, 180.0)]
    feed_df = make_claim_feed(spark, *q1_records, (2, q2, q3, 50.0), (3, q3, q3, 10.0))
    assert_same_rows(
        development.chain_ladder(development.development_triangle(feed_df)),
        [
            (date(2019, 1, 1), 2, 180.0, 1.0, 180.0),
            (date(2019, 4, 1), 1, 50.0, 1.2, 60.0),
            (date(2019, 7, 1), 0, 10.0, 2.4, 24.0),
        ],
    )


@pytest.mark.parametrize(("fitted", "applied"), [(0.1, 0.1), (0.4, 0.15)])
def test_projection_factors_recover_constant_severity_trend(spark, fitted, applied):
    loss_dates = [date(year, 2, 1) for year in (2017, 2018, 2019)]
    records = (
        (n, day, day, 1000 * (1 + fitted) ** n) for n, day in enumerate(loss_dates)
    )
    feed_df = make_claim_feed(spark, *records)
    expected = [(2020 - n, 1.0, fitted, applied, (1 + applied) ** n) for n in (1, 2, 3)]
    assert_same_rows(tariff.loss_projection_factors(feed_df), expected)


def test_savings_match_manual_calculation(spark):
    costs = zip(BONUS_MALUS.labels(), [79.62, 143.58, 209.15, 630.19])
    rows = [(2019, band, 1, 1.0, cost, cost, 1.0) for band, cost in costs]
    mart = create_small_table(spark, rows, mart_schema("mart_by_bonus_malus"))
    steps_df = projection.path_costs(
        book(spark, [policy(1, bonusmalus=130)]).policies(), mart
    )
    savings = [
        step.bc_vs_entry_eur for step in steps_df.orderBy("claim_free_years").collect()
    ]
    assert savings == [0.0] * 6 + [-421.04] * 6 + [-486.61] * 7 + [-550.57]


def test_path_costs_retain_steps_with_missing_band_cost(spark):
    [loaded_id], [base_id] = ids_for_year(2017, 1), ids_for_year(2019, 1)
    sample = book(
        spark, [policy(loaded_id, bonusmalus=52), policy(base_id)], [(base_id, 80.0)]
    )
    steps_df = projection.path_costs(
        sample.policies(), sample.mart("mart_by_bonus_malus")
    )
    assert_same_rows(
        steps_df.select("idpol", "bm_value", "burning_cost_capped", "bc_vs_entry_eur"),
        [
            (loaded_id, 52, None, None),
            (loaded_id, 50, 80.0, None),
            (base_id, 50, 80.0, 0.0),
        ],
    )


def test_change_limits_redistribute_excess_to_other_segments():
    current = np.array([100.0, 100.0, 100.0])
    proposed = np.array([200.0, 100.0, 100.0])
    premiums = proposed * tariff.change_limit_multipliers(
        current, proposed, np.array([0.1, 0.02, np.inf])
    )
    assert premiums / premiums.sum() * 300 == pytest.approx([110, 98, 92])


@pytest.mark.parametrize("which", ["medium_book", "hostile_book", "many_regions_book"])
def test_proposed_tariff_meets_target_loss_ratio_within_change_limits(
    spark, request, which
):
    book_dir = request.getfixturevalue(which)
    sample = Book.open(spark, book_dir)
    proposal = pricing.annual_rate_review(spark, book_dir)
    base = sample.base(*rating.TARIFF_FACTORS)
    old, new = (
        rating.rate_policies(base, tariff_df).toPandas()
        for tariff_df in (sample.tables["tariff_factors"], proposal)
    )

    projected = new.merge(pricing.loss_projection_factors(spark, book_dir).toPandas())
    losses = projected.policy_loss_raw @ projected.projection_factor
    assert losses / new.earned_premium.sum() == pytest.approx(0.70)

    old_share, new_share = (
        rated.groupby(SEGMENT).earned_premium.sum() / rated.earned_premium.sum()
        for rated in (old, new)
    )
    limits = {row[:2]: row[2] for row in collect_rows(sample.tables["rate_appetite"])}
    regions = {row.region_canonical for row in sample.regions.collect()}
    for segment, change in (new_share / old_share - 1).items():
        assert (
            segment[0] not in regions or abs(change) <= limits.get(segment, 0.2) + 1e-9
        )

    levels = proposal.where(
        proposal.factor_name.isin(*rating.TARIFF_FACTORS)
    ).toPandas()
    delta = levels.indicated_multiplier - levels.current_multiplier
    assert np.allclose(
        levels.multiplier, levels.current_multiplier + levels.credibility * delta
    )
    assert (levels.multiplier > 0).all() and levels.credibility.min() < 1


@pytest.mark.parametrize("which", ["claim_free_book", "empty_book"])
def test_tariff_is_unchanged_without_losses(spark, request, which):
    proposal = pricing.annual_rate_review(
        spark, request.getfixturevalue(which)
    ).toPandas()
    assert np.allclose(proposal.multiplier, proposal.current_multiplier)


def test_rate_change_impact_matches_per_policy_repricing(spark, hostile_book):
    sample = Book.open(spark, hostile_book)
    proposal = sample.tables["proposed_tariff"]
    policies = sample.policies("exposure", *rating.TARIFF_FACTORS)
    old, new = (
        dict(
            collect_rows(
                rating.rate_policies(policies, tariff_df).select(
                    "idpol", "earned_premium"
                )
            )
        )
        for tariff_df in (sample.tables["tariff_factors"], proposal)
    )
    buckets = {}
    for idpol in old:
        buckets.setdefault(
            math.floor((new[idpol] / old[idpol] - 1) * 20) * 5.0, []
        ).append(idpol)
    expected = [
        (bucket, len(ids), sum(map(old.get, ids)), sum(map(new.get, ids)))
        for bucket, ids in buckets.items()
    ]
    assert_same_rows(pricing.rate_change_impact(spark, hostile_book), expected)
