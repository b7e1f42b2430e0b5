"""Tests for extreme values (synthetic data entry errors), checked against exact fractions."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import pytest

from ratewright.basis import CLAIM_CAP
from ratewright.plans.catalog import PLANS
from ratewright.streaming.valuations import PolicyLosses
from tests import samples
from tests.compare import assert_same_rows, collect_rows, settings
from tests.samples import ids_for_year, policy, valuation

YOUNG, PLAIN, FLEET, OLD, BRIEF = ids_for_year(2019, 5)
[EARLIER] = ids_for_year(2017, 1)
POLICIES = [
    policy(YOUNG, drivage=20, bonusmalus=120),
    policy(PLAIN, exposure=0.1234567891),
    *[policy(FLEET, drivage=30, bonusmalus=60, vehage=9)] * 3,
    policy(OLD, drivage=80, vehage=20, bonusmalus=90, exposure=0.5),
    policy(BRIEF, drivage=70, exposure=1e-19),
    policy(EARLIER, drivage=70),
    policy(None, drivage=50, exposure=1e300),
    policy(None, drivage=60, exposure=1e-300),
]
CLAIMS = [
    (YOUNG, 1e21),
    (YOUNG, 5.0),
    (PLAIN, 1e300),
    (PLAIN, -1e21),
    (FLEET, 0.1234567891),
    (OLD, 1e-300),
    (BRIEF, 7.0),
    (EARLIER, 1e-19),
]
AGE_BANDS = {
    20: "18-24",
    30: "25-34",
    40: "35-44",
    50: "45-54",
    60: "55-64",
    70: "65-74",
}


class Sums(NamedTuple):
    count: int
    exposure: Fraction
    losses: Fraction


def expected_policy_loss(idpol: int | None, cap: float) -> Fraction:
    return sum(
        Fraction(str(min(amount, cap)))
        for claim_idpol, amount in CLAIMS
        if claim_idpol == idpol
    )


def expected_sums(key_fn: Callable[[tuple], object], cap: float) -> dict[object, Sums]:
    groups: dict[object, list] = {}
    for row in POLICIES:
        groups.setdefault(key_fn(row), []).append(
            (1, Fraction(str(row[2])), expected_policy_loss(row[0], cap))
        )
    return {
        group_key: Sums(*map(sum, zip(*rows))) for group_key, rows in groups.items()
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "raw_policies": POLICIES,
        "raw_claims": CLAIMS,
        "tariff_factors": [("base", "all", 400.0)],
        "proposed_tariff": [("base", "all", 400.0), ("age_band", "1_18-24", 1e300)],
    }
    return samples.write_tables(tmp_path_factory.mktemp("extreme"), tables)


@pytest.fixture(params=["true", "false"])
def run(request, spark, folder) -> Iterator[Callable]:
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield lambda name: PLANS[name](spark, folder)


@pytest.mark.parametrize(
    ("name", "cap"), [("age_cost_uncapped", math.inf), ("age_cost_capped", CLAIM_CAP)]
)
def test_unrounded_band_tables_preserve_precision(run, name, cap):
    sums_by_band = expected_sums(lambda row: AGE_BANDS.get(row[5], "75+"), cap)
    actual_rows = collect_rows(run(name))
    assert len(actual_rows) == len(sums_by_band)
    for band, *metrics in actual_rows:
        sums = sums_by_band[band]
        expected = [float(metric) for metric in (*sums, sums.losses / sums.exposure)]
        assert metrics == pytest.approx(expected, rel=1e-14, abs=0)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("bonus_malus_index", lambda row: row[6]),
        ("heatmap_index", lambda row: row[4:6]),
    ],
)
def test_rounded_band_tables_handle_extreme_values(run, name, key):
    expected = [
        (
            count,
            float(round(exposure, 1)),
            float(round(losses)),
            float(round(losses / exposure, 2)),
        )
        for count, exposure, losses in expected_sums(key, CLAIM_CAP).values()
    ]
    assert_same_rows([row[-5:-1] for row in collect_rows(run(name))], expected)


def test_concentration_curve_handles_extreme_losses(run):
    curve = {
        row.policy_count: row for row in run("policy_loss_concentration").collect()
    }
    assert curve[1].raw_share == 1.0 and curve[7][2:] == (1.0, 1.0)
    total_capped_loss = 2 * CLAIM_CAP + 5 + 7 + 0.1234567891
    assert curve[1].capped_share == pytest.approx(
        (CLAIM_CAP + 5) / total_capped_loss, rel=1e-14
    )


def test_reports_handle_burning_cost_from_near_zero_exposure(run):
    cell = (
        run("mart_by_age")
        .filter("accident_year = 2019 AND age_band = '6_65-74'")
        .first()
    )
    assert cell.burning_cost_capped == pytest.approx(7e19)
    assert run("period_movement").first().bc_change_eur == pytest.approx(7e19)
    assert run("kpi_scorecard").first().highest_risk_band == "6_65-74"
    assert run("outlier_cells").isEmpty()


def test_severity_model_fits_near_zero_severity(run):
    relativities = {row[:2]: row.relativity for row in run("severity_model").collect()}
    levels = [("age_band", "7_75+"), ("veh_age_band", "5_16+"), ("bm_band", "3_71-100")]
    log_severity = sum(
        math.log(relativities[level]) for level in [("base", "all"), *levels]
    )
    assert log_severity == pytest.approx(math.log(1e-300), abs=1e-6)


def test_rate_change_impact_buckets_extreme_premium_changes(run):
    buckets_df = run("rate_change_impact").select("change_from_pct", "policy_count")
    assert_same_rows(buckets_df, [(0.0, 6), (1e302, 1)])


def test_bootstrap_burning_cost_matches_analytical_estimate(run):
    plan_names = ("bootstrap_burning_cost", "burning_cost_confidence")
    bootstrap, analytical = (
        {row[:2]: row.burning_cost for row in run(name).collect()}
        for name in plan_names
    )
    assert bootstrap == pytest.approx(analytical, rel=1e-14, abs=0)


@pytest.mark.usefixtures("run")
def test_revaluing_extreme_claim_leaves_no_rounding_error(spark, warehouse):
    job = PolicyLosses(warehouse, samples.book(spark, []))
    initial_claims = [(1, 1e300), (1, 1e21), (2, 1e21), (2, 0.1234567891), (3, 1e-19)]
    records = [
        valuation(n, n, 0, amount, idpol)
        for n, (idpol, amount) in enumerate(initial_claims)
    ]
    job.store(samples.table(spark, "claim_feed", records), 0)
    assert job.read().filter("idpol = 1").first()[1:] == (2, 1e300, 2 * CLAIM_CAP)

    revaluations = [valuation(7, 0, 1, 0.0, 1), valuation(8, 2, 1, 5.0, 2)]
    job.store(samples.table(spark, "claim_feed", revaluations), 1)
    assert sorted(collect_rows(job.read())) == [
        (1, 1, 1e21, CLAIM_CAP),
        (2, 2, 5.1234567891, 5.1234567891),
        (3, 1, 1e-19, 1e-19),
    ]
