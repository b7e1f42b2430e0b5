"""Test statistical models using holdout accuracy, synthetic effects and brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from ratewright import Book
from ratewright.basis import (
    RELIABLE_BAND_POLICIES,
    RELIABLE_CELL_POLICIES,
    SEVERITY_QUANTILES,
)
from ratewright.models import banding, bootstrap, curves, prediction, segmentation
from ratewright.plans import modelling
from ratewright.plans.claims import approx_severity_quantiles
from ratewright.plans.segments import bootstrap_burning_cost
from tests.compare import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    settings,
)
from tests.samples import book, policy, accident_year_of

CELL = ["age_band", "veh_age_band"]
TREE_FACTORS = ("driv_age", "veh_age", "bonus_malus", "density")


def held_out(book_dir: str, scores_df, response: str) -> pd.DataFrame:
    """Return the holdout (latest) year's policies joined to their scores.

    The ``benchmark`` column is the training-period rate of each policy's bonus-malus band.
    """
    policies = run_reference_sql(book_dir, "banded_policies")
    train = (
        policies.query("accident_year < 2019").groupby("bm_band").sum(numeric_only=True)
    )
    holdout = policies.query("accident_year == 2019")
    scored = holdout.merge(scores_df.toPandas(), validate="one_to_one")
    assert len(scored) == len(holdout)
    return scored.assign(benchmark=scored.bm_band.map(train[response] / train.exposure))


def test_loss_cost_model_outperforms_bonus_malus_benchmark(spark, medium_book):
    scores_df = modelling.loss_cost_model(spark, medium_book)
    holdout = held_out(medium_book, scores_df, "policy_loss_capped")
    actual = holdout.policy_loss_capped / holdout.exposure

    def deviance(cost: pd.Series) -> float:
        return (holdout.exposure * 4 * (actual**0.5 - cost**0.5) ** 2 / cost**0.5).sum()

    assert deviance(holdout.predicted_cost) < deviance(holdout.benchmark)
    expected_losses = holdout.exposure @ holdout.benchmark
    assert holdout.exposure @ holdout.predicted_cost == pytest.approx(
        expected_losses, rel=0.05
    )


def test_claim_propensity_outperforms_bonus_malus_benchmark(spark, medium_book):
    rows = held_out(
        medium_book, modelling.claim_propensity(spark, medium_book), "claim_count"
    )

    def log_loss(probability: pd.Series) -> float:
        return -np.log(np.where(rows.has_claim, probability, 1 - probability)).mean()

    assert log_loss(rows.claim_probability) < log_loss(
        -np.expm1(-rows.exposure * rows.benchmark)
    )
    assert rows.claim_probability.mean() == pytest.approx(
        rows.has_claim.mean(), rel=0.1
    )


@pytest.mark.parametrize(
    "which", ["hostile_book", "claim_free_book", "empty_book", "many_regions_book"]
)
def test_every_holdout_policy_gets_valid_score(spark, request, which):
    book_dir = request.getfixturevalue(which)
    costs = modelling.loss_cost_model(spark, book_dir).toPandas().predicted_cost
    probs = modelling.claim_propensity(spark, book_dir).toPandas().claim_probability
    assert len(costs) == len(probs) == len(run_reference_sql(book_dir, "period_slice"))
    assert (
        costs.between(0, np.inf, "neither").all()
        and probs.between(0, 1, "neither").all()
    )


@pytest.mark.parametrize(
    "predict", [prediction.predict_loss_cost, prediction.predict_claim_probability]
)
def test_scoring_handles_unseen_values_without_id_or_claim_columns(spark, predict):
    training = book(spark, [policy(1), policy(2)], [(1, 500.0)])
    unseen = {
        "vehpower": None,
        "vehage": 99,
        "bonusmalus": 999,
        "density": -1,
        "region": "Mars",
    }
    test_df = book(spark, [policy(3), policy(4, drivage=100, **unseen)]).policies()
    excluded = ("idpol", "claim_nb")
    scored_df = predict(
        training.base().drop(*excluded), test_df.drop(*excluded), training.regions
    )
    baseline_score, unseen_score = (row[-1] for row in scored_df.collect())
    assert unseen_score == pytest.approx(baseline_score, rel=0.01)


def make_synthetic_book(spark, frequency) -> Book:
    """Generate random policies with claim probability ``frequency(driver age, vehicle age)``."""
    rng = random.Random(11)
    ages = [(rng.randrange(18, 70), rng.randrange(20)) for _ in range(30_000)]
    policies = [
        policy(n, drivage=age, vehage=veh_age) for n, (age, veh_age) in enumerate(ages)
    ]
    claims = [
        (n, 1000.0) for n, pair in enumerate(ages) if rng.random() < frequency(*pair)
    ]
    return book(spark, policies, claims)


def test_curves_detect_nonlinear_effect_without_false_positives(spark):
    def effect(veh_age):
        return 1 + np.exp(-((veh_age - 8) ** 2) / 8)

    sample = make_synthetic_book(
        spark, lambda age, veh_age: 0.3 * 0.98**age * effect(veh_age)
    )
    points = curves.smooth_factor_curves(sample.base(), sample.regions).toPandas()
    driver, vehicle = (
        rows.set_index("factor_value") for _, rows in points.groupby("factor_name")
    )

    assert not driver.departs_from_trend.any() and vehicle.departs_from_trend[8]
    assert driver.smooth_relativity[60] / driver.smooth_relativity[20] == pytest.approx(
        0.98**40, 0.1
    )
    truth = np.log(effect(vehicle.index.to_numpy()))
    smooth_error, observed_error = (
        np.std(np.log(vehicle[col]) - truth)
        for col in ("smooth_relativity", "observed_relativity")
    )
    assert smooth_error < observed_error


def test_vehicle_age_curve_ignores_unknown_ages(spark):
    policies = [policy(n, drivage=20 + n % 50, vehage=n % 60) for n in range(600)]
    claims = [(n, 900.0 + n) for n in range(0, 700, 7)]
    unknown_age_policies = [
        policy(n, vehage=(-1, 99, None)[n % 3]) for n in range(600, 700)
    ]
    books = (
        book(spark, rows, claims)
        for rows in (policies, policies + unknown_age_policies)
    )
    fits = (
        curves.smooth_factor_curves(sample.base(), sample.regions) for sample in books
    )
    assert_same_rows(
        *(points_df.where("factor_name = 'veh_age'") for points_df in fits)
    )


@pytest.mark.parametrize("which", ["small_book", "hostile_book", "many_regions_book"])
def test_curves_preserve_exposure_and_stay_within_confidence_bounds(
    spark, request, which
):
    book_dir = request.getfixturevalue(which)
    points = modelling.smooth_factor_curves(spark, book_dir).toPandas()
    exposure = points.set_index(["factor_name", "factor_value"]).exposure
    policies = run_reference_sql(book_dir, "policy_base")
    for name, rows in (
        ("driv_age", policies),
        ("veh_age", policies.query("0 <= veh_age < 99")),
    ):
        expected = rows.groupby(name).exposure.sum()
        assert exposure[name].to_dict() == pytest.approx(expected.to_dict())
    assert points.smooth_relativity.between(
        points.relativity_low, points.relativity_high
    ).all()


def test_models_return_no_rows_for_empty_book(spark, empty_book):
    plans = (modelling.smooth_factor_curves, modelling.merge_thin_bands)
    for plan in (*plans, modelling.risk_segment_discovery, bootstrap_burning_cost):
        assert plan(spark, empty_book).isEmpty()


def test_segmentation_recovers_synthetic_high_risk_segment(spark):
    sample = make_synthetic_book(
        spark, lambda age, veh_age: 0.6 if age <= 27 and veh_age >= 12 else 0.05
    )
    costliest = segmentation.discover_segments(
        sample.base(), TREE_FACTORS, max_segments=3
    ).first()
    assert costliest[:5] == (1, 18, 27, 12, 19)


def weighted_variance(exposure: pd.Series, cost: pd.Series) -> float:
    return np.cov(cost, aweights=exposure, ddof=0)


@pytest.mark.parametrize(
    ("which", "min_policies"), [("medium_book", 500), ("hostile_book", 10)]
)
def test_segments_explain_more_variance_than_bonus_malus_bands(
    spark, request, which, min_policies
):
    book_dir = request.getfixturevalue(which)
    if min_policies == RELIABLE_CELL_POLICIES:
        segments = modelling.risk_segment_discovery(spark, book_dir).toPandas()
    else:
        base = Book.open(spark, book_dir).base()
        segments = segmentation.discover_segments(
            base, TREE_FACTORS, 16, min_policies
        ).toPandas()
    policies = run_reference_sql(book_dir, "banded_policies").dropna(
        subset=list(TREE_FACTORS)
    )
    match_counts = 0
    for _, segment in segments.iterrows():
        in_segment = np.logical_and.reduce(
            [
                policies[f].between(segment[f"{f}_low"], segment[f"{f}_high"])
                for f in TREE_FACTORS
            ]
        )
        match_counts += in_segment
        members = policies[in_segment]
        assert segment.policy_count == len(members) >= min_policies
        assert segment.earned_exposure == pytest.approx(members.exposure.sum())
        expected_cost = members.policy_loss_capped.sum() / members.exposure.sum()
        assert segment.burning_cost == pytest.approx(expected_cost)
    assert (match_counts == 1).all() and len(segments) <= 16
    assert segments.sort_values("segment_no").burning_cost.is_monotonic_decreasing
    bands = policies.groupby("bm_band")[["exposure", "policy_loss_capped"]].sum()
    band_variance = weighted_variance(
        bands.exposure, bands.policy_loss_capped / bands.exposure
    )
    assert (
        weighted_variance(segments.earned_exposure, segments.burning_cost)
        > band_variance
    )


def brute_force_merge_bands(values: pd.DataFrame, min_policies: int) -> list[tuple]:
    bands = [[row] for row in values.sort_values("value").itertuples()]

    def size(n: int) -> int:
        return sum(row.policy_count for row in bands[n])

    def cost(n: int) -> Fraction:
        cents = sum(int(row.cents) for row in bands[n])
        return Fraction(cents * 10**7, sum(int(row.nanoyears) for row in bands[n]))

    while (
        len(bands) > 1
        and size(smallest := min(range(len(bands)), key=size)) < min_policies
    ):
        adjacent = [n for n in (smallest - 1, smallest + 1) if 0 <= n < len(bands)]
        left = min(smallest, min(adjacent, key=lambda n: abs(cost(n) - cost(smallest))))
        bands[left] += bands.pop(left + 1)
    return [
        (b[0].value, b[-1].value, size(n), float(cost(n))) for n, b in enumerate(bands)
    ]


@pytest.mark.parametrize(
    ("which", "min_policies"),
    [
        ("medium_book", 3000),
        ("small_book", 40),
        ("hostile_book", 3000),
        ("claim_free_book", 30),
    ],
)
def test_merged_bands_match_brute_force(spark, request, which, min_policies):
    book_dir = request.getfixturevalue(which)
    factors = ("bonus_malus", "driv_age", "veh_age", "veh_power")
    values = run_reference_sql(book_dir, "factor_values")
    expected = [
        (name, *band)
        for name in factors
        for band in brute_force_merge_bands(
            values[values.factor_name == name], min_policies
        )
    ]
    if min_policies == RELIABLE_BAND_POLICIES:
        merged_df = modelling.merge_thin_bands(spark, book_dir)
    else:
        base = Book.open(spark, book_dir).base(*factors)
        merged_df = banding.merge_sparse_bands(base, factors, min_policies)
    assert_same_rows(merged_df, expected)


def test_bootstrap_matches_analytic_intervals_for_high_claim_counts(spark, medium_book):
    analytic = (
        run_reference_sql(medium_book, "burning_cost_confidence")
        .set_index(CELL)
        .sort_index()
    )
    boot = (
        bootstrap_burning_cost(spark, medium_book)
        .toPandas()
        .set_index(CELL)
        .sort_index()
    )
    assert boot.policy_count.equals(analytic.policy_count)
    assert np.allclose(boot.burning_cost, analytic.burning_cost, rtol=1e-12)

    enough_claims = (
        run_reference_sql(medium_book, "banded_policies").groupby(CELL).has_claim.sum()
        >= 100
    )
    cells = boot.join(analytic[["std_error", "ci_low", "ci_high"]])[enough_claims]
    assert len(cells) > 10 and np.allclose(cells.boot_error, cells.std_error, rtol=0.3)
    assert ((cells.boot_low - cells.ci_low).abs() < 1.25 * cells.std_error).all()
    assert ((cells.boot_high - cells.ci_high).abs() < 1.25 * cells.std_error).all()


@pytest.mark.parametrize("claimants", [1, 7, 400])
def test_bootstrap_of_identical_policies_matches_per_policy_resampling(
    spark, claimants
):
    policies_df = spark.range(100_000).selectExpr(
        "CAST(NULL AS string) AS region",
        "1D AS exposure",
        f"IF(id < {claimants}, 1e5, 0) AS policy_loss_capped",
    )
    [row] = bootstrap.bootstrap_burning_cost(
        policies_df, ["region"], resamples=4001
    ).collect()
    counts = np.random.default_rng(0).poisson(claimants, 100_000)
    assert (row.region, row.burning_cost) == (None, pytest.approx(claimants))
    assert row.boot_error == pytest.approx(counts.std(), rel=0.05)
    assert [row.boot_low, row.boot_high] == pytest.approx(
        np.quantile(counts, [0.025, 0.975]), abs=max(1.1, 0.15 * counts.std())
    )


def test_bootstrap_is_deterministic_when_sums_exceed_double_precision(spark):
    def run_bootstrap(partitions: int) -> list[tuple]:
        policies_df = spark.range(20_000_000).selectExpr(
            "1 AS cell",
            "0.999999999D - id % 97 * 1e-9 AS exposure",
            "id % 89 * 100.01D AS policy_loss_capped",
        )
        with settings(
            spark,
            {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": str(partitions)},
        ):
            return collect_rows(bootstrap.bootstrap_burning_cost(policies_df, ["cell"]))

    assert run_bootstrap(2) == run_bootstrap(7)


def test_bootstrap_is_deterministic_regardless_of_partitioning(spark, hostile_book):
    baseline = sorted(collect_rows(bootstrap_burning_cost(spark, hostile_book)))
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            sorted(collect_rows(bootstrap_burning_cost(spark, hostile_book)))
            == baseline
        )
    for *_, cost, error, low, high in baseline:
        assert 0 <= low <= high and (cost > 0 or error == high == 0)


@pytest.mark.parametrize("which", ["medium_book", "hostile_book"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, which):
    book_dir = request.getfixturevalue(which)
    amounts = {"all": []}
    for idpol, amount in sorted(
        collect_rows(Book.open(spark, book_dir).claims()), key=lambda c: c[1]
    ):
        amounts["all"].append(amount)
        amounts.setdefault(
            str(2019 if idpol is None else accident_year_of(idpol)), []
        ).append(amount)
    estimates = collect_rows(approx_severity_quantiles(spark, book_dir))
    assert len(estimates) == len(amounts) * len(SEVERITY_QUANTILES)
    for segment, name, count, estimate in estimates:
        assert count == len(amounts[segment])
        rank = SEVERITY_QUANTILES[name] * count
        low, high = np.clip(
            [int(rank - count / 2000), int(rank + count / 2000) + 2], 1, count
        )
        assert amounts[segment][low - 1] <= estimate <= amounts[segment][high - 1]
