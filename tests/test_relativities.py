"""Test that fitted relativities satisfy their defining equations on policy-level data."""

import numpy as np
import pandas as pd
import pytest

from ratewright.models import relativities
from ratewright.plans import modelling
from tests.compare import run_reference_sql, query
from tests.samples import book, policy

BOOKS = ["medium_book", "small_book", "hostile_book", "many_regions_book"]
CELL = ["age_band", "veh_age_band"]


def policies_by_level(book_dir: str) -> pd.DataFrame:
    policies = run_reference_sql(book_dir, "banded_policies")
    regions = query(book_dir, "FROM region_lookup")["region_canonical"].to_pylist()
    for name, levels in {
        "area": list("ABCDEF"),
        "veh_gas": ["Diesel"],
        "region": regions,
    }.items():
        policies[name] = policies[name].where(policies[name].isin(levels), "other")
    return policies


def split_by_factor(relativities_df) -> dict[str, pd.DataFrame]:
    groups = relativities_df.toPandas().groupby("factor_name")
    return {name: rows.set_index("factor_level").sort_index() for name, rows in groups}


def fitted_rates(policies: pd.DataFrame, fit: dict[str, pd.DataFrame]) -> pd.Series:
    rates = fit["base"].relativity["all"]
    for name in fit.keys() - {"base"}:
        rates = rates * policies[name].map(fit[name].relativity)
    return rates


def assert_close(actual: pd.Series, expected: pd.Series) -> None:
    assert actual.to_dict() == pytest.approx(expected.to_dict(), rel=1e-8, abs=1e-8)


@pytest.mark.parametrize("which", BOOKS)
@pytest.mark.parametrize(
    ("plan", "response", "shown", "anchor"),
    [
        (
            modelling.balanced_relativities,
            "policy_loss_capped",
            "capped_losses",
            "exposure",
        ),
        (modelling.frequency_model, "claim_count", "claim_count", "claim_count"),
    ],
)
def test_fitted_totals_match_actual_totals_per_level(
    spark, request, which, plan, response, shown, anchor
):
    book_dir = request.getfixturevalue(which)
    policies = policies_by_level(book_dir)
    fit = split_by_factor(plan(spark, book_dir))
    policies["fitted"] = policies.exposure * fitted_rates(policies, fit)
    assert fit.pop("base")[shown]["all"] == pytest.approx(policies[response].sum())
    for name, levels in fit.items():
        totals = policies.groupby(name)[["exposure", response, "fitted"]].sum()
        assert_close(totals.fitted, totals[response])
        assert_close(levels.exposure, totals.exposure)
        assert_close(levels[shown], totals[response])
        assert levels.relativity[levels[anchor][levels[shown] > 0].idxmax()] == 1
        assert ((levels.relativity == 0) == (levels[shown] == 0)).all()


@pytest.mark.parametrize("which", BOOKS)
def test_actual_to_fitted_severity_ratio_averages_one_per_level(spark, request, which):
    book_dir = request.getfixturevalue(which)
    claimants = policies_by_level(book_dir).query("claim_count > 0").copy()
    fit = split_by_factor(modelling.severity_model(spark, book_dir))
    claimants["ratios"] = claimants.policy_loss_capped / fitted_rates(claimants, fit)
    del fit["base"]
    for name, levels in fit.items():
        assert_close(claimants.groupby(name).ratios.sum(), levels.claim_count)
        assert levels.relativity[levels.claim_count.idxmax()] == 1


@pytest.mark.parametrize("which", ["small_book", "hostile_book", "claim_free_book"])
def test_loadings_equal_actual_to_expected_claim_ratio(spark, request, which):
    book_dir = request.getfixturevalue(which)
    policies = policies_by_level(book_dir)
    fit = split_by_factor(modelling.frequency_model(spark, book_dir))
    policies["expected"] = policies.exposure * fitted_rates(policies, fit)
    cells = policies.groupby(CELL)[["claim_count", "expected"]].sum()
    loadings = (
        modelling.interaction_loadings(spark, book_dir).toPandas().set_index(CELL)
    )
    assert_close(loadings.actual_claims, cells.claim_count)
    assert_close(loadings.expected_claims, cells.expected)
    assert_close(
        loadings.loading.dropna(), (cells.claim_count / cells.expected).dropna()
    )
    nonzero = cells.query("claim_count > 0")
    ci_high = (
        nonzero.claim_count
        / nonzero.expected
        * np.exp(1.96 / np.sqrt(nonzero.claim_count))
    )
    assert_close(loadings.loading_high.dropna(), ci_high)


def fit_frequency(spark, cells: list[tuple[dict, int]]) -> dict[str, pd.DataFrame]:
    """Fit the frequency model with one policy per (column values, claim count) cell."""
    policies = [policy(n, **columns) for n, (columns, _) in enumerate(cells)]
    claims = [(n, 1.0) for n, (_, count) in enumerate(cells) for _ in range(count)]
    sample = book(spark, policies, claims)
    return split_by_factor(relativities.frequency_model(sample.base(), sample.regions))


def test_frequency_model_recovers_multiplicative_effects(spark):
    ages = {20: 3, 40: 1, 80: 0}
    areas = {"A": 1, "F": 4}
    cells = [
        ({"drivage": a, "area": b}, ages[a] * areas[b]) for a in ages for b in areas
    ]
    fit = fit_frequency(spark, cells)
    assert fit["age_band"].relativity.tolist() == pytest.approx([1, 1 / 3, 0])
    assert fit["area"].relativity.tolist() == pytest.approx([1 / 4, 1])
    assert fit["base"].relativity["all"] == pytest.approx(12)


def test_collinear_factors_share_one_effect(spark):
    fit = fit_frequency(spark, [({"drivage": 20, "area": "A"}, 8), ({"area": "F"}, 2)])
    combined_effect = (
        fit["age_band"].relativity["3_35-44"] * fit["area"].relativity["F"]
    )
    assert combined_effect == pytest.approx(0.25)


def test_fit_approaches_limit_when_no_finite_solution_exists(spark):
    young_driver_cells = [
        ({"drivage": 20, "area": "A"}, 2),
        ({"drivage": 20, "area": "F"}, 0),
    ]
    fit = fit_frequency(spark, [*young_driver_cells, ({"area": "F"}, 1)])
    assert fit["base"].relativity["all"] == pytest.approx(2)
    assert fit["area"].relativity["F"] < 1e-8
    assert fit["age_band"].relativity["3_35-44"] * fit["area"].relativity[
        "F"
    ] == pytest.approx(0.5)


@pytest.mark.parametrize(
    "plan",
    [
        modelling.balanced_relativities,
        modelling.frequency_model,
        modelling.severity_model,
    ],
)
def test_empty_book_returns_only_base_row(spark, empty_book, plan):
    [row] = plan(spark, empty_book).collect()
    assert (row.factor_name, row.relativity) == ("base", 0)
