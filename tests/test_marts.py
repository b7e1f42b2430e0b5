"""Test marts and mart analyses, including tie-breaking and threshold boundaries."""

import pytest

from ratewright.operators import mart_analysis
from ratewright.operators.marts import mart_schema
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import book, ids_for_year, policy


def make_heatmap(spark, costs: dict[tuple, float]):
    """Build a heatmap mart with one policy-year per (year, age band, vehicle band) key."""
    rows = [
        (*key, 1, 1.0, float(cost), float(cost), cost / 100)
        for key, cost in costs.items()
    ]
    return create_small_table(spark, rows, mart_schema("mart_heatmap"))


def test_mart_measures_round_half_up(spark):
    first_id, second_id, third_id = ids_for_year(2019, 3)
    policies = [policy(first_id, exposure=0.1), policy(second_id, exposure=0.35)]
    policies.append(policy(third_id, exposure=0.45, drivage=20))
    mart = book(spark, policies, [(first_id, 1000.5), (third_id, 999.5)]).mart(
        "mart_by_age"
    )
    assert sorted(collect_rows(mart)) == [
        (2019, "1_18-24", 1, 0.5, 1000.0, 2221.11, 1.0),
        (2019, "3_35-44", 2, 0.5, 1001.0, 2223.33, 1.001),
    ]


def test_relativity_is_null_without_losses(spark):
    [row] = book(spark, [policy(1)]).mart("mart_heatmap").collect()
    assert (row.burning_cost_capped, row.relativity) == (0.0, None)


@pytest.mark.parametrize(
    ("losses", "groups"),
    [
        ((50, 30, 20), "core core tail"),
        ((50, 31, 19), "core tail tail"),
        ((0, 0), "core core"),
    ],
)
def test_pareto_assigns_segment_crossing_threshold_to_tail(spark, losses, groups):
    mart = make_heatmap(
        spark, {(2019, f"age {n}", "new"): loss for n, loss in enumerate(losses)}
    )
    ranked = mart_analysis.pareto(mart, ["age_band"]).orderBy("loss_rank").collect()
    assert [row.pareto_group.split()[0] for row in ranked] == groups.split()


def test_movement_must_strictly_exceed_threshold(spark):
    cases = {
        "a": (100, 120),
        "b": (100, 120.01),
        "c": (1.5, 1.2),
        "d": (100, 79),
        "e": (0, 1),
    }
    costs = {(2019, "only in one year", "new"): 5}
    for band, (before, after) in cases.items():
        costs |= {(2017, band, "new"): before, (2019, band, "new"): after}
    movement_df = mart_analysis.period_movement(
        make_heatmap(spark, costs), ["age_band"]
    )
    assert_same_rows(
        movement_df.select("age_band", "bc_change_pct", "pricing_action"),
        [
            ("a", 20.0, "within tolerance"),
            ("b", 20.0, "rate increase indicated"),
            ("c", -20.0, "within tolerance"),
            ("d", -21.0, "rate reduction opportunity"),
            ("e", None, "rate increase indicated"),
        ],
    )


def test_outlier_must_strictly_exceed_multiple_of_peer_average(spark):
    costs = {("a", "new"): 50, ("a", "old"): 150, ("b", "new"): 50, ("b", "old"): 151}
    mart = make_heatmap(spark, {(2019, *cell): cost for cell, cost in costs.items()})
    outliers_df = mart_analysis.outlier_cells(mart)
    assert collect_rows(outliers_df) == [
        (2019, "b", "old", 151.0, 100.5, 1.502, 1, 1.0)
    ]


def test_ties_are_broken_by_ascending_label(spark):
    costs = {"d": 0, "c": 0, "b": 90, "a": 90}
    mart = make_heatmap(
        spark, {(2019, band, "new"): cost for band, cost in costs.items()}
    )
    assert collect_rows(mart_analysis.scorecard(mart)) == [(45.0, 4.0, "a", 0.9)]
    spread_df = mart_analysis.band_spread(mart, "age_band")
    assert collect_rows(spread_df) == [("age_band", "a", 90.0, "c", 0.0, None)]


def test_pivot_distinguishes_missing_cells_from_zero_losses(spark):
    mart = make_heatmap(spark, {(2019, "a", "new"): 0})
    matrix = mart_analysis.pivot_costs(
        mart, ["age_band"], "veh_age_band", {"new": "n", "old": "o"}
    )
    assert collect_rows(matrix) == [("a", 0.0, None)]


def test_movement_matches_manual_calculation(spark):
    costs = {"young": (322.70, 283.81), "retired": (84.22, 98.45)}
    cells = {
        (y, band, "all"): c for band in costs for y, c in zip((2017, 2019), costs[band])
    }
    movement_df = mart_analysis.period_movement(
        make_heatmap(spark, cells), ["age_band"]
    )
    changes_df = movement_df.select("age_band", "bc_change_eur", "bc_change_pct")
    assert sorted(collect_rows(changes_df)) == [
        ("retired", 14.23, 16.9),
        ("young", -38.89, -12.1),
    ]


def test_outliers_match_manual_calculation(spark):
    costs = enumerate([102.08, 137.78, 79.81, 79.36, 48.97])
    mart = make_heatmap(spark, {(2019, "retired", str(n)): cost for n, cost in costs})
    [outlier] = collect_rows(mart_analysis.outlier_cells(mart))
    assert outlier[3:6] == (137.78, 89.6, 1.538)
