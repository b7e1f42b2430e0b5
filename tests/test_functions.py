"""Tests for column expressions: exact arithmetic, bands, accident years and bonus-malus."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from ratewright.functions import numeric
from ratewright.functions.bands import BONUS_MALUS, DRIVER_AGE, VEHICLE_AGE
from ratewright.functions.bonus_malus import STANDARD_SCALE, BonusMalusScale
from ratewright.functions.periods import accident_year, hash_split
from ratewright.sources.tables import create_small_table
from tests.compare import collect_rows
from tests.samples import INF, NAN


def evaluate(spark, data_type: str, values: list, expression) -> list:
    df = create_small_table(spark, zip(values), f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def test_nan_and_infinities_become_null(spark):
    values = [NAN, INF, -INF, None, -1.5, 1.7e308]
    assert (
        evaluate(spark, "double", values, numeric.finite_or_null("x"))
        == [None] * 4 + values[4:]
    )


def test_cap_amount_preserves_nulls(spark):
    capped = evaluate(
        spark, "double", [None, -5.0, 100.0, 100.01], numeric.cap_amount("x", 100.0)
    )
    assert capped == [None, -5.0, 100.0, 100.0]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0.1, 0.2, -0.3], 0.0), ([0.1] * 10, 1.0), ([1e300, 1.0], 1e300), ([None], None)],
)
def test_totals_are_exact_and_do_not_overflow(spark, values, expected):
    assert evaluate(spark, "double", values, numeric.total("x")) == [expected]


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        (1.005, 1, 1.01),
        (-1.005, 1, -1.01),
        (1.004999999999, 1, 1.0),
        (0.01, 0.08, 0.13),
        (2**50, 2**-10, 2.0**60),
        (1, 0, None),
    ],
)
def test_ratios_round_once_half_away_from_zero(spark, numerator, denominator, expected):
    ratio = numeric.rounded_ratio("x", lit(denominator), 2)
    assert evaluate(spark, "double", [float(numerator)], ratio) == [expected]


@pytest.mark.parametrize(
    ("banding", "numbers"),
    [
        (DRIVER_AGE, {-5: 1, 24: 1, 25: 2, 74: 6, 75: 7, None: 7}),
        (VEHICLE_AGE, {-1: 1, 1: 1, 2: 2, 15: 4, 16: 5, None: 5}),
        (BONUS_MALUS, {49: 2, 50: 1, 70: 2, 71: 3, 100: 3, 101: 4, None: 4}),
    ],
)
def test_band_boundaries(spark, banding, numbers):
    expected = [banding.labels()[band_number - 1] for band_number in numbers.values()]
    assert evaluate(spark, "int", list(numbers), banding.label("x")) == expected
    assert (
        evaluate(spark, "int", list(numbers), banding.label_at(banding.index("x")))
        == expected
    )


def test_accident_years_are_deterministic(spark):
    years = evaluate(spark, "bigint", [1, 2, 3, 4, 5, None], accident_year("x"))
    assert years == [2018, 2017, 2017, 2018, 2017, 2019]


def test_hash_split_proportions_match_weights(spark):
    counts_df = (
        spark.range(20_000).groupBy(hash_split("id", {"train": 4, "test": 1})).count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {"train": 16_000, "test": 4_000}, rel=0.05
    )


def test_claim_free_paths(spark):
    initial_values = [130, 50, 47, None, 350]
    paths = evaluate(spark, "int", initial_values, STANDARD_SCALE.path(col("x")))
    assert paths[0][:6] == [130, 124, 118, 112, 106, 101]
    assert paths[0][12:] == [70, 67, 64, 61, 58, 55, 52, 50]
    assert paths[1:4] == [[50], [47], [None]]
    assert len(paths[4]) == 26 and paths[4][-1] > 50


def test_rounding_down_reaches_the_floor_sooner(spark):
    [path] = evaluate(
        spark, "int", [130], BonusMalusScale(rounding="down").path(col("x"))
    )
    assert (path[:3], len(path) - 1) == ([130, 123, 116], 17)


def test_renewal_matches_exact_fractions(spark):
    cases = [
        (value, claim_count)
        for value in range(-1, 421)
        for claim_count in (*range(12), 27, 10**9)
    ]
    df = create_small_table(spark, cases, "value int, claims bigint")
    renewed_df = df.select("*", STANDARD_SCALE.at_renewal(col("value"), col("claims")))
    for value, claim_count, actual in collect_rows(renewed_df):
        factor = (
            Fraction(5, 4) ** min(claim_count, 100) if claim_count else Fraction(19, 20)
        )
        assert actual == min(max(math.floor(value * factor + Fraction(1, 2)), 50), 350)
