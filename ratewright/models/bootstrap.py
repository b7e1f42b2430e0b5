"""Bootstrap confidence intervals for burning cost that account for skewed losses.

Uses the Poisson bootstrap: each policy gets a Poisson(1) weight in each resample, so tasks sample
their partitions independently. A group of n policies with equal exposure and loss gets a single
Poisson(n) weight, which collapses the claim-free majority into a few rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    lit,
    percentile,
    posexplode,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from ratewright.functions.numeric import or_zero, safe_divide

# Values are split into digits of this many bits and summed as integers. The sums are exact, so
# neither row order nor portfolio size introduces rounding error.
_DIGIT_BITS = 20
_MEASURES = ["policies", "exposure", "policy_loss_capped"]


def bootstrap_burning_cost(
    base_df: DataFrame, keys: Sequence[str], resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return each segment's burning cost with its bootstrap standard error and 95% interval.

    Sampling depends only on the data and ``seed``, so reruns and task retries are deterministic.
    """
    grouped_df = base_df.groupBy(*keys, "exposure", "policy_loss_capped").count()
    seeded_df = grouped_df.select("*", xxhash64(lit(seed), "*").alias("seed"))

    digit_fields = StructType.fromDDL("measure string, place int, digits array<long>")
    schema = StructType([*base_df.select(*keys).schema, *digit_fields])
    resampled_df = seeded_df.mapInPandas(
        partial(_resample, keys=list(keys), resamples=resamples), schema
    )
    digits_df = resampled_df.select(
        "*", posexplode("digits").alias("resample", "digit")
    )
    place_value = (F.sum("digit") * F.pow(2.0, "place")).alias("worth")
    place_values_df = digits_df.groupBy(*keys, "resample", "measure", "place").agg(
        place_value
    )
    totals_df = place_values_df.groupBy(*keys, "resample").agg(
        *map(_reconstruct_from_digits, _MEASURES)
    )

    cost = safe_divide("policy_loss_capped", "exposure")
    is_original = col("resample") == 0
    resampled_cost = when(~is_original, cost)
    return totals_df.groupBy(*keys).agg(
        F.max(when(is_original, col("policies"))).cast("long").alias("policy_count"),
        F.max(when(is_original, cost)).alias("burning_cost"),
        _deterministic_stddev(resampled_cost).alias("boot_error"),
        percentile(resampled_cost, 0.025).alias("boot_low"),
        percentile(resampled_cost, 0.975).alias("boot_high"),
    )


def _deterministic_sum(values: Column) -> Column:
    return aggregate(sort_array(values), lit(0.0), lambda acc, x: acc + x)


def _reconstruct_from_digits(measure: str) -> Column:
    """Return an aggregate that reconstructs a measure by summing its few place values."""
    place_values = collect_list(when(col("measure") == measure, col("worth")))
    return _deterministic_sum(place_values).alias(measure)


def _deterministic_stddev(cost: Column) -> Column:
    """Return an aggregate for the standard deviation across resamples, independent of row order."""
    costs = collect_list(cost)
    mean = safe_divide(_deterministic_sum(costs), F.count(cost))
    squared_diffs = zip_with(
        costs, array_repeat(mean, size(costs)), lambda a, b: F.pow(a - b, 2)
    )
    return or_zero(
        sqrt(safe_divide(_deterministic_sum(squared_diffs), F.count(cost) - 1))
    )


def _resample(
    batches: Iterator[pd.DataFrame], keys: list[str], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield one partition's digit sums for each resample. Resample 0 is the original data."""
    get_poisson_table = lru_cache(maxsize=64)(_poisson_lookup_table)
    sums = defaultdict(int)
    for batch in batches:
        for segment, group in batch.assign(policies=1.0).groupby(keys, dropna=False):
            uniform_draws = _random_uint16(group["seed"].to_numpy(), resamples)
            weights = np.empty((len(group), 1 + resamples), np.int64)
            weights[:, 0] = means = group["count"].to_numpy()
            for mean in np.unique(means):
                weights[means == mean, 1:] = get_poisson_table(mean)[
                    uniform_draws[means == mean]
                ]
            key_values = [None if pd.isna(value) else value for value in segment]
            for measure in _MEASURES:
                for exponent, digits in _split_into_digits(group[measure].to_numpy()):
                    sums[*key_values, measure, exponent] += np.einsum(
                        "i,ij", digits, weights
                    )
    if sums:
        rows = [(*key, digits) for key, digits in sums.items()]
        yield pd.DataFrame(rows, columns=[*keys, "measure", "place", "digits"])


def _split_into_digits(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Decompose finite, non-negative values into terms of the form ``digits * 2**exponent``."""
    while (values > 0).any():
        exponent = (int(np.frexp(values.max())[1]) - 1) // _DIGIT_BITS * _DIGIT_BITS
        digits = np.floor(np.ldexp(values, -exponent))
        yield exponent, digits.astype(np.int64)
        values = values - np.ldexp(digits, exponent)


def _random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` random 16-bit integers per seed using SplitMix64."""
    increments = np.arange(1, count // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.astype(np.uint64)[:, None] + increments
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :count]


def _poisson_lookup_table(mean: int) -> np.ndarray:
    """Build an inverse CDF table that maps uniform 16-bit integers to Poisson(``mean``) samples."""
    half_width = 8 * int(np.sqrt(mean)) + 16
    outcomes = np.arange(max(mean - half_width, 0), mean + half_width, dtype=float)
    log_weights = np.cumsum(np.log(mean / np.maximum(outcomes, 1)))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    edges = np.rint(cumulative / cumulative[-1] * 2**16).astype(int)
    return np.repeat(outcomes, np.diff(edges, prepend=0))
