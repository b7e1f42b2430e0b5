"""Data-driven banding that merges adjacent values until every band has enough policies."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame

from ratewright.basis import RELIABLE_BAND_POLICIES
from ratewright.operators.concentration import sums_per_value

_SCHEMA = """
    factor_name string, low_value int, high_value int, policy_count bigint, burning_cost double
"""


def merge_sparse_bands(
    base_df: DataFrame,
    factors: Sequence[str],
    min_policies: int = RELIABLE_BAND_POLICIES,
) -> DataFrame:
    """Group each integer factor into bands of at least ``min_policies`` policies, where possible.

    Starting from one band per value, repeatedly merge the band with the fewest policies into the
    neighbour closest in burning cost; ties go to the lower band. Merging is inherently sequential,
    so Spark first aggregates the portfolio to one row per value and each factor merges those rows.
    """

    def merge_factor_bands(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_rows = pdf.sort_values("value").itertuples()
        bands = [
            _Band(
                row.value,
                row.value,
                row.policy_count,
                Fraction(row.exposure),
                Fraction(row.losses),
            )
            for row in sorted_rows
        ]
        factor_name = pdf["factor_name"].iat[0]
        merged = _merge(bands, min_policies)
        return pd.DataFrame(
            [(factor_name, b.low, b.high, b.policies, float(b.cost)) for b in merged]
        )

    return (
        sums_per_value(base_df, factors)
        .groupBy("factor_name")
        .applyInPandas(merge_factor_bands, _SCHEMA)
    )


@dataclass
class _Band:
    low: int
    high: int
    policies: int
    exposure: Fraction
    losses: Fraction

    @property
    def cost(self) -> Fraction:
        return self.losses / self.exposure if self.exposure else Fraction(0)

    def absorb(self, upper: "_Band") -> None:
        self.high = upper.high
        self.policies += upper.policies
        self.exposure += upper.exposure
        self.losses += upper.losses


def _merge(sorted_bands: list[_Band], min_policies: int) -> list[_Band]:
    """Merge sparse bands in place. Bands are keyed by lower bound, and a merge keeps the lower key."""
    bands = {band.low: band for band in sorted_bands}
    next_key = dict(pairwise(bands))
    prev_key = {upper: lower for lower, upper in next_key.items()}
    heap = sorted((band.policies, band.low) for band in sorted_bands)
    while len(bands) > 1 and heap[0][0] < min_policies:
        policy_count, key = heapq.heappop(heap)
        if key not in bands or bands[key].policies != policy_count:
            continue
        neighbours = [
            other
            for other in (prev_key.get(key), next_key.get(key))
            if other is not None
        ]
        cost_diffs = [abs(bands[other].cost - bands[key].cost) for other in neighbours]
        lower, upper = sorted([key, neighbours[cost_diffs.index(min(cost_diffs))]])
        bands[lower].absorb(bands.pop(upper))
        next_key[lower] = next_key.get(upper)
        prev_key[next_key[lower]] = lower
        heapq.heappush(heap, (bands[lower].policies, lower))
    return list(bands.values())
