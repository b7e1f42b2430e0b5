"""Data-driven segmentation of policies by burning cost.

Segments are the leaves of a regression tree grown best-first. Each Spark pass aggregates histograms
for all unevaluated segments, and splits are chosen from those histograms, so the number of passes
is roughly the depth of the tree.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log10,
    pmod,
    posexplode,
    struct,
)

from ratewright.basis import RELIABLE_CELL_POLICIES
from ratewright.operators.segments import segment_sums
from ratewright.session import materialize
from ratewright.sources.tables import create_small_table

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_SUMS = ["policy_count", "exposure", "losses"]

# An inclusive range for each factor.
Box = tuple[tuple[int, int], ...]


class _SplitCandidate(NamedTuple):
    """A box's totals, its best split and the gain from that split."""

    policy_count: int
    exposure: float
    burning_cost: float
    gain: float
    halves: tuple[Box, ...]


def discover_segments(
    base: DataFrame,
    factors: Sequence[str],
    max_segments: int = 16,
    min_policies: int = RELIABLE_CELL_POLICIES,
) -> DataFrame:
    """Segment policies by ranges of integer factors, ranked by descending burning cost.

    Policies with a null in any of the factors are excluded.
    """
    bounds_ddl = ", ".join(f"{name}_low int, {name}_high int" for name in factors)
    metrics_ddl = "policy_count bigint, earned_exposure double, burning_cost double"
    schema = f"segment_no int, {bounds_ddl}, {metrics_ddl}"

    bins = [_bin_upper_bound(col(name)).alias(name) for name in factors]
    cells = materialize(segment_sums(base.dropna(subset=list(factors)), bins))
    root = _bounding_box(cells, factors)
    if root is None:
        return create_small_table(base.sparkSession, [], schema)

    candidates: dict[Box, _SplitCandidate] = {}
    segments = [root]
    while pending := [box for box in segments if box not in candidates]:
        for i, histograms in _histograms(cells, factors, root, pending).groupby("box"):
            candidates[pending[i]] = _find_best_split(
                pending[i], histograms, min_policies
            )
        segments = _select_segments(root, candidates, max_segments)

    segments.sort(key=lambda box: (-candidates[box].burning_cost, box))
    rows = [
        (
            segment_no,
            *(bound for bounds in box for bound in bounds),
            *candidates[box][:3],
        )
        for segment_no, box in enumerate(segments, 1)
    ]
    return create_small_table(base.sparkSession, rows, schema)


def _bin_width(value: Column) -> Column:
    exponent = floor(log10(greatest(F.abs(value.cast("long")), lit(10))))
    return F.pow(lit(10), exponent - 1).cast("long")


def _bin_upper_bound(value: Column) -> Column:
    """Round up to two significant digits, giving under 1,500 bins for any 32-bit factor."""
    return least(value + pmod(-value.cast("long"), _bin_width(value)), lit(_INT_MAX))


def _bounding_box(cells: DataFrame, factors: Sequence[str]) -> Box | None:
    """Return the bounding box of all cells, or None if there are no cells."""
    bounds = (
        struct(F.min(name) - _bin_width(F.min(name)) + 1, F.max(name))
        for name in factors
    )
    count, *bounds = cells.agg(F.count("*"), *bounds).first()
    return tuple((max(low, _INT_MIN), high) for low, high in bounds) if count else None


def _histograms(
    cells: DataFrame, factors: Sequence[str], root: Box, boxes: Sequence[Box]
) -> pd.DataFrame:
    """Aggregate cells by box, factor and bin. The boxes must be disjoint and within ``root``."""

    def build_predicate(box: Box) -> str:
        narrowed = (
            (name, span)
            for name, span, root_span in zip(factors, box, root)
            if span != root_span
        )
        conditions = (
            f"`{name}` BETWEEN {low} AND {high}" for name, (low, high) in narrowed
        )
        return " AND ".join(conditions) or "true"

    when_clauses = " ".join(
        f"WHEN {build_predicate(box)} THEN {i}" for i, box in enumerate(boxes)
    )
    return (
        cells.withColumn("box", expr(f"CASE {when_clauses} END"))
        .dropna(subset="box")
        .select("box", posexplode(array(*factors)).alias("factor", "top"), *_SUMS)
        .groupBy("box", "factor", "top")
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
        .toArrow()
        .to_pandas()
    )


def _find_best_split(
    box: Box, histograms: pd.DataFrame, min_policies: int
) -> _SplitCandidate:
    """Find the split that maximises exposure-weighted between-segment variance of burning cost."""
    bins = histograms.set_index(["factor", "top"])[_SUMS].sort_index()
    parent = bins.loc[0].sum()
    totals = (
        int(parent.policy_count),
        parent.exposure,
        parent.losses / parent.exposure,
    )
    left = bins.groupby("factor").cumsum()
    left = left[
        left.policy_count.between(min_policies, parent.policy_count - min_policies)
    ]
    right = parent - left
    cost_diff = left.losses / left.exposure - right.losses / right.exposure
    gains = cost_diff**2 * left.exposure * right.exposure / parent.exposure
    if not (gains > 0).any():
        return _SplitCandidate(*totals, gain=0.0, halves=())

    factor, threshold = (int(key) for key in gains.idxmax())
    low, high = box[factor]
    children = tuple(
        (*box[:factor], s, *box[factor + 1 :])
        for s in ((low, threshold), (threshold + 1, high))
    )
    return _SplitCandidate(*totals, gains.max(), children)


def _select_segments(
    root: Box, candidates: dict[Box, _SplitCandidate], max_segments: int
) -> list[Box]:
    """Grow the tree from ``root`` using known splits, highest gain first, and return its leaves."""
    segments = [root]
    while len(segments) < max_segments:
        splittable = [
            box for box in segments if box in candidates and candidates[box].halves
        ]
        if not splittable:
            break
        best = max(splittable, key=lambda box: candidates[box].gain)
        segments.remove(best)
        segments += candidates[best].halves
    return segments
