"""Model factors. Each has a fixed list of levels, so model size is independent of portfolio size."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    split,
    when,
)

from ratewright.functions.bands import Banding
from ratewright.functions.numeric import or_zero
from ratewright.session import materialize
from ratewright.sources.tables import create_small_table

OTHER = "other"
_MAX_BROADCAST_LEVELS = 100_000

Totals = dict[str, dict[str, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Factor:
    """A factor's levels and the ``code`` expression that maps a policy to its level index.

    In an ``ordered`` factor, adjacent levels are similar and the last level is for nulls. A
    high-cardinality factor uses the lookup table ``codes``, with the factor's name as the join key.
    """

    name: str
    levels: tuple
    code: Column
    ordered: bool = False
    codes: DataFrame | None = None

    @property
    def column(self) -> str:
        """The name of the factor's code column."""
        return f"{self.name}_code"

    def label(self) -> Column:
        """Decode each row's code to its level label."""
        levels = from_json(lit(json.dumps(self.levels)), "array<string>")
        return levels[col(self.column)].alias(self.name)

    def lookup(self, values: Sequence[float]) -> Column:
        """Look up each row's value by its code, given one value per level."""
        # One string literal is much faster to send to the JVM than one literal per value.
        values_csv = ",".join(repr(float(value)) for value in values)
        return split(lit(values_csv), ",").cast("array<double>")[col(self.column)]


def banded_factor(banding: Banding) -> Factor:
    """Build a factor whose levels are rating bands."""
    return Factor(banding.name, tuple(banding.labels()), banding.index())


def categorical_factor(
    name: str, categories: Sequence[str], value: Column | None = None
) -> Factor:
    """Build a factor with one level per category, plus 'other' for unknown values and nulls."""
    levels = (*(level for level in dict.fromkeys(categories) if level != OTHER), OTHER)
    position = array_position(lit(list(levels)), col(name) if value is None else value)
    # An unknown value has position 0, which wraps around to the last level.
    return Factor(name, levels, pmod(or_zero(position) - 1, len(levels)))


def _within(value: Column | str, low: int, high: int) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def ordinal_factor(
    name: str, low: int, high: int, scaled: Column | None = None
) -> Factor:
    """Build an ordered factor with one level per integer value of a column or its ``scaled`` form.

    Out-of-range values are clamped to ``low`` or ``high``.
    """
    levels = (*range(low, high + 1), None)
    level_index = _within(name if scaled is None else floor(scaled), low, high) - low
    code = when(isnull(name), len(levels) - 1).otherwise(level_index)
    return Factor(name, levels, code, ordered=True)


def integer_factor(name: str, low: int, high: int) -> Factor:
    """Build an ordered factor with one level per integer, treating out-of-range values as null."""
    levels = (*range(low, high + 1), None)
    code = when(col(name).between(low, high), col(name) - low).otherwise(
        len(levels) - 1
    )
    return Factor(name, levels, code, ordered=True)


def log_binned_factor(name: str, low: int, high: int, growth: float) -> Factor:
    """Build an ordered factor of log-spaced bins, with ratio ``growth`` between successive edges."""
    log_scaled = log(_within(name, low, high) / low) / math.log(growth)
    return ordinal_factor(name, 0, int(math.log(high / low, growth)), log_scaled)


def region_factor(regions: DataFrame, extra_names: Sequence[str] = ()) -> Factor:
    """Build a factor of any cardinality from the canonical region names and ``extra_names``."""
    canonical_names = sorted(
        regions.select("region_canonical").toArrow().column(0).to_pylist()
    )
    region_names = [
        name
        for name in dict.fromkeys([*canonical_names, *extra_names])
        if name != OTHER
    ]
    codes_df = create_small_table(
        regions.sparkSession, enumerate(region_names), "region_code int, region string"
    )
    if len(region_names) <= _MAX_BROADCAST_LEVELS:
        codes_df = broadcast(codes_df)
    code = coalesce("region_code", lit(len(region_names)))
    return Factor("region", (*region_names, OTHER), code, codes=codes_df)


def with_factor_codes(policies: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Add each factor's code column to ``policies``."""
    for factor in factors:
        if factor.codes is not None:
            policies = policies.join(factor.codes, factor.name, "left")
    return policies.withColumns(
        {factor.column: factor.code.cast("int") for factor in factors}
    )


def aggregate_model_cells(
    base_df: DataFrame, factors: Sequence[Factor], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum ``measures`` per combination of factor levels, giving a model's sufficient statistics."""
    grouped = with_factor_codes(base_df, factors).groupBy(
        *(factor.column for factor in factors)
    )
    return materialize(
        grouped.agg(
            *(F.sum(expr).cast("double").alias(name) for name, expr in measures.items())
        )
    )


def level_totals(cells_df: DataFrame, factors: Sequence[Factor]) -> Totals:
    """Collect an array of per-level totals for each factor and measure."""
    code_columns = [factor.column for factor in factors]
    measures = [name for name in cells_df.columns if name not in code_columns]
    exploded_df = cells_df.select(
        posexplode(array(*code_columns)).alias("factor", "level"), *measures
    )
    totals_df = exploded_df.groupBy("factor", "level").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    totals = {
        f.name: {name: np.zeros(len(f.levels)) for name in measures} for f in factors
    }
    for row in totals_df.collect():
        for name in measures:
            totals[factors[row.factor].name][name][row.level] = row[name] or 0.0
    return totals


def grand_total(totals: Totals, measure: str) -> float:
    """Return a measure's portfolio total. Summing over any factor's levels gives the same result."""
    return float(next(iter(totals.values()))[measure].sum())
