"""Transition rules for the bonus-malus scale."""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    element_at,
    greatest,
    least,
    lit,
    when,
)

from ratewright.functions.numeric import clamp, integer_divide


@dataclass(frozen=True)
class BonusMalusScale:
    """A scale whose coefficient decreases with each claim-free year and increases with each claim.

    Steps are integer percentages because 95% of 130 or 70 ends in exactly .5, which floating-point
    error could round in either direction.
    """

    floor: int = 50
    ceiling: int = 350
    bonus_pct: int = 95
    malus_pct: int = 125
    horizon_years: int = 25
    rounding: Literal["half_up", "down"] = "half_up"

    @property
    def _carry_pct(self) -> int:
        return {"half_up": 50, "down": 0}[self.rounding]

    def after_claim_free_year(self, value: Column) -> Column:
        """Return next year's coefficient. Nulls and values at or below the floor are unchanged."""
        discounted = integer_divide(
            value.cast("long") * self.bonus_pct + self._carry_pct, 100
        )
        clamped = greatest(discounted.cast("int"), lit(self.floor))
        return when(value > self.floor, clamped).otherwise(value)

    def path(self, start: Column) -> Column:
        """Return an array of claim-free coefficients from ``start`` until the floor or horizon."""

        def append_next_year(acc: Column, _year: Column) -> Column:
            last = element_at(acc, -1)
            extended = array_append(acc, self.after_claim_free_year(last))
            return when(last > self.floor, extended).otherwise(acc)

        return aggregate(
            array_repeat(lit(0), self.horizon_years), array(start), append_next_year
        )

    def at_renewal(self, value: Column, claim_count: Column) -> Column:
        """Return the coefficient after a year with ``claim_count`` claims, clamped to the scale."""
        malus = self.malus_pct / 100
        # This many claims raise even a coefficient of 1 to the ceiling.
        max_claims = math.ceil(math.log(self.ceiling, malus))
        surcharged = value * F.pow(lit(malus), least(claim_count, lit(max_claims)))
        renewed = when(
            claim_count > 0, F.floor(surcharged + self._carry_pct / 100)
        ).otherwise(self.after_claim_free_year(value))
        return clamp(renewed, self.floor, self.ceiling).cast("int")


STANDARD_SCALE = BonusMalusScale()
