"""Rating bands: ordered ranges of a numeric factor, with labels that sort in band order."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from ratewright.functions.numeric import as_column


class Band(NamedTuple):
    """An inclusive range from ``low`` (optional) to ``high``. Earlier bands take precedence."""

    label: str
    high: int
    low: int | None = None

    def holds(self, value: Column) -> Column:
        """Return whether the value is within the band's range."""
        return (
            value <= self.high
            if self.low is None
            else value.between(self.low, self.high)
        )


@dataclass(frozen=True)
class Banding:
    """Rules for binning column ``factor`` into the band column ``name``.

    Each value is assigned to the first matching band. Unmatched values, including null, fall back
    to ``rest``, so every policy has a band.
    """

    name: str
    factor: str
    bands: tuple[Band, ...]
    rest: str

    def labels(self, prefixed: bool = True) -> list[str]:
        """Return all labels in band order, with or without the numeric sort prefix."""
        labels = [*(band.label for band in self.bands), self.rest]
        return labels if prefixed else [label.split("_", 1)[-1] for label in labels]

    def label(self, value: Column | str | None = None, prefixed: bool = True) -> Column:
        """Return the band label for ``value``, which defaults to the factor column."""
        return self._choose(value, self.labels(prefixed)).alias(self.name)

    def index(self, value: Column | str | None = None) -> Column:
        """Return the zero-based band index, which is cheaper to shuffle than the label."""
        return self._choose(value, list(range(len(self.bands) + 1))).alias(self.name)

    def label_at(self, index: Column | str, prefixed: bool = True) -> Column:
        """Return the label for a band index produced by :meth:`index`."""
        return lit(self.labels(prefixed))[as_column(index)].alias(self.name)

    def _choose(self, value: Column | str | None, outputs: list) -> Column:
        value = as_column(self.factor if value is None else value)
        case_expr = when(self.bands[0].holds(value), outputs[0])
        for band, output in zip(self.bands[1:], outputs[1:]):
            case_expr = case_expr.when(band.holds(value), output)
        return case_expr.otherwise(outputs[-1])


# Band boundaries and labels used by the tariff.
DRIVER_AGE = Banding(
    name="age_band",
    factor="driv_age",
    bands=(
        Band("1_18-24", 24),
        Band("2_25-34", 34),
        Band("3_35-44", 44),
        Band("4_45-54", 54),
        Band("5_55-64", 64),
        Band("6_65-74", 74),
    ),
    rest="7_75+",
)
VEHICLE_AGE = Banding(
    name="veh_age_band",
    factor="veh_age",
    bands=(Band("1_0-1", 1), Band("2_2-5", 5), Band("3_6-10", 10), Band("4_11-15", 15)),
    rest="5_16+",
)
BONUS_MALUS = Banding(
    name="bm_band",
    factor="bonus_malus",
    bands=(
        Band("1_floor (BM=50)", 50, low=50),
        Band("2_51-70", 70),
        Band("3_71-100", 100),
    ),
    rest="4_101+",
)

BANDINGS = {banding.name: banding for banding in (DRIVER_AGE, VEHICLE_AGE, BONUS_MALUS)}
