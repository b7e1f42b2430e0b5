"""Inject known faults into copies of the raw tables to verify that the cleaning rules catch them."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    lit,
    lower,
    upper,
    when,
)

from ratewright.operators.ordering import KeyOrderedTable
from ratewright.operators.skew import MAX_BROADCAST_KEYS, skew_lookup_join


class Fault(NamedTuple):
    """A corruption of ``column`` for every policy with a row in this position range, in id order."""

    column: str
    spoil: Callable[[Column], Column]
    offset: int
    count: int


def _pad_with(before: str, after: str) -> Callable[[Column], Column]:
    return lambda text: concat(lit(before), text, lit(after))


def _set_to(value: float | None) -> Callable[[Column], Column]:
    return lambda _: lit(value)


# The standard faults, with the offset and number of rows that each one targets.
POLICY_FAULTS = (
    Fault("region", lower, offset=100, count=200),
    Fault("region", upper, offset=300, count=150),
    Fault("region", _pad_with("  ", "  "), offset=450, count=100),
    Fault("vehbrand", _pad_with("", " "), offset=550, count=100),
    Fault("drivage", _set_to(999), offset=1500, count=10),
    Fault("drivage", _set_to(-5), offset=1510, count=10),
    Fault("exposure", _set_to(-0.5), offset=3000, count=5),
    Fault("exposure", _set_to(999.0), offset=3005, count=5),
)
CLAIM_FAULTS = (Fault("claimamount", _set_to(None), offset=0, count=30),)
DUPLICATES_OFFSET = 300_000
DUPLICATES_COUNT = 50


def apply_faults(ordered: KeyOrderedTable, faults: Sequence[Fault]) -> DataFrame:
    """Apply the faults in sequence, in a single pass over the ordered table."""
    rows, key = ordered.rows, ordered.key
    start = min(fault.offset for fault in faults)
    span = max(fault.offset + fault.count for fault in faults) - start
    fault_flags = (
        bool_or(col("position").between(f.offset, f.offset + f.count - 1)).alias(
            f"hit_{i}"
        )
        for i, f in enumerate(faults)
    )
    target_keys = ordered.slice(start, span).groupBy(key).agg(*fault_flags)

    if span <= MAX_BROADCAST_KEYS:
        flagged = rows.join(broadcast(target_keys), key, "left")
    else:
        flagged = skew_lookup_join(rows, target_keys, key, "left")
    for i, fault in enumerate(faults):
        value = col(fault.column)
        corrupted = when(col(f"hit_{i}"), fault.spoil(value)).otherwise(value)
        flagged = flagged.withColumn(fault.column, corrupted)
    return flagged.select(*rows.columns)


def duplicates(
    ordered: KeyOrderedTable,
    offset: int = DUPLICATES_OFFSET,
    count: int = DUPLICATES_COUNT,
) -> DataFrame:
    """Return exact duplicates of a range of rows to simulate a partial reload."""
    return ordered.slice(offset, count).drop("position")


def faulty_policies(raw_policies: DataFrame) -> DataFrame:
    """Inject the standard formatting errors, out-of-range values and duplicates into the policies."""
    ordered = KeyOrderedTable(raw_policies, "idpol")
    return apply_faults(ordered, POLICY_FAULTS).unionByName(duplicates(ordered))


def faulty_claims(raw_claims: DataFrame) -> DataFrame:
    """Set the claim amount to null for all claims of the first few policies."""
    return apply_faults(KeyOrderedTable(raw_claims, "idpol"), CLAIM_FAULTS)
