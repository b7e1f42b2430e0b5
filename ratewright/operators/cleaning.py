"""Stage the raw tables into one validated, standardised row per policy and per claim."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when
from pyspark.sql.types import FractionalType, IntegralType

from ratewright.basis import MAX_DRIVER_AGE, MIN_DRIVER_AGE
from ratewright.functions.bands import BANDINGS
from ratewright.functions.periods import accident_year
from ratewright.operators.dedup import deduplicate_by_key, flag_first_per_key
from ratewright.sources.schemas import RAW_POLICIES, STAGED_POLICIES

POLICY_COLUMNS = tuple(STAGED_POLICIES.names)
# Staging preserves the raw column order and appends the accident year.
STAGED_NAMES = dict(zip(RAW_POLICIES.names, POLICY_COLUMNS))


def _null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it can be negated safely."""
    return coalesce(condition, lit(False))


def has_valid_age() -> Column:
    """Check whether a raw policy row's driver age is within the allowed range."""
    return _null_as_false(col("drivage").between(MIN_DRIVER_AGE, MAX_DRIVER_AGE))


def has_valid_exposure() -> Column:
    """Check whether a raw policy row's exposure is positive and at most one year."""
    return _null_as_false((col("exposure") > 0) & (col("exposure") <= 1))


def in_valid_ranges() -> Column:
    """Check whether a raw policy row has a valid age and exposure. Bad values are never repaired."""
    return has_valid_age() & has_valid_exposure()


def is_payable(amount_col: str) -> Column:
    """Check whether a claim amount is finite and positive. A null amount gives null."""
    return (col(amount_col) > 0) & (col(amount_col) < math.inf)


def conform_policies(raw: DataFrame) -> DataFrame:
    """Rename and cast the raw policy columns to the staged schema, and trim the brand.

    Column names are matched case-insensitively. Other columns pass through unchanged.
    """
    columns = []
    for field in raw.schema:
        name = field.name.lower()
        value = col(field.name)
        if name in STAGED_NAMES:
            target_type = RAW_POLICIES[name].dataType
            if isinstance(field.dataType, FractionalType) and isinstance(
                target_type, IntegralType
            ):
                value = F.round(value)
            if field.dataType != target_type:
                value = value.cast(target_type)
            value = (trim(value) if name == "vehbrand" else value).alias(
                STAGED_NAMES[name]
            )
        columns.append(value)
    return raw.select(*columns)


def match_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Look up ``region_key`` and ``region_canonical``, which are null for unknown regions.

    Matching ignores case and leading or trailing spaces, but not tabs, no-break spaces or accents.
    """
    return df.join(regions, lower(trim("region")) == col("region_key"), "left")


def canonicalize_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Map regions to canonical names. Unknown ones are only trimmed, so tests can report them."""
    canonical = coalesce("region_canonical", trim("region"))
    return match_region(df, regions).withColumn("region", canonical).select(*df.columns)


def select_policy_columns(policies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select from staged policies, where ``columns`` may also name rating bands."""
    return policies.select(
        *(BANDINGS[c].label() if c in BANDINGS else c for c in columns)
    )


def deduplicate_raw_policies(
    raw: DataFrame, columns: Sequence[str] = (), range_partition: bool = False
) -> DataFrame:
    """Deduplicate raw policies by id without validating, keeping the inputs needed for ``columns``.

    Duplicates are ranked by their columns in schema order, so columns after the last required one
    cannot affect the output. They are pruned from both the scan and the shuffle.
    """
    required = {
        "driv_age",
        *(BANDINGS[c].factor if c in BANDINGS else c for c in columns),
    }
    num_columns = max(
        i for i, name in enumerate(STAGED_NAMES.values(), 1) if name in required
    )
    return deduplicate_by_key(
        raw.select(*list(STAGED_NAMES)[:num_columns]), "idpol", range_partition
    )


def stage_policies(
    raw: DataFrame,
    regions: DataFrame,
    columns: Sequence[str] = POLICY_COLUMNS,
    range_partition: bool = False,
) -> DataFrame:
    """Return the cleaned policies with the requested ``columns``, which may include rating bands.

    Deduplication runs before validation, so a policy is dropped if its retained row is invalid,
    even if it has a valid duplicate. With ``range_partition``, rows are range-partitioned by id.
    """
    return (
        flag_valid_policies(raw, regions, columns, range_partition)
        .filter("is_valid")
        .drop("is_valid")
    )


def flag_valid_policies(
    raw: DataFrame,
    regions: DataFrame,
    columns: Sequence[str],
    range_partition: bool = False,
) -> DataFrame:
    """Return the staged ``columns`` of the deduplicated policies, with an ``is_valid`` flag."""
    flagged = deduplicate_raw_policies(raw, columns, range_partition).withColumn(
        "is_valid", in_valid_ranges()
    )
    policies = conform_policies(flagged)
    if "region" in columns:
        policies = canonicalize_region(policies, regions)
    if "accident_year" in columns:
        policies = policies.select("*", accident_year())
    return select_policy_columns(policies, [*columns, "is_valid"])


def rejected_policies(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`stage_policies` drops, with the rejection ``reason``."""
    reason = (
        when(~col("chosen"), "duplicate")
        .when(~has_valid_age(), "bad_age")
        .when(~has_valid_exposure(), "bad_exposure")
    )
    flagged = flag_first_per_key(raw.select(*STAGED_NAMES), "idpol")
    return flagged.select(*STAGED_NAMES, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def stage_claims(raw: DataFrame) -> DataFrame:
    """Stage claims with a finite, positive amount. Identical rows are kept as separate claims."""
    payable = raw.filter(is_payable("claimamount"))
    return payable.select("idpol", col("claimamount").alias("claim_amount"))


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`stage_claims` drops, with the rejection ``reason``."""
    is_finite = F.abs("claimamount") < math.inf
    reason = when(is_finite, "not_positive").otherwise("unvalued")
    return raw.filter(~_null_as_false(is_payable("claimamount"))).withColumn(
        "reason", reason
    )
