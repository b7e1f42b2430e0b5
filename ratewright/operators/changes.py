"""Deduplicate change feeds to the latest record per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ratewright.functions.numeric import as_column
from ratewright.functions.periods import accident_year
from ratewright.operators import cleaning
from ratewright.operators.dedup import latest_per_key

POLICY_VERSION = ("changed_at", "record_id")
CLAIM_VERSION = ("valued_at", "record_id")


def _rejection_reason() -> Column:
    """Return the reason a policy change is rejected, or null if it is valid."""
    return (
        when(col("idpol").isNull(), "no_policy_id")
        .when(col("change_type") == "cancel", None)
        .when(col("change_type") != "upsert", "unknown_change_type")
        .when(~cleaning.has_valid_age(), "bad_age")
        .when(~cleaning.has_valid_exposure(), "bad_exposure")
    )


def rejected_policy_changes(records: DataFrame) -> DataFrame:
    """Return the feed records that fail validation, with the rejection ``reason``."""
    return records.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def latest_policy_changes(
    records: DataFrame, regions: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each policy's latest valid record, staged, with its version and ``cancelled`` flag.

    ``per`` adds columns to the deduplication key, e.g. to keep one record per policy per night.
    """
    valid = records.filter(_rejection_reason().isNull()).select(
        *cleaning.STAGED_NAMES,
        *POLICY_VERSION,
        *per,
        (col("change_type") == "cancel").alias("cancelled"),
    )
    latest = cleaning.conform_policies(
        latest_per_key(valid, ["idpol", *per], POLICY_VERSION)
    )
    staged = cleaning.canonicalize_region(latest, regions).select("*", accident_year())
    return staged.select(*cleaning.POLICY_COLUMNS, *POLICY_VERSION, *per, "cancelled")


def newer_policy_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep changes that are newer than their policy's stored version, or whose policy has none."""
    version = struct(*POLICY_VERSION)
    stored_versions = stored.dropna(subset="changed_at").select(
        "idpol", version.alias("held")
    )
    joined = changes.join(stored_versions, "idpol", "left")
    return joined.filter(col("held").isNull() | (version > col("held"))).drop("held")


def current_claims(claims: DataFrame) -> DataFrame:
    """Return the latest valuation of each claim, with its earliest ``reported_at``.

    The output has the same schema as the input and is unaffected by row order or duplicates, so
    stored claims can be updated incrementally by applying this to their union with new valuations.
    """
    reported_at = F.min("reported_at").alias("first_reported_at")
    latest = latest_per_key(claims, ["claim_id"], CLAIM_VERSION, reported_at)
    return latest.withColumn("reported_at", col("first_reported_at")).select(
        *claims.columns
    )


def valuations_as_claims(records: DataFrame) -> DataFrame:
    """Map claim feed records to the claims schema, using ``valued_at`` as ``reported_at``."""
    return records.select(
        "claim_id",
        "idpol",
        "loss_date",
        col("claimamount").alias("claim_amount"),
        "handler_note",
        "valued_at",
        col("valued_at").alias("reported_at"),
        "record_id",
    )


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union the before and after images of changed rows, with ``sign`` -1 and 1 respectively."""
    return before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )


def signed_value(value: Column | str) -> Column:
    """Apply the ``sign`` from :func:`signed_changes` to ``value``.

    Uses negation because multiplication could reduce a decimal's scale.
    """
    value = as_column(value)
    return when(col("sign") < 0, -value).otherwise(value)
