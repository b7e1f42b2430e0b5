"""Accident years and calendar quarters, independent of the session's time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    md5,
    pmod,
    quarter,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from ratewright.basis import ACCIDENT_YEAR_WEIGHTS
from ratewright.functions.numeric import as_column

_MICROS_PER_HOUR = 3_600_000_000


def hash_split(key: Column | str, weights: Mapping[int | str, int]) -> Column:
    """Hash keys to labels in proportion to integer ``weights``; a null key gets the last label.

    The bucket comes from the first 8 hex digits of the MD5 of the key as a string, so assignments
    are stable across runs and reproducible in other systems.
    """
    digest = md5(as_column(key).cast("string"))
    num_buckets = sum(weights.values())
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("long") % num_buckets
    labels = concat(*(array_repeat(lit(label), n) for label, n in weights.items()))
    return labels[coalesce(bucket.cast("int"), lit(num_buckets - 1))]


def accident_year(idpol: Column | str = "idpol") -> Column:
    """Return the accident year assigned to a policy id."""
    return hash_split(idpol, ACCIDENT_YEAR_WEIGHTS).alias("accident_year")


def sum_in_year(year: int, value: Column | str) -> Column:
    """Sum the values for one accident year, returning null if no rows match."""
    return F.sum(when(col("accident_year") == year, as_column(value)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / 86_400)
    return date_from_unix_date(epoch_days.cast("int"))


def quarter_index(date: Column | str) -> Column:
    """Return a date's quarter as a sequential index, so that quarters can be subtracted."""
    return F.year(date) * 4 + quarter(date) - 1


def quarter_start(index: Column | str) -> Column:
    """Return the first day of the quarter for an index from :func:`quarter_index`."""
    index = as_column(index)
    return make_date(floor(index / 4).cast("int"), pmod(index, 4) * 3 + 1, lit(1))


def more_than_hours_apart(start: Column | str, end: Column | str, hours: int) -> Column:
    """Return whether the elapsed time from ``start`` to ``end`` strictly exceeds ``hours``."""
    return unix_micros(end) - unix_micros(start) > hours * _MICROS_PER_HOUR
