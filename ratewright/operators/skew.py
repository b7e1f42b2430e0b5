"""Skew-aware joins for tables dominated by a hot key, such as a fleet's id."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from ratewright.session import materialize

# Keys with at most this many rows fit comfortably in one task and need no skew handling.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000
_SAMPLE_RATE = 0.001
# Bit offsets into a key's hash, used to select its three bits in a Bloom filter word.
_BLOOM_HASH_SHIFTS = (46, 52, 58)


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS) -> list:
    """Return the non-null keys with more than ``min_rows`` rows.

    The result is limited to the ``MAX_HOT_KEYS`` most frequent keys, regardless of table size. Any
    key beyond that limit has under ``1 / MAX_HOT_KEYS`` of the rows and uses the regular join.
    """
    counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    hot_counts = counts.filter(col("count") > min_rows).orderBy(desc("count"), key)
    return [row[key] for row in hot_counts.take(MAX_HOT_KEYS)]


def estimate_key_skew(rows: DataFrame, key: str) -> tuple[int, list]:
    """Estimate the row count and the hot keys, including null, from a sample."""
    counts = materialize(
        rows.select(key).sample(_SAMPLE_RATE, seed=0).groupBy(key).count()
    )
    [sample_size] = counts.agg(F.sum("count")).first()
    hot_counts = counts.filter(col("count") > MIN_HOT_ROWS * _SAMPLE_RATE).orderBy(
        desc("count"), key
    )
    return round((sample_size or 0) / _SAMPLE_RATE), [
        row[key] for row in hot_counts.take(MAX_HOT_KEYS)
    ]


def is_hot_or_null(key: str, hot_keys: list) -> Column:
    """Return a predicate for rows with a hot or null key, which must not be shuffled by ``key``."""
    return col(key).isNull() | col(key).isin(hot_keys)


def skew_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join skewed ``rows`` to a large ``lookup`` that has one row per key.

    Rows with a hot key avoid the shuffle through a broadcast join to the few lookup rows they need.
    The rest use a regular join. AQE skew join optimization is not a substitute: it does not apply
    when the lookup comes directly from an aggregation on the same key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = find_hot_keys(rows, key, min_hot_rows)
    is_skewed = is_hot_or_null(key, hot_keys)
    hot_lookup = broadcast(lookup.filter(col(key).isin(hot_keys)))
    non_skewed_joined = rows.filter(~is_skewed).join(lookup, key, how)
    return non_skewed_joined.unionByName(
        rows.filter(is_skewed).join(hot_lookup, key, how)
    )


def broadcast_if_few(keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``max_keys`` rows.

    With the hint, the other table is only scanned; without it, the join shuffles both sides. This
    triggers a count, so ``keys`` should come from a stored or checkpointed table.
    """
    return broadcast(keys) if keys.count() <= max_keys else keys


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``keys`` on all its columns."""
    hinted_keys = broadcast_if_few(keys, MAX_BROADCAST_KEYS)
    if hinted_keys is not keys:
        return rows.join(hinted_keys, keys.columns, "left_semi").select(*rows.columns)
    candidates, _ = _split_by_bloom_filter(rows, keys)
    # Spark would push a semi join below the Bloom filter and shuffle every row.
    return candidates.join(keys.distinct(), keys.columns).select(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` with no match in ``keys``. Both inputs may be scanned several times."""
    hinted_keys = broadcast_if_few(keys, MAX_BROADCAST_KEYS)
    if hinted_keys is not keys:
        return rows.join(hinted_keys, keys.columns, "left_anti").select(*rows.columns)
    candidates, unmatched = _split_by_bloom_filter(rows, keys)
    # Spark would push an anti join below the Bloom filter and shuffle every row.
    joined = candidates.join(
        keys.distinct().withColumn("_found", lit(1)), keys.columns, "left"
    )
    return unmatched.unionByName(joined.filter(isnull("_found")).drop("_found"))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches and definite non-matches without shuffling them.

    A Bloom filter of bounded size is built from ``keys`` and broadcast. More keys only raise the
    false positive rate, passing more rows to the exact join that follows.
    """
    key_hash = xxhash64(
        *(col(c).try_cast(rows.schema[c].dataType) for c in keys.columns)
    )
    word_index = pmod(key_hash, MAX_BROADCAST_KEYS)
    positions = (
        (shiftrightunsigned(key_hash, n) % 64).cast("int") for n in _BLOOM_HASH_SHIFTS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_hit = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(is_hit).select(*rows.columns), probed.filter(~is_hit).select(
        *rows.columns
    )
