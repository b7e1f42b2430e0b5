"""Deduplicate rows by key and identify the duplicates.

Deduplication uses a sort-based aggregate, and a full split of a compressed file can exceed task
memory, so large tables are first shuffled into partitions of bounded size. A hot key holding a
third of the table fits in no such partition and may fill entire splits, so its rows are prefiltered
instead of sorted: only the few that are smaller than a sampled minimum are shuffled.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from ratewright.functions.numeric import finite_or_null
from ratewright.operators.reshape import join_null_safe
from ratewright.operators.skew import (
    MIN_HOT_ROWS,
    find_hot_keys,
    is_hot_or_null,
    estimate_key_skew,
)
from ratewright.session import materialize, stored
from ratewright.sources.files import Files

_NULLS_LAST_SENTINELS = {"int": 2**31, "double": math.inf}
_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TASK = 1_000_000
_MAX_PARTITION_SIZE_FACTOR = 4
_SMALL_BYTES = 8 * 1024 * 1024


def _nulls_last_sort_key(rows: DataFrame, key: str) -> Column:
    """Build a struct that sorts by the non-key columns, with nulls last.

    Structs sort nulls first, so a null is replaced with a sentinel larger than any valid value if
    its type has one. Columns of other types are preceded by an is-null flag.
    """
    fields = []
    for name, dtype in rows.drop(key).dtypes:
        if dtype in _NULLS_LAST_SENTINELS:
            value = finite_or_null(name) if dtype == "double" else col(name)
            fields.append(
                coalesce(value, lit(_NULLS_LAST_SENTINELS[dtype])).alias(name)
            )
        else:
            fields += [isnull(name).alias(f"{name}_is_null"), name]
    return struct(*fields)


def deduplicate_by_key(rows: DataFrame, key: str, in_ranges: bool = False) -> DataFrame:
    """Keep the first row per key, sorting by the other columns in schema order with nulls last.

    Null keys are treated as one key. NaN and infinities are treated as null and returned as null.
    With ``in_ranges``, the result is range-partitioned by key.

    Unless the input comes from small files, the keys and the hot keys' rows are sampled eagerly.
    The samples only determine how the work is distributed and do not affect the result.
    """
    if _fits_single_task(rows):
        return _min_row_per_key(
            rows.repartitionByRange(key) if in_ranges else rows, key
        )
    row_count, hot_keys = estimate_key_skew(rows, key)
    tasks = math.ceil(row_count / _ROWS_PER_TASK)
    if hot_keys:
        is_hot = is_hot_or_null(key, [value for value in hot_keys if value is not None])
        # At this fraction the sample fits in one task, and about ``tasks`` rows remain per hot key.
        rows = _prefilter_candidates(
            rows, key, rows.filter(is_hot).sample(1 / tasks, seed=0)
        )
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    num_partitions = _num_shuffle_partitions(rows.sparkSession, tasks)
    use_default = num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return _min_row_per_key(
        repartition(key) if use_default else repartition(num_partitions, key), key
    )


def _num_shuffle_partitions(spark: SparkSession, tasks: int) -> int:
    """Return the number of shuffle partitions for an input sized for ``tasks`` tasks.

    Up to the bypass merge threshold, Spark writes rows straight to disk; above it, each map task
    buffers its entire split. Staying at the threshold uses less memory until partitions reach
    ``_MAX_PARTITION_SIZE_FACTOR`` times their target size.
    """
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return (
        min(tasks, threshold)
        if tasks <= _MAX_PARTITION_SIZE_FACTOR * threshold
        else tasks
    )


def _fits_single_task(rows: DataFrame) -> bool:
    """Return whether the input comes from files small enough to sort in a single task."""
    paths = rows.inputFiles()
    cumulative_sizes = accumulate(map(Files(rows.sparkSession).size, paths))
    return bool(paths) and all(size <= _SMALL_BYTES for size in cumulative_sizes)


def _prefilter_candidates(rows: DataFrame, key: str, sample: DataFrame) -> DataFrame:
    """Keep each key's minimum sampled row, any smaller rows, and all rows of unsampled keys.

    The result contains every key's true minimum, regardless of which rows were sampled. One row
    per sampled key is broadcast.
    """
    sample_mins = materialize(_min_row_per_key(sample, key))
    bounds = sample_mins.select(
        col(key).alias("_key"), _nulls_last_sort_key(sample_mins, key).alias("_bound")
    )
    at_or_above_bound = col(key).eqNullSafe(col("_key")) & (
        _nulls_last_sort_key(rows, key) >= col("_bound")
    )
    return rows.join(broadcast(bounds), at_or_above_bound, "left_anti").unionByName(
        sample_mins
    )


def _min_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    def restore_column(name: str, dtype: str) -> Column:
        value = col(f"least.{name}")
        if dtype not in _NULLS_LAST_SENTINELS:
            return value
        return when(value < _NULLS_LAST_SENTINELS[dtype], value.cast(dtype)).alias(name)

    with_sort_key = rows.select(key, _nulls_last_sort_key(rows, key).alias("rank"))
    min_rows = with_sort_key.groupBy(key).agg(F.min("rank").alias("least"))
    return min_rows.select(
        key,
        *(restore_column(name, dtype) for name, dtype in rows.dtypes if name != key),
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus the aggregates in ``extra_aggs``."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("latest"), *extra_aggs
    )
    return latest.select("*", "latest.*").drop("latest")


def flag_first_per_key(
    rows: DataFrame, key: str, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Add a ``chosen`` flag that is true for the rows :func:`deduplicate_by_key` would keep.

    Regular keys are ranked with a window. Hot keys would skew the window, so their rows are stored
    separately with unique ids. Each hot key's first row is found by aggregation and its id broadcast.
    """
    sort_key = _nulls_last_sort_key(rows, key)
    is_hot = is_hot_or_null(key, find_hot_keys(rows, key, min_hot_rows))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(sort_key))
    regular_rows = rows.filter(~is_hot).withColumn("chosen", row_number == 1)

    hot_rows = stored(
        rows.filter(is_hot).withColumn("row_no", monotonically_increasing_id()), "hot"
    )
    first_row_ids = hot_rows.groupBy(key).agg(
        F.min(struct(sort_key, "row_no"))["row_no"].alias("winner")
    )
    joined = join_null_safe(hot_rows, broadcast(first_row_ids), [key])
    is_first = (col("row_no") == col("winner")).alias("chosen")
    return regular_rows.unionByName(joined.select(*rows.columns, is_first))


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers each group of identical rows from 1.

    Identical rows are counted, then regenerated in chunks that are distributed across the cluster.
    """
    chunk_starts = sequence(lit(1), col("count"), lit(_COPIES_PER_CHUNK))
    chunks = (
        rows.groupBy(*rows.columns).count().withColumn("start", explode(chunk_starts))
    )
    chunk_end = least(col("start") + _COPIES_PER_CHUNK - 1, "count")
    copy_numbers = explode(sequence("start", chunk_end)).alias("copy")
    # An explicit partition count stops Spark from coalescing these small rows into one partition.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions, "start", *rows.columns).select(
        *rows.columns, copy_numbers
    )
