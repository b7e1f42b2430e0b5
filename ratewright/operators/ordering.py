"""Compute running totals and global row positions without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    signum,
    spark_partition_id,
    struct,
)

from ratewright.functions.numeric import or_zero, integer_divide
from ratewright.session import materialize

# Resolution of the log-scale key histogram; all 64-bit keys fit in under 23,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256
# An oversized bucket at a slice boundary is split into equal-width buckets, repeatedly if needed.
_MAX_BUCKET_ROWS = 2_000
_FINER_BUCKETS = 4_096


def running_totals(
    rows: DataFrame,
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount, within each ``by`` group.

    The running total includes the current row. ``order`` must be unique within a group, so
    aggregate duplicates into one row with a count first.

    Rows are range-partitioned into blocks. Each block computes its own running total, offset by
    the subtotals of the group's preceding blocks (one block per partition). The blocks are
    checkpointed because the range boundaries could change if they were recomputed.
    """
    partitioned = rows.repartitionByRange(*by, *order)
    blocks = materialize(
        partitioned.withColumn("block", struct(spark_partition_id(), *by))
    )

    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    subtotals = blocks.groupBy("block", *by).agg(*sums)
    group_window = Window.partitionBy(*by).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "block",
        *(
            or_zero(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in amounts),
    )

    block_window = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        f"running_{name}": col(f"running_{name}") + F.sum(amount).over(block_window)
        for name, amount in amounts.items()
    }
    return blocks.join(offsets, "block").withColumns(running_columns).drop("block")


class KeyOrderedTable:
    """A table ordered by an integer key and then by its other columns, with nulls last.

    ``orderBy().offset().limit()`` sends ``offset + limit`` rows from every partition to one task.
    This class uses a small key histogram to find the key range containing the requested positions,
    then reads and ranks only that range. The histogram is refined where keys are too dense.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.rows = rows
        self.key = key
        log_magnitude = log1p(F.abs(col(key).cast("double")))
        bucket_id = floor(signum(key) * log_magnitude * _BUCKETS_PER_LOG_UNIT)
        self._buckets = self._histogram(rows, bucket_id)

    def _histogram(self, rows: DataFrame, bucket_id: Column) -> list[Row]:
        buckets = rows.groupBy(bucket_id).agg(
            F.min(self.key).alias("low"),
            F.max(self.key).alias("high"),
            F.count("*").alias("size"),
        )
        return sorted(buckets.collect(), key=lambda row: (row.low is None, row.low))

    def buckets_around(self, offset: int, count: int) -> list[tuple[int, Row]]:
        """Return ``(start position, bucket)`` for each bucket that overlaps the requested range."""
        while True:
            starts = accumulate((bucket.size for bucket in self._buckets), initial=0)
            overlapping = [
                (start, bucket)
                for start, bucket in zip(starts, self._buckets)
                if max(start, offset) < min(start + bucket.size, offset + count)
            ]
            boundary_buckets = (
                bucket for _, bucket in overlapping[:1] + overlapping[-1:]
            )
            oversized = [
                b
                for b in boundary_buckets
                if b.size > _MAX_BUCKET_ROWS and b.low != b.high
            ]
            if not oversized:
                return overlapping
            self._refine(oversized[0])

    def _refine(self, bucket: Row) -> None:
        width = (bucket.high - bucket.low) // _FINER_BUCKETS + 1
        sub_bucket_id = integer_divide(col(self.key) - bucket.low, width)
        index = self._buckets.index(bucket)
        bucket_rows = self.rows.filter(self._within([bucket]))
        self._buckets[index : index + 1] = self._histogram(bucket_rows, sub_bucket_id)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(bucket.size for bucket in self._buckets)

    def slice(self, offset: int, count: int) -> DataFrame:
        """Return ``count`` rows starting at zero-based ``offset``, with a ``position`` column."""
        columns = self.rows.columns
        overlapping = self.buckets_around(offset, count)
        if not overlapping:
            return self.rows.filter(lit(False)).withColumn(
                "position", lit(0).cast("long")
            )

        base_offset = overlapping[0][0]
        candidates = self.rows.filter(
            self._within([bucket for _, bucket in overlapping])
        )
        order = [asc_nulls_last(name) for name in dict.fromkeys([self.key, *columns])]
        running_counts = running_totals(
            candidates.groupBy(*columns).count(), order, {"rows": col("count")}
        )

        end = col("running_rows") + base_offset
        first = greatest(end - col("count"), lit(offset))
        last = least(end, lit(offset + count)) - 1
        positions = explode(sequence(first, last)).alias("position")
        return running_counts.filter(first <= last).select(*columns, positions)

    def _within(self, buckets: list) -> Column:
        """Build a predicate for rows in these contiguous buckets; the last may be the null-key bucket."""
        key = col(self.key)
        if buckets[-1].low is not None:
            return key.between(buckets[0].low, buckets[-1].high)
        return key.isNull() | (key >= lit(buckets[0].low))
