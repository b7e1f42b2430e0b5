"""Parquet tables written in numbered batches, for incremental jobs that read their own output.

Batch ``n`` reads only earlier batches and overwrites only its own directory, which is committed
once Spark writes the ``_SUCCESS`` marker. Rerunning an interrupted or committed batch is therefore
idempotent, and readers never see a partial batch. Superseded directories are not deleted.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratewright.operators.dedup import latest_per_key
from ratewright.operators.reshape import union_all
from ratewright.operators.skew import anti_join
from ratewright.session import materialize
from ratewright.sources.clustering import cluster_by_keys, lookup_by_keys
from ratewright.sources.tables import create_small_table
from ratewright.sources.warehouse import Warehouse

_PREFIX = "batch="
# Parquet skips whole pages, so small pages reduce read amplification for key lookups.
_PAGE_ROWS = 2_000
# Compaction tiers of a keyed table. A batch supersedes all earlier batches in lower tiers.
_TIERS = ("changes", "merged", "twice_merged", "snapshots")

_log = logging.getLogger(__name__)


class BatchTable:
    """A table partitioned by batch id, read as a full log or as individual snapshots."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._warehouse = warehouse
        self._root = warehouse.folder(name)

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/{_PREFIX}{batch_id}"

    def numbers(self, after: int = -1, before: int | None = None) -> list[int]:
        """Return the sorted committed batch ids strictly between ``after`` and ``before``."""
        fs = self._warehouse.files
        names = (name for name in fs.names(self._root) if name.startswith(_PREFIX))
        batch_ids = sorted(int(name.removeprefix(_PREFIX)) for name in names)
        # An interrupted batch is rerun before the next starts, so only the last can be uncommitted.
        if batch_ids and not fs.exists(f"{self._folder(batch_ids[-1])}/_SUCCESS"):
            batch_ids.pop()
        return [n for n in batch_ids if n > after and (before is None or n < before)]

    def last_number(self, before: int | None = None) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max(self.numbers(before=before), default=-1)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as the given batch and read it back."""
        writer = df.to(self.schema).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            self._folder(batch_id)
        )
        _log.info("Wrote %s", self._folder(batch_id))
        return self.read_numbered([batch_id]).drop("batch")

    def read_numbered(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        spark = self._warehouse.spark
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return create_small_table(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self._root)
        return reader.parquet(*(self._folder(batch_id) for batch_id in batch_ids))

    def size(self, batch_ids: list[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            self._warehouse.files.size(self._folder(batch_id)) for batch_id in batch_ids
        )

    def read_all(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered(self.numbers()).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch."""
        last_id = self.last_number(before)
        return self.read_numbered([last_id] if last_id >= 0 else []).drop("batch")


class KeyedTable:
    """A merge-on-read table with one current row per key. Upsert cost scales with batch size.

    Each batch writes only its changed rows, sorted by key so that later lookups avoid a full
    scan. To keep reads cheap, a tier is compacted into the next once it holds ``max_changes``
    batches. The full table is rewritten only when the accumulated changes reach half its size,
    or when the last compaction tier is full.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        keys: list[str],
        max_changes: int = 30,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tiers = [
            BatchTable(warehouse, f"{name}/{tier}", schema) for tier in _TIERS
        ]
        self._snapshots = self._tiers[-1]
        self._keys = keys
        self._max_changes = max_changes

    def last_number(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max(tier.last_number() for tier in self._tiers)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``."""
        *change_ids, snapshot_ids = self._current(before)
        snapshot_df = self._snapshots.read_numbered(snapshot_ids).drop("batch")
        if not any(change_ids):
            return snapshot_df
        changes_df = self._versions(change_ids)
        return self._without(snapshot_df, changes_df).unionByName(
            self._latest(changes_df)
        )

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows matching ``keys_df`` as they were prior to batch ``before``.

        ``keys_df`` is read twice. If it has only a key prefix, all rows with that prefix match.
        """
        active_ids = self._current(before)
        keys = [key for key in self._keys if key in keys_df.columns]
        matched_df = lookup_by_keys(self._versions(active_ids), keys_df.select(keys))
        return (
            self._latest(matched_df)
            if any(active_ids[:-1])
            else matched_df.drop("batch")
        )

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot (batch 0), sorted within partitions, with no copy or shuffle.

        A lookup reads one page from every file whose key range covers the key, so lookups are
        cheapest when ``df`` is range-partitioned by key.
        """
        self._snapshots.write(0, df.sortWithinPartitions(*self._keys))

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df`` as the given batch. It must have one row per new or changed key."""
        active_ids = self._current(before=batch_id)
        tier = self._tier_after(active_ids)
        if tier == 0:
            self._tiers[0].write(batch_id, df.sortWithinPartitions(*self._keys))
            return
        df = materialize(df.to(self._snapshots.schema))
        if self._tiers[tier] is not self._snapshots:
            existing_df = self._latest(self._versions(active_ids[:tier]))
            df = self._without(existing_df, df).unionByName(df)
        elif any(active_ids):
            df = self._without(self.read(batch_id), df).unionByName(df)
        self._tiers[tier].write(batch_id, cluster_by_keys(df, self._keys))

    def _current(self, before: int | None) -> list[list[int]]:
        """Return each tier's batch ids not superseded by a later compaction or snapshot."""
        active_ids = [self._snapshots.numbers(before=before)[-1:]]
        for tier in reversed(self._tiers[:-1]):
            compacted_up_to = max(
                (n for batch_ids in active_ids for n in batch_ids), default=-1
            )
            active_ids.insert(0, tier.numbers(compacted_up_to, before))
        return active_ids

    def _tier_after(self, active_ids: list[list[int]]) -> int:
        """Choose the target tier for the next batch. All lower tiers are compacted into it."""
        *change_ids, snapshot_ids = active_ids
        available_tiers = (
            n for n, ids in enumerate(change_ids) if len(ids) < self._max_changes
        )
        tier = (
            next(available_tiers, len(change_ids)) if snapshot_ids else len(change_ids)
        )
        if 0 < tier < len(change_ids):
            change_bytes = sum(
                table.size(ids) for table, ids in zip(self._tiers, change_ids)
            )
            return (
                len(change_ids)
                if 2 * change_bytes >= self._snapshots.size(snapshot_ids)
                else tier
            )
        return tier

    def _versions(self, ids_by_tier: Sequence[list[int]]) -> DataFrame:
        tier_dfs = [
            tier.read_numbered(ids)
            for tier, ids in zip(self._tiers, ids_by_tier)
            if ids
        ]
        return union_all(tier_dfs or [self._snapshots.read_numbered([])])

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self._keys, ["batch"]).drop("batch")

    def _without(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return anti_join(df, changes_df.select(*self._keys))
