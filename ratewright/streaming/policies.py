"""Streaming jobs for the policy change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratewright.book import Book
from ratewright.quality.deliveries import DELIVERY_KEYS, delivery_quality
from ratewright.sources.batches import BatchTable, KeyedTable
from ratewright.sources.schemas import POLICY_FEED
from ratewright.sources.warehouse import Warehouse
from ratewright.streaming.job import StreamJob, deduplicate_stream

# A redelivered change differs only in its ingestion metadata, so exclude those columns.
_CHANGE = StructType(
    [f for f in POLICY_FEED if f.name not in ("record_id", "delivered_on")]
)


class PolicyDedup(StreamJob):
    """Deduplicate policy changes, regardless of how often or how late they are redelivered."""

    name = "policy_dedup"
    source = "policy_feed"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, book: Book):
        super().__init__(warehouse, book)
        self._changes = BatchTable(warehouse, f"{self.name}/changes", _CHANGE)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, _CHANGE.names, order=[])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._changes.read_all()


class FeedQuality(StreamJob):
    """Update each delivery's data quality metrics as its files arrive."""

    name = "feed_quality"
    source = "policy_feed"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, book: Book):
        super().__init__(warehouse, book)
        schema = """
            delivered_on date, source_system string, upserts bigint, out_of_range bigint,
            unknown_region bigint, bm_null_rate_pct double, passed boolean
        """
        self._deliveries = KeyedTable(
            warehouse, f"{self.name}/deliveries", schema, DELIVERY_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return delivery_quality(stream_df, self.book.regions)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._deliveries.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._deliveries.read()
