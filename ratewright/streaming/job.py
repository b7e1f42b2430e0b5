"""Base class and helpers for streaming jobs that process a landing directory in micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from ratewright.book import Book
from ratewright.sources.schemas import SCHEMAS
from ratewright.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for streaming jobs that update warehouse tables from incoming Parquet files.

    After a restart, Spark replays the last batch from its checkpoint with the same batch ID and
    files. Writes are keyed by batch ID, so they are idempotent and no data is lost or duplicated.

    No job sets a watermark: state is retained so that arbitrarily late records are still counted.
    ``book`` supplies the claim cap and any static lookup tables.
    """

    name: str
    source: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse, book: Book):
        self.warehouse = warehouse
        self.book = book

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming files from ``landing_dir``, resuming from the checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for new files.
        Without one, it processes all available files and stops.
        """
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(reader.parquet(landing_dir))
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.folder(f"{self.name}/checkpoint")
            )
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def replay(self, deliveries: Iterable[DataFrame]) -> DataFrame:
        """Land and process archived deliveries one at a time, then return the result."""
        landing_dir = self.warehouse.folder(f"{self.name}/landing")
        for delivery in deliveries:
            delivery.write.mode("append").parquet(landing_dir)
            self.start(landing_dir).awaitTermination()
        return self.read()


def deduplicate_stream(
    df: DataFrame, keys: list[str], order: list[Column | str]
) -> DataFrame:
    """Deduplicate an update-mode stream, keeping the record with the lowest ``order`` per key.

    A record is emitted only in the batch in which it becomes its key's minimum.

    Unlike ``dropDuplicates``, this aggregates each key's records before the shuffle and picks one
    deterministically. Batches are identified by their timestamp, which Spark preserves on replay.
    """
    timestamped = df.withColumn("batch_time", current_timestamp())
    aggregated = timestamped.groupBy(*keys).agg(
        F.min(struct(*order, "batch_time")).alias("first"),
        F.max("batch_time").alias("now"),
    )
    new_records = aggregated.filter(col("first.batch_time") == col("now"))
    return new_records.select(*keys, "first.*").drop("batch_time")
