"""Track nightly delivery counts to detect volume drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, max_by

from ratewright.quality.deliveries import DELIVERY_KEYS, delivery_counts, volume_drift
from ratewright.sources.batches import KeyedTable
from ratewright.sources.warehouse import Warehouse

_SCHEMA = (
    "source_system string, delivered_on date, row_count bigint, regions array<string>"
)


class DeliveryMonitor:
    """Row counts per source and delivery date, stored to avoid rereading old deliveries."""

    def __init__(self, warehouse: Warehouse, regions: DataFrame):
        self._regions = regions
        self._counts = KeyedTable(warehouse, "delivery_counts", _SCHEMA, DELIVERY_KEYS)

    def record(self, records: DataFrame) -> None:
        """Upsert the counts for each delivery. ``records`` must contain complete deliveries."""
        self._counts.upsert(
            self._counts.last_number() + 1, delivery_counts(records, self._regions)
        )

    def drift(self) -> DataFrame:
        """Compare each source's volume on every recorded date with its previous delivery."""
        return volume_drift(self._counts.read())

    def last_night_passed(self) -> bool:
        """Return whether every source passed the volume check on the latest recorded date."""
        status_by_date = (
            self.drift().groupBy("delivered_on").agg(bool_and("passed").alias("passed"))
        )
        return (
            status_by_date.agg(max_by("passed", "delivered_on")).first()[0] is not False
        )
