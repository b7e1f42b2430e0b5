"""On-disk cache of the cleaned policies and their losses, stored alongside the raw tables.

Cleaning is the one large shuffle behind nearly every report, so inputs that are analysed
repeatedly should be cleaned once. The cached table is tagged with a fingerprint of its inputs and
the cap, and is invalidated when any of them changes.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.files import Files
from ratewright.sources.schemas import POLICY_BASE
from ratewright.sources.tables import table_path

_NAME = "policy_base"
_INPUTS = ("raw_policies", "raw_claims", "region_lookup")


class PolicyBaseStore:
    """Reads and writes the cached policy base table in an input directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = Files(spark)
        self._path = table_path(folder, _NAME)

    def write(self, base_df: DataFrame, cap: float) -> None:
        """Overwrite the cached table, partitioned by accident year."""
        marker_path = self._marker(cap)
        writer = base_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("accident_year").parquet(self._path)
        self._files.touch(marker_path)

    def read(self, cap: float) -> DataFrame | None:
        """Return the cached table if it is complete and matches the current inputs and ``cap``."""
        if self._files.exists(self._path) and self._files.exists(self._marker(cap)):
            return self._spark.read.schema(POLICY_BASE).parquet(self._path)
        return None

    def _marker(self, cap: float) -> str:
        signatures = [
            self._files.signature(table_path(self._folder, name)) for name in _INPUTS
        ]
        fingerprint = hashlib.sha256(
            repr((float(cap), signatures)).encode()
        ).hexdigest()
        return f"{self._path}/_made_from_{fingerprint}"
