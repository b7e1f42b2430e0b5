"""A directory of named Parquet tables for job output."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.session import new_scratch_path
from ratewright.sources.files import Files
from ratewright.sources.tables import create_small_table, table_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``root``, in the input directory layout so downstream jobs can read them."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    @cached_property
    def files(self) -> Files:
        """File operations on the warehouse's file system."""
        return Files(self.spark)

    def folder(self, name: str) -> str:
        """Return the path of a warehouse subdirectory that is not a plain table."""
        return f"{self.root.rstrip('/')}/{name}"

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.files.exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, which must exist."""
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.has(name):
            return create_small_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        _log.info("Replaced %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_col).parquet(self.path(name))
        _log.info("Replaced partitions of %s", self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        df.write.mode("append").parquet(self.path(name))
