"""Read Parquet input tables from a directory and create small in-memory tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.sources.files import Files
from ratewright.sources.schemas import LOOKUPS, REGION_LOOKUP, SCHEMAS

MAX_BROADCAST_LOOKUP_BYTES = 4 * 1024 * 1024

# Canonical region names for a French motor book.
FRENCH_REGIONS = (
    "Alsace",
    "Aquitaine",
    "Auvergne",
    "Basse-Normandie",
    "Bourgogne",
    "Bretagne",
    "Centre",
    "Champagne-Ardenne",
    "Corse",
    "Franche-Comte",
    "Haute-Normandie",
    "Ile-de-France",
    "Languedoc-Roussillon",
    "Limousin",
    "Midi-Pyrenees",
    "Nord-Pas-de-Calais",
    "Pays-de-la-Loire",
    "Picardie",
    "Poitou-Charentes",
    "Provence-Alpes-Cotes-D'Azur",
    "Rhone-Alpes",
)


def table_path(folder: str, name: str) -> str:
    """Return a table's path under ``folder``. It may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    A lookup table gets a broadcast hint only if its size on disk is within the threshold. Larger
    ones are joined like any other table.
    """
    path = table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name in LOOKUPS and Files(spark).size(path) <= MAX_BROADCAST_LOOKUP_BYTES:
        return broadcast(df)
    return df


class TableFolder(dict):
    """A directory's input tables by name. They load lazily, so unused tables need not exist."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._folder, name)
        return self[name]


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so Spark can estimate its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def region_lookup(
    spark: SparkSession, names: Iterable[str] = FRENCH_REGIONS
) -> DataFrame:
    """Build a default region lookup table for a book that does not provide one."""
    return create_small_table(
        spark, [(name.lower(), name) for name in names], REGION_LOOKUP
    )
