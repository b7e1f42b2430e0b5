"""Load delivered CSV files into the raw tables."""

from pyspark.sql import DataFrame

from ratewright.sources.csv_files import accepted_lines, read_delivery, rejected_lines
from ratewright.sources.schemas import SCHEMAS
from ratewright.sources.warehouse import Warehouse


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for lines that failed to load into ``table``."""
    return f"{table}_rejected_lines"


def load_files(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    """Overwrite a raw table and its quarantine from the CSV files at ``path``; return the table.

    Values are only cast to the schema: range validation and deduplication happen in staging.
    """
    delivery = read_delivery(warehouse.spark, path, SCHEMAS[table]).persist()
    try:
        loaded = warehouse.replace(table, accepted_lines(delivery))
        warehouse.replace(quarantine_table_name(table), rejected_lines(delivery))
        return loaded
    finally:
        delivery.unpersist()
