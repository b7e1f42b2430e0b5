"""Stage a cleaned book so that reports do not have to repeat the cleaning."""

from pyspark.sql import DataFrame

from ratewright.basis import CLAIM_CAP
from ratewright.book import Book
from ratewright.operators.cleaning import rejected_policies
from ratewright.sources.stored_base import PolicyBaseStore
from ratewright.sources.tables import TableFolder
from ratewright.sources.warehouse import Warehouse

REJECTED_POLICIES = "rejected_policies"


def write_base_tables(warehouse: Warehouse, cap: float = CLAIM_CAP) -> None:
    """Write the cleaned policies and their losses alongside the warehouse's raw tables.

    Every :class:`~ratewright.Book` opened on the warehouse reuses them as long as the raw tables
    and the cap are unchanged.
    """
    raw_book = Book(TableFolder(warehouse.spark, warehouse.root), cap)
    PolicyBaseStore(warehouse.spark, warehouse.root).write(raw_book.base(), cap)


def write_rejected_policies(warehouse: Warehouse, raw_policies: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rows rejected by cleaning, and return it."""
    return warehouse.replace(REJECTED_POLICIES, rejected_policies(raw_policies))
