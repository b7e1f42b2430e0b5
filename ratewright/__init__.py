"""Loss cost analytics for motor insurance pricing, as PySpark jobs."""

from ratewright.book import Book
from ratewright.session import build_session
from ratewright.sources.warehouse import Warehouse

__all__ = ["Book", "Warehouse", "build_session"]
