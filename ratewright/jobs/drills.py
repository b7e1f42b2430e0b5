"""Write copies of the raw tables with injected faults, to test the cleaning and quality checks."""

from pyspark.sql import DataFrame

from ratewright.operators.faults import faulty_claims, faulty_policies
from ratewright.operators.reshape import row_counts
from ratewright.sources.warehouse import Warehouse

FAULT_INJECTORS = {"raw_policies": faulty_policies, "raw_claims": faulty_claims}


def row_counts_table_name(table: str) -> str:
    """Return the name of the table that stores row counts for a source and its faulty copy."""
    return f"{table}_faulty_counts"


def write_faulty_copy(
    warehouse: Warehouse, table: str, source_df: DataFrame
) -> DataFrame:
    """Overwrite ``<table>_faulty`` and its row count report, and return the stored copy."""
    faulty_df = warehouse.replace(f"{table}_faulty", FAULT_INJECTORS[table](source_df))
    warehouse.replace(
        row_counts_table_name(table),
        row_counts({table: source_df, f"{table}_faulty": faulty_df}),
    )
    return faulty_df
