"""Plans that inject known faults into the raw tables, together or one type at a time."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.jobs.drills import (
    FAULT_INJECTORS,
    row_counts_table_name,
    write_faulty_copy,
)
from ratewright.operators import faults
from ratewright.operators.ordering import KeyOrderedTable
from ratewright.operators.reshape import sort_report, union_all
from ratewright.sources.tables import read_table
from ratewright.sources.warehouse import Warehouse


def _write_faulty_copy(spark: SparkSession, folder: str, table: str) -> DataFrame:
    source = read_table(spark, folder, table)
    return write_faulty_copy(Warehouse.scratch(spark, "faults"), table, source)


def _policies_by_id(spark: SparkSession, folder: str) -> KeyOrderedTable:
    return KeyOrderedTable(read_table(spark, folder, "raw_policies"), "idpol")


def inject_policy_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the policy table with misspellings, invalid values and duplicates."""
    return _write_faulty_copy(spark, folder, "raw_policies")


def inject_claim_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the claim table with null claim amounts for the first policies."""
    return _write_faulty_copy(spark, folder, "raw_claims")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write faulty copies of both raw tables and count the rows in the originals and copies."""
    warehouse = Warehouse.scratch(spark, "faults")
    for table in FAULT_INJECTORS:
        write_faulty_copy(warehouse, table, read_table(spark, folder, table))
    counts = union_all(
        warehouse.read(row_counts_table_name(table)) for table in FAULT_INJECTORS
    )
    return sort_report(counts, "table_name")


def inject_value_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policy table with misspellings and invalid values injected, but no added rows."""
    return faults.apply_faults(_policies_by_id(spark, folder), faults.POLICY_FAULTS)


def inject_null_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claim table with null claim amounts for the first policies, without writing it."""
    return faults.faulty_claims(read_table(spark, folder, "raw_claims"))


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policy table with a contiguous range of rows duplicated and no values changed."""
    ordered_policies = _policies_by_id(spark, folder)
    return ordered_policies.rows.unionByName(faults.duplicates(ordered_policies))


def ordered_slice(spark: SparkSession, folder: str, count: int = 50) -> DataFrame:
    """Return ``count`` rows from the middle of the policy table in id order, with row positions."""
    ordered_policies = _policies_by_id(spark, folder)
    return ordered_policies.slice(ordered_policies.size // 2, count)
