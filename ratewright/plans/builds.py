"""Load, build, backfill and export plans, each run against a new warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from ratewright.basis import ACCIDENT_YEARS, BASE_YEAR
from ratewright.book import Book
from ratewright.functions.numeric import decimal_sum, or_zero
from ratewright.jobs import publish
from ratewright.jobs.build import DELIVERY_FOLDERS, EXPORTS_DIR, build
from ratewright.jobs.load import load_files, quarantine_table_name
from ratewright.jobs.yearly import YearlyMarts
from ratewright.operators.marts import build_marts, stack_marts
from ratewright.operators.reshape import row_counts, sort_report, union_all
from ratewright.session import new_scratch_path
from ratewright.sources.archive import write_csv_files
from ratewright.sources.schemas import SCHEMAS
from ratewright.sources.tables import read_table
from ratewright.sources.warehouse import Warehouse

# Maps each raw table to the archive table that stores its source files, one row per line.
_ARCHIVES = {"raw_policies": "policy_file_lines", "raw_claims": "claim_file_lines"}


def _land_files(spark: SparkSession, folder: str, *tables: str) -> str:
    """Restore the archived CSV files of raw tables to a new landing folder."""
    landing_dir = new_scratch_path(spark, "landing")
    for table in tables:
        lines = read_table(spark, folder, _ARCHIVES[table])
        write_csv_files(
            lines, f"{landing_dir}/{DELIVERY_FOLDERS[table]}", SCHEMAS[table].names
        )
    return landing_dir


def _load_raw_table(warehouse: Warehouse, folder: str, table: str) -> DataFrame:
    return load_files(warehouse, table, _land_files(warehouse.spark, folder, table))


def load_policy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source CSV files into the typed raw policy table."""
    return _load_raw_table(Warehouse.scratch(spark, "load"), folder, "raw_policies")


def load_claim_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source CSV files into the typed raw claim table."""
    return _load_raw_table(Warehouse.scratch(spark, "load"), folder, "raw_claims")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the policy and claim files, counting loaded lines and quarantined lines by reason."""
    warehouse = Warehouse.scratch(spark, "load")
    outcomes = []
    for table in _ARCHIVES:
        loaded = _load_raw_table(warehouse, folder, table).select(
            lit("loaded").alias("outcome")
        )
        rejected = warehouse.read(quarantine_table_name(table)).select(
            col("reason").alias("outcome")
        )
        outcomes.append(
            loaded.unionByName(rejected).withColumn("table_name", lit(table))
        )
    line_count = count("*").alias("line_count")
    return union_all(outcomes).groupBy("table_name", "outcome").agg(line_count)


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned claims twice and return the table, showing the overwrite is idempotent."""
    warehouse = Warehouse.scratch(spark, "tables")
    claims = Book.open(spark, folder).claims()
    warehouse.replace("stage_claims", claims)
    return warehouse.replace("stage_claims", claims)


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build from the source files and return the exported marts, empty if the quality gate fails."""
    landing_dir = _land_files(spark, folder, *_ARCHIVES)
    warehouse = Warehouse.scratch(spark, "build")
    try:
        marts = build(
            spark,
            landing_dir,
            warehouse.root,
            read_table(spark, folder, "region_lookup"),
        )
    except publish.PublishBlockedError:
        marts = publish.read_published_marts(warehouse)
    return stack_marts(marts)


def _run_mart_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    marts = build_marts(Book.open(spark, folder).compute_cells())
    return publish.export_marts(marts, new_scratch_path(spark, EXPORTS_DIR))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three marts as CSV files and return the rows read back from them."""
    return stack_marts(_run_mart_export(spark, folder))


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected number of rows and accident years in each mart's export."""
    marts = build_marts(Book.open(spark, folder).compute_cells())
    counts = row_counts(marts, count_distinct("accident_year").alias("years"))
    return sort_report(counts, "table_name")


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three marts as CSV files and return each file's counts and control totals."""
    return row_counts(
        _run_mart_export(spark, folder),
        count_distinct("accident_year").alias("years"),
        or_zero(decimal_sum("earned_exposure")).cast("double").alias("total_exposure"),
        or_zero(decimal_sum("total_capped_losses"))
        .cast("double")
        .alias("total_losses"),
    )


def partition_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the first year, resume for the remaining years, and return the yearly marts."""
    book = Book.open(spark, folder)
    yearly = YearlyMarts(Warehouse.scratch(spark, "backfill"))
    with suppress(publish.PublishBlockedError):
        yearly.backfill(book, [BASE_YEAR])
        yearly.backfill(book, ACCIDENT_YEARS)
    return stack_marts(yearly.marts())
