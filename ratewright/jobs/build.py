"""End-to-end pipeline: load delivered CSV files, then build, validate and export the marts."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.basis import CLAIM_CAP
from ratewright.book import Book
from ratewright.jobs.audit import write_test_report
from ratewright.jobs.load import load_files
from ratewright.jobs.publish import export_marts, publish_marts
from ratewright.jobs.stage import write_base_tables
from ratewright.quality.suite import Suite
from ratewright.session import materialize
from ratewright.sources.tables import region_lookup
from ratewright.sources.warehouse import Warehouse

EXPORTS_DIR = "exports"
# Input subfolder for each raw table.
DELIVERY_FOLDERS = {"raw_policies": "policies", "raw_claims": "claims"}


def build(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    regions: DataFrame | None = None,
    baseline: int | None = None,
    cap: float = CLAIM_CAP,
) -> dict[str, DataFrame]:
    """Run the pipeline on the CSV files in ``policies`` and ``claims`` under ``input_folder``.

    Failed data tests are reported and do not stop the build. A failed blocking check raises
    :class:`~ratewright.jobs.publish.PublishBlockedError` before any mart or export is replaced.
    Every step fully overwrites its output, so an interrupted build is safe to rerun.

    ``regions`` defaults to the French regions and ``baseline`` to the warehouse's last published
    policy count. Returns DataFrames read back from the exported files.
    """
    warehouse = Warehouse(spark, output_folder)
    for table, folder in DELIVERY_FOLDERS.items():
        load_files(warehouse, table, f"{input_folder}/{folder}")
    # Checkpoint first, since the supplied lookup may be read from the table being overwritten.
    lookup = region_lookup(spark) if regions is None else materialize(regions)
    warehouse.replace("region_lookup", lookup)
    write_base_tables(warehouse, cap)

    book = Book.open(spark, output_folder, cap)
    write_test_report(warehouse, Suite(book).report())
    return export_marts(
        publish_marts(warehouse, book, baseline), warehouse.folder(EXPORTS_DIR)
    )
