"""Publish the marts when the quality gate passes, and export them.

Publishing is atomic: all three marts are written as a new version, which is then committed with a
marker file. Readers therefore always see a consistent set of marts. Old versions are retained.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from ratewright.book import Book
from ratewright.functions.numeric import or_zero
from ratewright.operators.marts import MART_BANDS, build_marts, mart_keys, mart_schema
from ratewright.operators.reshape import sort_report
from ratewright.quality.gate import gate_report
from ratewright.sources.csv_files import export_csv
from ratewright.sources.tables import create_small_table
from ratewright.sources.warehouse import Warehouse

GATE_REPORT = "quality_gate_report"
RUN_COUNTS = "run_counts"
RUN_COUNTS_SCHEMA = "run_no int, row_count bigint, baseline bigint, published boolean"

_VERSIONS_DIR = "marts"
_PUBLISHED_MARKER = "_PUBLISHED"


class PublishBlockedError(RuntimeError):
    """Raised when a job is blocked from publishing. Previously published data is unchanged."""


@contextmanager
def gated_run(
    warehouse: Warehouse, book: Book, baseline: int | None = None
) -> Iterator[DataFrame]:
    """Run the blocking quality checks, and yield the book's cells for publishing.

    The report is always written, and a failed check raises :class:`PublishBlockedError`.
    ``baseline`` defaults to the policy count of the last published run, so that a partial delivery
    cannot lower the threshold for the next one. If no run has been published, it defaults to the
    number of ids in the raw table. Every published or blocked run is recorded.
    """
    last_run_no, last_count = _read_last_run_stats(warehouse)
    if baseline is None:
        baseline = book.count_policy_ids() if last_count is None else last_count
    cells = book.compute_cells()
    checks = warehouse.replace(GATE_REPORT, gate_report(cells, baseline)).collect()

    def record_run(published: bool) -> None:
        [row_count] = [
            int(check.observed) for check in checks if check.check_name == "row_count"
        ]
        entry = (last_run_no + 1, row_count, baseline, published)
        warehouse.append(
            RUN_COUNTS, create_small_table(warehouse.spark, [entry], RUN_COUNTS_SCHEMA)
        )

    failures = [
        f"{check.check_name} is {check.observed} against a threshold of {check.threshold}"
        for check in checks
        if not check.passed
    ]
    try:
        if failures:
            raise PublishBlockedError("The quality gate failed: " + "; ".join(failures))
        yield cells
    except PublishBlockedError:
        record_run(published=False)
        raise
    record_run(published=True)


def _read_last_run_stats(warehouse: Warehouse) -> tuple[int, int | None]:
    """Return the last run number and the policy count of the last published run."""
    if not warehouse.has(RUN_COUNTS):
        return 0, None
    published_run_no = when(col("published"), col("run_no"))
    runs = warehouse.read_or_empty(RUN_COUNTS, RUN_COUNTS_SCHEMA)
    return runs.agg(
        or_zero(F.max("run_no")), max_by("row_count", published_run_no)
    ).first()


def write_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a mart table, sorted by year and bands, and return the stored table."""
    return warehouse.replace(name, sort_report(df, *mart_keys(name)))


def _list_versions(warehouse: Warehouse) -> list[int]:
    names = warehouse.files.names(warehouse.folder(_VERSIONS_DIR))
    return sorted(int(name) for name in names if name.isdigit())


def _open_version(warehouse: Warehouse, number: int) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder(f"{_VERSIONS_DIR}/{number}"))


def get_published_version(warehouse: Warehouse) -> Warehouse | None:
    """Return the latest published version of the marts, or None if there is none."""
    versions = (
        _open_version(warehouse, number)
        for number in reversed(_list_versions(warehouse))
    )
    return next(
        (v for v in versions if warehouse.files.exists(v.folder(_PUBLISHED_MARKER))),
        None,
    )


def read_published_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the published marts by name; each is empty until a version is published."""
    version = get_published_version(warehouse) or _open_version(warehouse, 0)
    return {name: version.read_or_empty(name, mart_schema(name)) for name in MART_BANDS}


def write_marts(
    warehouse: Warehouse, marts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the marts atomically without quality checks, and return the stored tables."""
    version = _open_version(warehouse, max(_list_versions(warehouse), default=0) + 1)
    stored = {name: write_mart(version, name, df) for name, df in marts.items()}
    warehouse.files.touch(version.folder(_PUBLISHED_MARKER))
    return stored


def publish_marts(
    warehouse: Warehouse, book: Book, baseline: int | None = None
) -> dict[str, DataFrame]:
    """Publish the book's three marts in a :func:`gated_run`, and return the stored tables."""
    with gated_run(warehouse, book, baseline) as cells:
        return write_marts(warehouse, build_marts(cells))


def export_marts(
    marts: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<mart>.csv`` for each mart, and return the files as read back."""
    return {
        name: export_csv(df, f"{output_dir}/{name}.csv", mart_keys(name))
        for name, df in marts.items()
    }
