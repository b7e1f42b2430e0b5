"""Marts partitioned by accident year, so that each year can be rebuilt independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from ratewright.book import Book
from ratewright.jobs.publish import PublishBlockedError, gated_run
from ratewright.operators.marts import MART_BANDS, build_marts, mart_schema, stack_marts
from ratewright.sources.tables import create_small_table
from ratewright.sources.warehouse import Warehouse

LEDGER_TABLE = "by_year/runs"
LEDGER_SCHEMA = "run_no int, accident_year int, status string, detail string"
STATUS_FINISHED = "finished"
STATUS_FAILED = "failed"
NO_POLICIES_MESSAGE = "The year has no policies."


class YearlyMarts:
    """The three marts partitioned by year, and a ledger of finished and failed years.

    Each year's relativities are computed against its own burning cost, so rebuilding one year
    never makes another stale. ``run_no`` identifies the run that wrote each row. Unless
    ``baseline`` is given, a run is validated against the warehouse's last published run.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @staticmethod
    def table_name(mart: str) -> str:
        """Return the name of the mart's year-partitioned table."""
        return f"by_year/{mart}"

    def marts(self) -> dict[str, DataFrame]:
        """Return the stored marts by name, each with a ``run_no`` column."""
        return {
            name: self._warehouse.read_or_empty(
                self.table_name(name), f"{mart_schema(name)}, run_no int"
            )
            for name in MART_BANDS
        }

    def ledger(self) -> DataFrame:
        """Return one row per run and attempted year, with its ``status``."""
        return self._warehouse.read_or_empty(LEDGER_TABLE, LEDGER_SCHEMA)

    def finished_years(self) -> set[int]:
        """Return the years for which all three marts were written by the same finished run."""
        join_keys = ["accident_year", "run_no"]
        partitions = stack_marts(self.marts()).select("mart", *join_keys).distinct()
        complete = (
            partitions.groupBy(*join_keys)
            .count()
            .filter(col("count") == len(MART_BANDS))
        )
        finished = (
            self.ledger()
            .filter(col("status") == STATUS_FINISHED)
            .join(complete, join_keys)
        )
        return {row.accident_year for row in finished.collect()}

    def refresh(self, book: Book, year: int, baseline: int | None = None) -> None:
        """Rebuild a year. Raises :class:`PublishBlockedError` if it is empty or the gate fails."""
        if not self._run(book, [year], baseline):
            raise PublishBlockedError(
                f"Accident year {year} was not refreshed. {NO_POLICIES_MESSAGE}"
            )

    def backfill(
        self, book: Book, years: Sequence[int], baseline: int | None = None
    ) -> list[int]:
        """Build the ``years`` that no earlier run finished, and return the years written.

        Raises :class:`PublishBlockedError` if the gate fails. A year without policies is recorded
        as failed and does not block the others.
        """
        pending = sorted(set(years) - self.finished_years())
        return self._run(book, pending, baseline) if pending else []

    def store(self, cells: DataFrame, run_no: int) -> None:
        """Overwrite the year partitions in ``cells``, without quality checks or a ledger entry."""
        for name, df in build_marts(cells, by=["accident_year"]).items():
            with_run_no = df.withColumn("run_no", lit(run_no))
            self._warehouse.replace_partitions(
                self.table_name(name), with_run_no, "accident_year"
            )

    def _run(self, book: Book, years: Sequence[int], baseline: int | None) -> list[int]:
        """Validate the whole book and write ``years`` in a single pass over it."""
        run_no = self._next_run_no()
        try:
            with gated_run(self._warehouse, book, baseline) as cells:
                selected_cells = cells.filter(col("accident_year").isin(*years))
                written_years = sorted(
                    selected_cells.agg(collect_set("accident_year")).first()[0]
                )
                if written_years:
                    self.store(selected_cells, run_no)
        except Exception as error:
            self._record(run_no, dict.fromkeys(years, str(error)))
            raise
        self._record(
            run_no,
            {
                year: None if year in written_years else NO_POLICIES_MESSAGE
                for year in years
            },
        )
        return written_years

    def _record(self, run_no: int, errors_by_year: dict[int, str | None]) -> None:
        entries = [
            (run_no, year, STATUS_FINISHED if error is None else STATUS_FAILED, error)
            for year, error in errors_by_year.items()
        ]
        entries_df = create_small_table(self._warehouse.spark, entries, LEDGER_SCHEMA)
        self._warehouse.append(LEDGER_TABLE, entries_df.coalesce(1))

    def _next_run_no(self) -> int:
        return (self.ledger().agg(F.max("run_no")).first()[0] or 0) + 1
