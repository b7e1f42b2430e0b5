"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ratewright.basis import ACCIDENT_YEARS, CLAIM_CAP, LATEST_YEAR
from ratewright.book import Book
from ratewright.jobs import publish
from ratewright.jobs.audit import audit_marts, failing_rows_table_name, run_tests
from ratewright.jobs.build import build
from ratewright.jobs.drills import FAULT_INJECTORS, write_faulty_copy
from ratewright.jobs.feeds import ClaimTable, IncrementalMart, PolicyTable
from ratewright.jobs.history import PolicyHistory
from ratewright.jobs.load import load_files
from ratewright.jobs.monitoring import DeliveryMonitor
from ratewright.jobs.stage import write_base_tables, write_rejected_policies
from ratewright.jobs.vintages import MartVintages
from ratewright.jobs.yearly import YearlyMarts
from ratewright.plans.catalog import PLANS
from ratewright.quality.suite import DataTest
from ratewright.session import build_session
from ratewright.sources.schemas import SCHEMAS
from ratewright.sources.warehouse import Warehouse
from ratewright.streaming import claims, policies, valuations

# Non-zero exit codes, chosen not to clash with Python's 1 and argparse's 2.
EXIT_BLOCKED = 3
EXIT_TESTS_FAILED = 4

STREAMING_JOBS = {
    job.name: job
    for job in (
        claims.ClaimIntake,
        claims.BurningCost,
        policies.PolicyDedup,
        policies.FeedQuality,
        valuations.PolicyLosses,
        valuations.ClaimWindows,
        valuations.LargeLossAlerts,
        valuations.UnvaluedClaims,
    )
}

_ARGUMENTS = {
    "tables": {"help": "folder of the input Parquet tables"},
    "warehouse": {"help": "folder of the stored tables"},
    "landing": {"help": "folder in which files arrive"},
    "delivery": {"help": "Parquet file or folder with the new feed records"},
    "exports": {"help": "folder for the CSV files"},
    "table": {"choices": ["raw_policies", "raw_claims"]},
    "plan": {
        "choices": list(PLANS),
        "metavar": "plan",
        "help": "a name from the list command",
    },
    "job": {"choices": list(STREAMING_JOBS)},
    "statement": {
        "help": "Spark SQL over the layers, such as policy_base or mart_by_age"
    },
    "night": {
        "type": date.fromisoformat,
        "help": "the last night to take in, as 2019-12-31",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "a moment, as 2019-12-31T12:00Z",
    },
    "--regions": {
        "metavar": "TABLES",
        "help": "folder with a region_lookup; default: France",
    },
    "--baseline": {
        "type": int,
        "help": "cleaned policies to expect; default: as last published",
    },
    "--cap": {
        "type": float,
        "default": CLAIM_CAP,
        "help": "large-loss cap per claim, in euros",
    },
    "--year": {"type": int, "default": LATEST_YEAR},
    "--years": {"type": int, "nargs": "+", "default": ACCIDENT_YEARS},
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 200, "help": "how many rows to show"},
}
_OUTPUT_OPTIONS = ("--output", "--rows")


class _CommandContext(argparse.Namespace):
    """Parsed arguments, with accessors for the session, book and warehouse they refer to."""

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.master)

    @property
    def book(self) -> Book:
        return Book.open(self.spark, self.tables, getattr(self, "cap", CLAIM_CAP))

    @property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    def records(self, feed: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[feed]).parquet(self.delivery)

    def present(self, result: DataFrame) -> None:
        if self.output:
            result.write.parquet(self.output)
        else:
            result.show(self.rows, truncate=60)


Command = Callable[[_CommandContext], int | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


@_register_command("build", "landing", "warehouse", "--regions", "--baseline", "--cap")
def _build(call: _CommandContext) -> None:
    """Build, validate and export the marts from CSV files in policies/ and claims/."""
    regions = Book.open(call.spark, call.regions).regions if call.regions else None
    build(call.spark, call.landing, call.warehouse, regions, call.baseline, call.cap)


@_register_command("load", "table", "landing", "warehouse")
def _load(call: _CommandContext) -> None:
    """Overwrite a raw table from delivered CSV files, quarantining malformed lines."""
    load_files(call.store, call.table, call.landing)


@_register_command("stage", "warehouse", "--cap")
def _stage(call: _CommandContext) -> None:
    """Clean the warehouse's raw tables once for downstream reports, and store rejected policies."""
    write_base_tables(call.store, call.cap)
    write_rejected_policies(call.store, call.store.read("raw_policies"))


def _report_test_results(
    call: _CommandContext, failed_tests: Sequence[DataTest]
) -> int:
    for test in failed_tests:
        print(f"Failed, see {call.store.path(failing_rows_table_name(test))}")
    return EXIT_TESTS_FAILED if failed_tests else 0


@_register_command("test", "tables", "warehouse", "--cap")
def _test(call: _CommandContext) -> int:
    """Test the cleaned book and the published marts, and store the report and failing rows."""
    return _report_test_results(call, run_tests(call.store, call.book))


@_register_command("audit", "warehouse")
def _audit(call: _CommandContext) -> int:
    """Test only the published marts, for rows lost or altered since they were built."""
    return _report_test_results(call, audit_marts(call.store))


@_register_command("publish", "tables", "warehouse", "--baseline", "--cap")
def _publish(call: _CommandContext) -> None:
    """Publish all three marts together if the data quality checks pass."""
    publish.publish_marts(call.store, call.book, call.baseline)


@_register_command("export", "warehouse", "exports")
def _export(call: _CommandContext) -> None:
    """Write each published mart as one sorted CSV file."""
    if not publish.get_published_version(call.store):
        raise publish.PublishBlockedError("No marts have been published.")
    publish.export_marts(publish.read_published_marts(call.store), call.exports)


@_register_command("refresh", "tables", "warehouse", "--year", "--baseline", "--cap")
def _refresh(call: _CommandContext) -> None:
    """Rebuild one accident year of the yearly marts."""
    YearlyMarts(call.store).refresh(call.book, call.year, call.baseline)


@_register_command("backfill", "tables", "warehouse", "--years", "--baseline", "--cap")
def _backfill(call: _CommandContext) -> None:
    """Backfill accident years not completed by an earlier run."""
    written_years = YearlyMarts(call.store).backfill(
        call.book, call.years, call.baseline
    )
    print("Years written:", ", ".join(map(str, written_years)) or "none")


@_register_command("inject-faults", "tables", "warehouse")
def _inject_faults(call: _CommandContext) -> None:
    """Write copies of the raw tables with known faults injected."""
    for table in FAULT_INJECTORS:
        write_faulty_copy(call.store, table, call.book.tables[table])


@_register_command("merge-policies", "tables", "warehouse", "delivery")
def _merge_policies(call: _CommandContext) -> None:
    """Merge policy changes into the stored policy table, initialized from the cleaned book."""
    table = PolicyTable(call.store, call.book.regions)
    if not table.exists():
        table.start_from(call.book.policies(in_ranges=True))
    table.apply(call.records("policy_feed"))


@_register_command("merge-claims", "warehouse", "delivery")
def _merge_claims(call: _CommandContext) -> None:
    """Merge valuations into the stored table of current claim values."""
    ClaimTable(call.store).apply(call.records("claim_feed"))


@_register_command(
    "update-heatmap", "tables", "warehouse", "delivery", "--cap", *_OUTPUT_OPTIONS
)
def _update_heatmap(call: _CommandContext) -> None:
    """Incrementally update the stored heatmap with a batch of policy changes, and show it."""
    mart = IncrementalMart(call.store, call.book.regions)
    if not mart.exists():
        mart.start_from(call.book)
    mart.apply(call.records("policy_feed"))
    call.present(mart.read())


@_register_command("keep-history", "tables", "warehouse", "delivery")
def _update_history(call: _CommandContext) -> None:
    """Apply policy changes to the history table, initialized from the cleaned book."""
    history = PolicyHistory(call.store, call.book.regions)
    if not history.exists():
        history.start_from(call.book.policies(in_ranges=True))
    history.apply(call.records("policy_feed"))


@_register_command("show-history", "tables", "warehouse", "--as-of", *_OUTPUT_OPTIONS)
def _show_history(call: _CommandContext) -> None:
    """Show the full policy history, or a point-in-time snapshot of the book."""
    history = PolicyHistory(call.store, call.book.regions)
    call.present(history.as_of(call.as_of) if call.as_of else history.read())


@_register_command("nightly", "tables", "warehouse", "night", "--cap")
def _run_nightly(call: _CommandContext) -> None:
    """Ingest both feeds up to the given date, storing a nightly snapshot (vintage) of the marts."""
    book = call.book
    vintages = MartVintages(call.store, book.regions, book.cap)
    if not vintages.exists():
        vintages.start_from(book)
    feeds = (book.tables[name] for name in ("policy_feed", "claim_feed"))
    if blocked_dates := vintages.catch_up(*feeds, call.night):
        raise publish.PublishBlockedError(
            "The quality gate failed on " + ", ".join(map(str, blocked_dates))
        )


@_register_command(
    "check-delivery", "tables", "warehouse", "delivery", *_OUTPUT_OPTIONS
)
def _check_delivery(call: _CommandContext) -> int:
    """Record a policy delivery's counts, and show the drift between nightly deliveries."""
    monitor = DeliveryMonitor(call.store, call.book.regions)
    monitor.record(call.records("policy_feed"))
    call.present(monitor.drift().orderBy(desc("delivered_on"), "source_system"))
    return 0 if monitor.last_night_passed() else EXIT_TESTS_FAILED


@_register_command(
    "stream",
    "job",
    "tables",
    "warehouse",
    "landing",
    "--every",
    "--cap",
    *_OUTPUT_OPTIONS,
)
def _stream(call: _CommandContext) -> None:
    """Run a streaming job on incoming Parquet files, and show its result once it has caught up."""
    job = STREAMING_JOBS[call.job](call.store, call.book)
    job.start(call.landing, call.every).awaitTermination()
    call.present(job.read())


@_register_command("run", "plan", "tables", *_OUTPUT_OPTIONS)
def _run(call: _CommandContext) -> None:
    """Run a predefined query."""
    call.present(PLANS[call.plan](call.spark, call.tables))


@_register_command("sql", "statement", "tables", "--cap", *_OUTPUT_OPTIONS)
def _sql(call: _CommandContext) -> None:
    """Run an SQL statement over the book's layers."""
    call.book.register_views()
    call.present(call.spark.sql(call.statement))


@_register_command("list")
def _list_queries(_call: _CommandContext) -> None:
    """List the predefined queries."""
    for name, plan in PLANS.items():
        print(f"{name:28} {inspect.getdoc(plan)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratewright", description="Motor loss cost analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; default: as Spark is configured"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    call = _build_parser().parse_args(argv, _CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    try:
        return call.command(call) or 0
    except publish.PublishBlockedError as error:
        print(error, file=sys.stderr)
        return EXIT_BLOCKED
