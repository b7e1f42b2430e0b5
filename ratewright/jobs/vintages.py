"""Nightly job: ingest both feeds, validate the book and snapshot the marts as a dated vintage."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from ratewright.basis import CLAIM_CAP
from ratewright.book import Book
from ratewright.functions.bands import BANDINGS
from ratewright.functions.numeric import DECIMAL_TYPE, cap_amount, to_decimal
from ratewright.functions.periods import utc_date
from ratewright.operators import changes, marts
from ratewright.operators.cleaning import is_payable
from ratewright.quality.gate import run_gate_sequence
from ratewright.session import materialize
from ratewright.sources.batches import BatchTable, KeyedTable
from ratewright.sources.tables import create_small_table
from ratewright.sources.warehouse import Warehouse

VINTAGE_COLUMN = "data_vintage"
VINTAGES = "vintages/marts"
GATE_REPORTS = "vintages/gate_reports"

_CELL_KEYS = ["accident_year", *BANDINGS, "no_bonus_malus"]
_CELL_KEY_SCHEMA = ", ".join(
    [
        "accident_year int",
        *(f"{band} string" for band in BANDINGS),
        "no_bonus_malus boolean",
    ]
)
_POLICY_STATE_SCHEMA = f"""
    idpol bigint, loss {DECIMAL_TYPE}, policy struct<
        changed_at timestamp_ltz, record_id bigint, cancelled boolean, exposure double,
        {_CELL_KEY_SCHEMA}
    >
"""
_CLAIM_STATE_SCHEMA = f"""
    claim_id bigint,
    claim struct<valued_at timestamp_ltz, record_id bigint, idpol bigint, loss {DECIMAL_TYPE}>
"""
_MART_SCHEMA = f"""
    {VINTAGE_COLUMN} date, mart string, accident_year int, segment string, policy_count bigint,
    earned_exposure double, total_capped_losses double, burning_cost_capped double,
    relativity double
"""


def _policy_struct() -> Column:
    """Pack the staged policy fields that the marts need into a struct that sorts by version."""
    return struct(
        *changes.POLICY_VERSION,
        "cancelled",
        "exposure",
        "accident_year",
        *(banding.label() for banding in BANDINGS.values()),
        isnull("bonus_malus").alias("no_bonus_malus"),
    ).alias("policy")


def _aggregate_cells(policies: DataFrame, *keys: str) -> DataFrame:
    loss = col("loss").cast("double").alias("policy_loss_capped")
    active_policies = policies.filter("NOT policy.cancelled").select(
        *keys, "policy.*", loss
    )
    return marts.sum_cells(active_policies, [*keys, *_CELL_KEYS])


class MartVintages:
    """Snapshots of the three marts after each nightly policy delivery.

    A run processes all pending dates in one batch. It reads only the policies and claims affected
    by the new records, and adds their deltas to the stored cells. The run entry is written last as
    the commit, so an interrupted run is invisible to readers and is retried from the same state.
    """

    def __init__(
        self, warehouse: Warehouse, regions: DataFrame, cap: float = CLAIM_CAP
    ):
        self._warehouse = warehouse
        self._regions = regions
        self._cap = cap
        self._policies = KeyedTable(
            warehouse, "vintages/policies", _POLICY_STATE_SCHEMA, ["idpol"]
        )
        self._claims = KeyedTable(
            warehouse, "vintages/claims", _CLAIM_STATE_SCHEMA, ["claim_id"]
        )
        self._cells = BatchTable(
            warehouse, "vintages/cells", f"{_CELL_KEY_SCHEMA}, {marts.SUM_TYPES}"
        )
        self._runs = BatchTable(
            warehouse, "vintages/runs", "last_night date, baseline bigint"
        )

    def exists(self) -> bool:
        """Return whether the job has been initialized."""
        return self._runs.last_number() >= 0

    def start_from(self, book: Book) -> None:
        """Initialize the job's state from a snapshot of the book before the first delivery."""
        if self._runs.last_number() > 0:
            raise ValueError("Nights have already been taken in.")
        defaults = {
            "changed_at": lit(None),
            "record_id": lit(None),
            "cancelled": lit(False),
        }
        policies = (
            book.policies().withColumns(defaults).select("idpol", _policy_struct())
        )
        losses = book.policy_losses().select(
            "idpol", to_decimal("policy_loss_capped").alias("loss")
        )
        self._policies.start(policies.join(losses.dropna(), "idpol", "full"))
        self._finish(
            0, _aggregate_cells(self._policies.read()), last_night=None, baseline=0
        )

    def catch_up(
        self, policy_feed: DataFrame, claim_feed: DataFrame, end_date: date
    ) -> list[date]:
        """Process pending dates through ``end_date``, and return those blocked by the quality gate.

        Each policy delivery date includes the valuations received by the end of that day in UTC.
        A blocked date gets no vintage, but its records still count towards later vintages.
        """
        if not self.exists():
            raise ValueError("The job must be started before nights are taken in.")
        run_no = self._runs.last_number() + 1
        watermark, baseline = self._runs.read_last().first()

        def is_pending(day: Column, end: date) -> Column:
            return (day <= end) & (lit(True) if watermark is None else day > watermark)

        policy_changes = policy_feed.filter(is_pending(col("delivered_on"), end_date))
        dates = sorted(policy_changes.agg(collect_set("delivered_on")).first()[0])
        if not dates:
            return []
        valuations = claim_feed.filter(is_pending(utc_date("received_at"), dates[-1]))
        cells = self._nightly_cells(
            policy_changes, self._loss_moves(valuations, dates, run_no), dates, run_no
        )

        report, blocked_dates, baseline = run_gate_sequence(
            cells, VINTAGE_COLUMN, dates, baseline
        )
        self._warehouse.replace_partitions(GATE_REPORTS, report, VINTAGE_COLUMN)
        valid_marts = marts.build_marts(
            cells.filter(~col(VINTAGE_COLUMN).isin(blocked_dates)), by=[VINTAGE_COLUMN]
        )
        self._warehouse.replace_partitions(
            VINTAGES, marts.stack_marts(valid_marts).coalesce(1), VINTAGE_COLUMN
        )
        self._finish(
            run_no, cells.filter(col(VINTAGE_COLUMN) == dates[-1]), dates[-1], baseline
        )
        return blocked_dates

    def read(self) -> DataFrame:
        """Return the rows of all three marts for every committed vintage."""
        [watermark] = self._runs.read_last().agg(F.max("last_night")).first()
        return self._warehouse.read_or_empty(VINTAGES, _MART_SCHEMA).filter(
            col(VINTAGE_COLUMN) <= watermark
        )

    def _finish(
        self, run_no: int, cells: DataFrame, last_night: date | None, baseline: int
    ) -> None:
        self._cells.write(run_no, cells)
        entry = create_small_table(
            self._warehouse.spark, [(last_night, baseline)], self._runs.schema
        )
        self._runs.write(run_no, entry)

    def _loss_moves(
        self, valuations: DataFrame, dates: list[date], run_no: int
    ) -> DataFrame:
        """Apply valuations, and return the signed ``loss`` deltas for each ``idpol`` and date."""
        loss = to_decimal(
            when(is_payable("claimamount"), cap_amount("claimamount", self._cap))
        )
        claim = struct(*changes.CLAIM_VERSION, "idpol", loss.alias("loss")).alias(
            "claim"
        )
        vintage_date = F.filter(lit(dates), lambda day: day >= utc_date("received_at"))[
            0
        ]
        events = valuations.select(
            "claim_id", vintage_date.alias(VINTAGE_COLUMN), claim
        )
        states = _apply_events(self._claims, events, "claim_id", run_no, claim=F.max)
        loss_delta = changes.signed_value("claim.loss").alias("loss")
        return states.select("claim.idpol", VINTAGE_COLUMN, loss_delta).dropna()

    def _nightly_cells(
        self,
        policy_changes: DataFrame,
        loss_deltas: DataFrame,
        dates: list[date],
        run_no: int,
    ) -> DataFrame:
        """Apply policy changes and loss deltas, and return the whole book's cells for each date."""
        latest_changes = changes.latest_policy_changes(
            policy_changes, self._regions, per=["delivered_on"]
        )
        versions = latest_changes.select(
            "idpol", col("delivered_on").alias(VINTAGE_COLUMN), _policy_struct()
        )
        events = versions.unionByName(loss_deltas, allowMissingColumns=True)
        states = _apply_events(
            self._policies, events, "idpol", run_no, policy=F.max, loss=F.sum
        )

        signed_sums = {name: changes.signed_value(name) for name in marts.CELL_SUMS}
        deltas = (
            _aggregate_cells(states, VINTAGE_COLUMN, "sign")
            .withColumns(signed_sums)
            .drop("sign")
        )
        existing = self._cells.read_last(before=run_no).withColumn(
            VINTAGE_COLUMN, lit(dates[0])
        )
        affected_dates = explode(
            F.filter(lit(dates), lambda day: day >= col(VINTAGE_COLUMN))
        )
        carried_forward = deltas.unionByName(existing).withColumn(
            VINTAGE_COLUMN, affected_dates
        )
        cells = marts.roll_up(carried_forward, [VINTAGE_COLUMN, *_CELL_KEYS]).filter(
            "policy_count > 0"
        )
        return materialize(cells).coalesce(1)


def _apply_events(
    table: KeyedTable,
    events: DataFrame,
    key: str,
    run_no: int,
    **agg_fns: Callable[[str], Column],
) -> DataFrame:
    """Merge events into the state table, and return signed before/after states per key and date.

    Events are pre-aggregated to one row per key and date to bound the size of window partitions.
    """
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    daily_events = materialize(events.groupBy(key, VINTAGE_COLUMN).agg(*agg_exprs))
    timeline = daily_events.unionByName(
        table.rows_for(daily_events, before=run_no), allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(VINTAGE_COLUMN)

    def accumulate_state(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(
            *(agg_fn(name).over(frame).alias(name) for name, agg_fn in agg_fns.items())
        )

    is_last = lead(VINTAGE_COLUMN).over(window).isNull().alias("is_last")
    states = timeline.select(
        key,
        VINTAGE_COLUMN,
        accumulate_state(-1).alias("before"),
        accumulate_state(0).alias("after"),
        is_last,
    )
    states = materialize(states.dropna(subset=VINTAGE_COLUMN))
    table.upsert(run_no, states.filter("is_last").select(key, "after.*"))
    return changes.signed_changes(
        *(
            states.select(key, VINTAGE_COLUMN, f"{side}.*")
            for side in ("before", "after")
        )
    )
