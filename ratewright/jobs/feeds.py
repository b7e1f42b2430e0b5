"""Tables updated incrementally from the change feeds, one delivery at a time.

A run writes only the rows that its delivery changes. Updates are idempotent and tolerate
out-of-order deliveries, so an interrupted run can simply be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ratewright.book import Book
from ratewright.functions.numeric import DECIMAL_TYPE
from ratewright.operators import changes, marts
from ratewright.operators.cleaning import select_policy_columns
from ratewright.operators.losses import policy_base
from ratewright.operators.reshape import union_all
from ratewright.operators.skew import semi_join
from ratewright.session import materialize
from ratewright.sources.batches import BatchTable, KeyedTable
from ratewright.sources.clustering import cluster_by_keys, lookup_by_keys
from ratewright.sources.schemas import POLICY_FEED, STAGED_POLICIES
from ratewright.sources.warehouse import Warehouse

_CHANGE_COLUMNS = "changed_at timestamp_ltz, record_id bigint, cancelled boolean"
_CLAIM_SCHEMA = """
    claim_id bigint, idpol bigint, loss_date date, claim_amount double, handler_note string,
    valued_at timestamp_ltz, reported_at timestamp_ltz, record_id bigint
"""


def _filter_active_policies(policies: DataFrame) -> DataFrame:
    return policies.filter(~col("cancelled")).drop("record_id", "cancelled")


class PolicyTable:
    """The cleaned policy table, with the nightly changes merged in.

    A cancelled policy is kept as a tombstone with its cancellation time, so that an older,
    late-arriving change cannot reactivate it.
    """

    def __init__(
        self, warehouse: Warehouse, regions: DataFrame, name: str = "policies"
    ):
        self._regions = regions
        schema = StructType([*STAGED_POLICIES, *StructType.fromDDL(_CHANGE_COLUMNS)])
        self._rows = KeyedTable(warehouse, name, schema, ["idpol"])
        quarantine_schema = StructType(list(POLICY_FEED)).add("reason", "string")
        self._quarantine = BatchTable(
            warehouse, f"{name}/quarantine", quarantine_schema
        )

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._rows.last_number() >= 0

    def start_from(self, policies: DataFrame) -> None:
        """Initialize the table with a snapshot of the cleaned policies."""
        if self._rows.last_number() > 0:
            raise ValueError("The policy table has already taken in changes.")
        defaults = {
            "changed_at": lit(None),
            "record_id": lit(None),
            "cancelled": lit(False),
        }
        self._rows.start(policies.withColumns(defaults))

    def apply(
        self, records: DataFrame, run_no: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a delivery, and return the affected active policies before and after the merge.

        Pass ``run_no`` to manage run numbers externally; it defaults to the next number.
        """
        if not self.exists():
            raise ValueError(
                "The policy table must be started before changes are applied."
            )
        run_no = self._rows.last_number() + 1 if run_no is None else run_no
        self._quarantine.write(run_no, changes.rejected_policy_changes(records))

        latest_changes = materialize(
            changes.latest_policy_changes(records, self._regions)
        )
        existing = materialize(self._rows.rows_for(latest_changes, before=run_no))
        updates = changes.newer_policy_changes(latest_changes, existing)
        self._rows.upsert(run_no, updates)
        return _filter_active_policies(
            existing.join(updates, "idpol", "left_semi")
        ), _filter_active_policies(updates)

    def read(self) -> DataFrame:
        """Return the active policies; ``changed_at`` is null for those never updated."""
        return _filter_active_policies(self._rows.read())

    def quarantined(self) -> DataFrame:
        """Return the distinct rejected records, with the rejection ``reason``."""
        return self._quarantine.read_all().distinct()


class ClaimTable:
    """The current value of every claim, tolerating late, duplicate and out-of-order valuations."""

    def __init__(self, warehouse: Warehouse, name: str = "claims"):
        self._rows = KeyedTable(warehouse, name, _CLAIM_SCHEMA, ["claim_id"])

    def apply(
        self, records: DataFrame, run_no: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Merge valuations, and return the affected claims before and after the merge.

        Pass ``run_no`` to manage run numbers externally; it defaults to the next number.
        """
        run_no = self._rows.last_number() + 1 if run_no is None else run_no
        incoming = materialize(
            changes.current_claims(changes.valuations_as_claims(records))
        )
        existing = materialize(self._rows.rows_for(incoming, before=run_no))
        merged = changes.current_claims(incoming.unionByName(existing))
        self._rows.upsert(run_no, merged)
        return existing, merged

    def read(self) -> DataFrame:
        """Return one row per claim."""
        return self._rows.read().drop("record_id")


class AdditiveMart:
    """A stored mart that is updated by adding cell deltas rather than by a full rebuild.

    Each version stores exact sums alongside the published measures, so rounding errors do not
    accumulate.
    """

    def __init__(self, warehouse: Warehouse, mart: str, name: str):
        self.keys = marts.mart_keys(mart)
        sums_ddl = f"exposure {DECIMAL_TYPE}, exposure_rest double, losses {DECIMAL_TYPE}, losses_rest double"
        self._versions = BatchTable(
            warehouse, name, f"{marts.mart_schema(mart)}, {sums_ddl}"
        )

    def last_run(self) -> int:
        """Return the run number of the current version, or -1 if there is none."""
        return self._versions.last_number()

    def add(self, run_no: int, cells: DataFrame) -> None:
        """Write version ``run_no`` as the previous version plus ``cells``, dropping empty cells."""
        previous = self._versions.read_last(before=run_no)
        inputs = (df.select(*self.keys, *marts.CELL_SUMS) for df in (previous, cells))
        sums = marts.roll_up(union_all(inputs), self.keys).filter(
            col("policy_count") > 0
        )
        self._versions.write(run_no, marts.with_mart_measures(sums))

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._versions.read_last().select(*self.keys, *marts.MEASURES)


class IncrementalMart:
    """A mart updated incrementally from policy changes, without rereading the raw tables.

    Each run subtracts the affected policies from their old cells and adds them to their new ones.
    The mart is written last and determines the run number, so an interrupted run is retried from
    the same state.
    """

    def __init__(
        self, warehouse: Warehouse, regions: DataFrame, mart: str = "mart_heatmap"
    ):
        folder = f"incremental_{mart}"
        self._warehouse = warehouse
        self._losses_table = f"{folder}/policy_losses"
        self._policies = PolicyTable(warehouse, regions, f"{folder}/policies")
        self._mart = AdditiveMart(warehouse, mart, f"{folder}/mart")

    def exists(self) -> bool:
        """Return whether the mart has been initialized."""
        return self._mart.last_run() >= 0

    def start_from(self, book: Book) -> None:
        """Initialize the policy table, the loss table and the mart from the book."""
        self._policies.start_from(book.policies(in_ranges=True))
        clustered_losses = cluster_by_keys(book.policy_losses(), ["idpol"])
        losses = self._warehouse.replace(self._losses_table, clustered_losses)
        policies = self._policies.read()
        keys = self._mart.keys
        # Aggregate counts and exposure separately, so only policies with a claim are joined.
        zero_loss_policies = self._banded(policies).withColumn(
            "policy_loss_capped", lit(0.0)
        )
        claimants = self._banded(semi_join(policies, losses.select("idpol")))
        zero_volume = dict.fromkeys(
            ("policy_count", "exposure", "exposure_rest"), lit(0)
        )
        loss_cells = marts.sum_cells(policy_base(claimants, losses), keys).withColumns(
            zero_volume
        )
        self._mart.add(
            0, marts.sum_cells(zero_loss_policies, keys).unionByName(loss_cells)
        )

    def apply(self, records: DataFrame) -> None:
        """Apply a delivery of policy changes."""
        if not self.exists():
            raise ValueError("The mart must be started before changes are applied.")
        run_no = self._mart.last_run() + 1
        before, after = self._policies.apply(records, run_no)
        deltas = materialize(
            changes.signed_changes(self._banded(before), self._banded(after))
        )
        losses = lookup_by_keys(
            self._warehouse.read(self._losses_table), deltas.select("idpol")
        )
        cells = marts.sum_cells(policy_base(deltas, losses), ["sign", *self._mart.keys])
        self._mart.add(
            run_no,
            cells.withColumns({c: changes.signed_value(c) for c in marts.CELL_SUMS}),
        )

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._mart.read()

    def _banded(self, policies: DataFrame) -> DataFrame:
        return select_policy_columns(policies, ["idpol", "exposure", *self._mart.keys])
