"""Streaming jobs that join incoming claims to a static policy snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratewright.book import Book
from ratewright.jobs.feeds import AdditiveMart
from ratewright.operators import cleaning, losses, marts
from ratewright.operators.skew import skew_lookup_join
from ratewright.session import materialize
from ratewright.sources.batches import BatchTable, KeyedTable
from ratewright.sources.warehouse import Warehouse
from ratewright.streaming.job import StreamJob


class StaticPolicies:
    """Lookup table of cleaned policies used to enrich streaming claims.

    The snapshot is persisted on the job's first run, which avoids cleaning the policies in every
    micro-batch and keeps lookups consistent across restarts.
    """

    def __init__(self, warehouse: Warehouse, name: str, policies: DataFrame):
        self._table = KeyedTable(
            warehouse, name, policies.schema.toNullable(), ["idpol"]
        )
        if self._table.last_number() < 0:
            self._table.start(policies)
        self.rows = self._table.read()

    def of(self, claims: DataFrame) -> DataFrame:
        """Return only the policies referenced by the given claims."""
        return self._table.rows_for(claims.select("idpol").distinct())

    def attach(self, claims: DataFrame) -> DataFrame:
        """Left join claims to policies, leaving policy columns null for unmatched claims."""
        return skew_lookup_join(claims, self.of(claims), "idpol", "left")


class ClaimIntake(StreamJob):
    """Clean and cap incoming claims, add their policy segments, and quarantine invalid rows."""

    name = "claim_intake"
    source = "raw_claims"

    def __init__(self, warehouse: Warehouse, book: Book):
        super().__init__(warehouse, book)
        segments = book.policies("accident_year", "age_band", "bm_band", in_ranges=True)
        self._policies = StaticPolicies(warehouse, f"{self.name}/policies", segments)
        accepted_schema = """
            idpol bigint, claim_amount_raw double, claim_amount_capped double,
            accident_year int, age_band string, bm_band string
        """
        quarantine_schema = "idpol bigint, claimamount double, reason string"
        self._accepted = BatchTable(warehouse, f"{self.name}/claims", accepted_schema)
        self._quarantine = BatchTable(
            warehouse, f"{self.name}/quarantine", quarantine_schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quarantine.write(batch_id, cleaning.rejected_claims(batch_df))
        claims = losses.cap_claims(cleaning.stage_claims(batch_df), self.book.cap)
        self._accepted.write(batch_id, self._policies.attach(claims))

    def read(self) -> DataFrame:
        return self._accepted.read_all()

    def quarantined(self) -> DataFrame:
        """Return unvalued, zero and negative claims with their rejection ``reason``."""
        return self._quarantine.read_all()


class BurningCost(StreamJob):
    """Incrementally update a mart as claims arrive.

    Version 0 of the mart holds all exposure and no losses. Batches only add losses, so a policy's
    exposure is counted once regardless of how many claims it has.
    """

    name = "burning_cost"
    source = "raw_claims"

    def __init__(self, warehouse: Warehouse, book: Book, mart: str = "mart_by_age"):
        super().__init__(warehouse, book)
        self._mart = AdditiveMart(warehouse, mart, f"{self.name}/{mart}")
        segments = book.policies("exposure", *self._mart.keys, in_ranges=True)
        self._policies = StaticPolicies(warehouse, f"{self.name}/policies", segments)
        if self._mart.last_run() < 0:
            zero_loss_policies = self._policies.rows.withColumn(
                "policy_loss_capped", lit(0.0)
            )
            self._mart.add(0, marts.sum_cells(zero_loss_policies, self._mart.keys))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        claims = losses.cap_claims(cleaning.stage_claims(batch_df), self.book.cap)
        policy_losses = materialize(losses.policy_losses(claims))
        policies_with_losses = self._policies.of(policy_losses).join(
            policy_losses, "idpol"
        )
        cells = marts.sum_cells(policies_with_losses, self._mart.keys)
        zero_volume_cols = dict.fromkeys(
            ("policy_count", "exposure", "exposure_rest"), lit(0)
        )
        self._mart.add(batch_id + 1, cells.withColumns(zero_volume_cols))

    def read(self) -> DataFrame:
        return self._mart.read()
