"""Streaming jobs for the claim valuation feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    window,
)

from ratewright.book import Book
from ratewright.functions.numeric import (
    DECIMAL_TYPE,
    cap_amount,
    to_decimal,
    decimal_sum,
    finite_or_null,
    safe_divide,
    scale_factor,
)
from ratewright.functions.periods import more_than_hours_apart
from ratewright.jobs.feeds import ClaimTable
from ratewright.operators.changes import signed_changes, signed_value
from ratewright.operators.cleaning import is_payable
from ratewright.session import materialize
from ratewright.sources.batches import BatchTable, KeyedTable
from ratewright.sources.warehouse import Warehouse
from ratewright.streaming.claims import StaticPolicies
from ratewright.streaming.job import StreamJob, deduplicate_stream


class PolicyLosses(StreamJob):
    """Maintain per-policy claim counts and loss totals as claims are revalued and closed.

    A revaluation retracts the claim's previous contribution, possibly from another policy, and
    adds the new one. Sums use decimals so that retractions leave no rounding error. A mistyped
    amount that would overflow the decimal type is stored in a separate row, scaled by ``unit``.
    """

    name = "policy_losses"
    source = "claim_feed"
    _AMOUNTS = ("policy_loss_raw", "policy_loss_capped")

    def __init__(self, warehouse: Warehouse, book: Book):
        super().__init__(warehouse, book)
        self._claims = ClaimTable(warehouse, f"{self.name}/claims")
        amount_fields = ", ".join(f"{name} {DECIMAL_TYPE}" for name in self._AMOUNTS)
        schema = f"idpol bigint, unit double, claim_count bigint, {amount_fields}"
        self._totals = KeyedTable(
            warehouse, f"{self.name}/totals", schema, ["idpol", "unit"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Null out the notes: they make up most of the feed's size and no aggregate uses them.
        return stream_df.withColumn("handler_note", lit(None).cast("string"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = signed_changes(*self._claims.apply(batch_df, batch_id))
        payable_changes = changes.filter(
            isnotnull("idpol") & is_payable("claim_amount")
        )
        amounts = (col("claim_amount"), cap_amount("claim_amount", self.book.cap))
        claim_deltas = payable_changes.withColumn(
            "unit", scale_factor("claim_amount")
        ).select(
            "idpol",
            "unit",
            col("sign").alias("claim_count"),
            *(
                to_decimal(signed_value(amount) / unit).alias(name)
                for amount, (name, unit) in zip(amounts, self._units().items())
            ),
        )
        policy_deltas = materialize(self._summed(claim_deltas))
        previous_totals = self._totals.rows_for(policy_deltas, before=batch_id)
        self._totals.upsert(
            batch_id, self._summed(policy_deltas.unionByName(previous_totals))
        )

    def read(self) -> DataFrame:
        with_claims = self._totals.read().filter(col("claim_count") > 0)
        euros = {
            name: col(name).cast("double") * unit
            for name, unit in self._units().items()
        }
        return self._summed(with_claims.withColumns(euros), by=["idpol"])

    def _units(self) -> dict[str, Column]:
        """Return each amount column's scale factor. Capped amounts never need scaling down."""
        return dict(zip(self._AMOUNTS, (col("unit"), least("unit", lit(1.0)))))

    def _summed(
        self, df: DataFrame, by: Sequence[str] = ("idpol", "unit")
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("claim_count", *self._AMOUNTS))
        return df.groupBy(*by).agg(*sums)


class ClaimWindows(StreamJob):
    """Aggregate valuations over sliding windows of ``days`` days, starting at each UTC midnight.

    The stream pre-aggregates records by day, and the daily totals are then rolled up into windows.
    State and output size grow with the number of days rather than the number of records.
    """

    name = "claim_windows"
    source = "claim_feed"
    output_mode = "complete"
    _COUNTS = ("record_count", "unvalued_count", "above_cap_count", "late_count")

    def __init__(
        self, warehouse: Warehouse, book: Book, days: int = 7, late_hours: int = 24
    ):
        super().__init__(warehouse, book)
        self._days = days
        self._late_hours = late_hours
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"window_start timestamp_ltz, {count_fields}, mean_capped double"
        self._windows = BatchTable(warehouse, f"{self.name}/windows", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        amount = finite_or_null("claimamount")
        payable_amount = when(amount > 0, cap_amount(amount, self.book.cap))
        is_late = more_than_hours_apart("valued_at", "received_at", self._late_hours)
        return stream_df.groupBy(window("valued_at", "1 day").alias("day")).agg(
            count("*").alias("record_count"),
            count_if(amount.isNull()).alias("unvalued_count"),
            count_if(amount > self.book.cap).alias("above_cap_count"),
            count_if(is_late).alias("late_count"),
            count(payable_amount).alias("payable_count"),
            decimal_sum(payable_amount).alias("payable_sum"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = batch_df.withColumn("day", col("day.start"))
        windows = daily_totals.groupBy(
            window("day", f"{self._days} days", "1 day")
        ).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS),
            safe_divide(F.sum("payable_sum"), F.sum("payable_count")).alias(
                "mean_capped"
            ),
        )
        self._windows.write(
            batch_id, windows.withColumn("window_start", col("window.start"))
        )

    def read(self) -> DataFrame:
        return self._windows.read_last()


class LargeLossAlerts(StreamJob):
    """Emit one alert per claim, for the earliest received valuation above the cap."""

    name = "large_loss_alerts"
    source = "claim_feed"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, book: Book):
        super().__init__(warehouse, book)
        segments = book.policies("region", "age_band", in_ranges=True)
        self._policies = StaticPolicies(warehouse, f"{self.name}/policies", segments)
        schema = """
            claim_id bigint, idpol bigint, received_at timestamp_ltz, claim_amount double,
            region string, age_band string
        """
        self._alerts = KeyedTable(
            warehouse, f"{self.name}/alerts", schema, ["claim_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        large_losses = stream_df.filter(finite_or_null("claimamount") > self.book.cap)
        columns = [
            "received_at",
            "record_id",
            "idpol",
            col("claimamount").alias("claim_amount"),
        ]
        return deduplicate_stream(large_losses, ["claim_id"], columns).drop("record_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(batch_id, self._policies.attach(materialize(batch_df)))

    def read(self) -> DataFrame:
        return self._alerts.read()


class UnvaluedClaims(StreamJob):
    """Track claims that remained unvalued for more than ``hours`` after being reported.

    Deadlines use event time: the latest valuation timestamp seen in the feed. At-risk claims are
    kept on a watch list, to which each batch writes only its changes. Deadlines are checked against
    the stored event-time clock, so a claim can become overdue without receiving a new record. A
    late-arriving record can clear a claim.
    """

    name = "unvalued_claims"
    source = "claim_feed"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, book: Book, hours: int = 720):
        super().__init__(warehouse, book)
        self._hours = hours
        schema = """
            claim_id bigint, reported_at timestamp_ltz, first_valued_at timestamp_ltz,
            at_risk boolean
        """
        self._watch_list = KeyedTable(
            warehouse, f"{self.name}/watch_list", schema, ["claim_id"]
        )
        self._clock = BatchTable(
            warehouse, f"{self.name}/clock", "latest timestamp_ltz"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valuation_time = when(
            finite_or_null("claimamount").isNotNull(), col("valued_at")
        )
        return stream_df.groupBy("claim_id").agg(
            F.min("valued_at").alias("reported_at"),
            F.min(valuation_time).alias("first_valued_at"),
            F.max("valued_at").alias("latest"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = more_than_hours_apart("reported_at", "first_valued_at", self._hours)
        updates = materialize(
            batch_df.withColumn("at_risk", isnull("first_valued_at") | is_late)
        )
        valued_on_time = updates.filter("NOT at_risk")
        flagged = self._watch_list.rows_for(valued_on_time, before=batch_id).filter(
            "at_risk"
        )
        cleared = valued_on_time.join(flagged, "claim_id", "left_semi")
        self._watch_list.upsert(
            batch_id, updates.filter("at_risk").unionByName(cleared)
        )

        # Write the clock last, because it acts as the batch's commit marker.
        event_times = self._clock.read_last(before=batch_id).unionByName(
            updates.select("latest")
        )
        self._clock.write(batch_id, event_times.agg(F.max("latest").alias("latest")))

    def read(self) -> DataFrame:
        next_batch_id = self._clock.last_number() + 1
        as_of = self._clock.read_last(before=next_batch_id).scalar()
        is_overdue = col("at_risk") & more_than_hours_apart(
            "reported_at", as_of, self._hours
        )
        return (
            self._watch_list.read(before=next_batch_id)
            .filter(is_overdue)
            .drop("at_risk")
        )
