"""SCD Type 2 policy history: every version of each policy with its validity period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from ratewright.functions.numeric import integer_divide
from ratewright.operators.changes import latest_policy_changes
from ratewright.operators.dedup import latest_per_key
from ratewright.operators.skew import MIN_HOT_ROWS, find_hot_keys
from ratewright.session import materialize
from ratewright.sources.batches import KeyedTable
from ratewright.sources.schemas import STAGED_POLICIES
from ratewright.sources.warehouse import Warehouse

_STATE_SCHEMA = StructType(STAGED_POLICIES.fields[1:])
# Timestamps are in microseconds. This sentinel sorts the initial snapshot before every change.
_MIN_TIMESTAMP_MICROS = -(2**63)
_MICROS_PER_BUCKET = 600_000_000


class PolicyHistory:
    """Validity periods for each policy state, tolerating late-arriving and duplicate changes.

    No-op changes are stored too, because an earlier change that arrives late can turn one into the
    start of a period. A run reads only the policies in its delivery and writes only new or changed
    rows. Runs are idempotent and safe to retry.
    """

    def __init__(
        self, warehouse: Warehouse, regions: DataFrame, min_hot_rows: int = MIN_HOT_ROWS
    ):
        self._regions = regions
        self._min_hot_rows = min_hot_rows
        event_ddl = (
            "idpol bigint, since bigint, record_id bigint, opens boolean, until bigint"
        )
        schema = StructType.fromDDL(event_ddl).add("state", _STATE_SCHEMA)
        self._events = KeyedTable(
            warehouse, "policy_history", schema, ["idpol", "since"]
        )

    def exists(self) -> bool:
        """Return whether the history has been initialized."""
        return self._events.last_number() >= 0

    def start_from(self, policies: DataFrame) -> None:
        """Initialize the history from the cleaned policies, skipping those with a null id."""
        if self._events.last_number() > 0:
            raise ValueError("The history has already taken in changes.")
        initial = policies.select(
            "idpol", struct(_STATE_SCHEMA.names).alias("state")
        ).dropna()
        defaults = {
            "since": _MIN_TIMESTAMP_MICROS,
            "record_id": None,
            "opens": True,
            "until": None,
        }
        self._events.start(
            initial.withColumns({c: lit(value) for c, value in defaults.items()})
        )

    def apply(self, records: DataFrame) -> None:
        """Apply a delivery of changes, and update the validity periods of the affected policies."""
        if not self.exists():
            raise ValueError("The history must be started before changes are applied.")
        run_no = self._events.last_number() + 1
        timestamped = records.withColumn("since", unix_micros("changed_at"))
        latest_changes = latest_policy_changes(
            timestamped, self._regions, per=["since"]
        )
        state = when(~col("cancelled"), struct(_STATE_SCHEMA.names)).alias("state")
        incoming = materialize(
            latest_changes.select("idpol", "since", "record_id", state)
        )

        affected_ids = materialize(incoming.select("idpol").distinct())
        existing = materialize(self._events.rows_for(affected_ids, before=run_no))
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        hot_keys = find_hot_keys(combined, "idpol", self._min_hot_rows)
        is_hot_key = col("idpol").isin(hot_keys)
        updates = _compute_history_updates(combined.filter(~is_hot_key))
        if hot_keys:
            hot_rows = combined.filter(is_hot_key).select(incoming.columns)
            events = _with_periods(
                latest_per_key(hot_rows, ["idpol", "since"], ["record_id"])
            )
            hot_updates = events.select(existing.columns).subtract(
                existing.filter(is_hot_key)
            )
            updates = updates.unionByName(hot_updates)
        self._events.upsert(run_no, updates)

    def read(self) -> DataFrame:
        """Return one row per policy and period ``[valid_from, valid_to)``; null means unbounded."""
        periods = self._events.read().filter("opens AND state IS NOT NULL")
        return periods.select(
            "idpol",
            timestamp_micros(nullif("since", lit(_MIN_TIMESTAMP_MICROS))).alias(
                "valid_from"
            ),
            timestamp_micros("until").alias("valid_to"),
            "state.*",
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the policies that were active at ``timestamp``."""
        has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
        not_ended = isnull("valid_to") | (col("valid_to") > timestamp)
        return (
            self.read().filter(has_started & not_ended).drop("valid_from", "valid_to")
        )


def _compute_history_updates(events: DataFrame) -> DataFrame:
    """Compute the rows to upsert for non-skewed policies in a single shuffle.

    ``events`` contains both existing and incoming events; ``opens`` is null on the incoming ones.
    """
    opens_period = col("opens")
    row_struct = struct("record_id", "opens", "until", "state")
    by_policy = events.repartition("idpol")
    by_timestamp = by_policy.groupBy("idpol", "since").agg(
        F.max(struct("record_id", "state")).alias("latest"),
        F.max(when(opens_period.isNotNull(), row_struct)).alias("held"),
    )
    previous_state = lag("state").over(Window.partitionBy("idpol").orderBy("since"))
    latest_events = by_timestamp.select("idpol", "since", "latest.*", "held")
    flagged = latest_events.withColumn(
        "opens", ~col("state").eqNullSafe(previous_state)
    )
    next_start = lead("since").over(
        Window.partitionBy("idpol", "opens").orderBy("since")
    )
    with_end_times = flagged.withColumn("until", when(opens_period, next_start))
    return with_end_times.filter(~row_struct.eqNullSafe(col("held"))).select(
        events.columns
    )


def _with_periods(events: DataFrame) -> DataFrame:
    """Add ``opens``, which flags state changes, and ``until``, the end of the period they start."""
    time_bucket = integer_divide(col("since"), _MICROS_PER_BUCKET)
    bucketed = materialize(events.withColumn("span", time_bucket))
    with_previous = _with_nearest_non_null(
        bucketed, struct("since", "state"), later=False
    )
    opens_period = ~col("state").eqNullSafe(col("nearest.state"))
    flagged = materialize(
        with_previous.withColumn("opens", opens_period).drop("nearest")
    )
    with_next = _with_nearest_non_null(
        flagged, when(col("opens"), col("since")), later=True
    )
    return with_next.withColumn("until", when(col("opens"), col("nearest")))


def _with_nearest_non_null(events: DataFrame, value: Column, later: bool) -> DataFrame:
    """Add the policy's ``nearest`` non-null value before each event, or after it if ``later``.

    ``value`` must sort chronologically. Hot keys would skew a window partitioned by policy, so that
    window runs over one row per time bucket (``span``) and events are sorted only within a bucket.
    """
    agg_fn, order = (F.min, desc) if later else (F.max, asc)
    frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy("idpol").orderBy(order("span")).rowsBetween(*frame)
    )
    event_window = (
        Window.partitionBy("idpol", "span").orderBy(order("since")).rowsBetween(*frame)
    )
    buckets = events.groupBy("idpol", "span").agg(agg_fn(value).alias("nearest"))
    bucket_fallbacks = buckets.withColumn(
        "nearest", agg_fn("nearest").over(bucket_window)
    )
    nearest = coalesce(agg_fn(value).over(event_window), "nearest")
    return events.join(bucket_fallbacks, ["idpol", "span"]).withColumn(
        "nearest", nearest
    )
