"""Build loss development triangles and project ultimate losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    try_element_at,
    when,
)

from ratewright.basis import CLAIM_CAP
from ratewright.functions.numeric import (
    clamp,
    to_decimal,
    finite_or_null,
    or_zero,
    safe_divide,
)
from ratewright.functions.periods import quarter_index, quarter_start, utc_date
from ratewright.operators.dedup import latest_per_key


def _quarterly_movements(valuations: DataFrame, cap: float) -> DataFrame:
    """Aggregate new claims and incremental incurred losses by ``loss`` quarter and ``dev_quarter``.

    Each claim is first reduced to its latest record per quarter, so the window over its history
    has at most one row per quarter, regardless of how many records it has.
    """
    records = valuations.select(
        "claim_id",
        "valued_at",
        "record_id",
        quarter_index(utc_date("valued_at")).alias("valued"),
        quarter_index("loss_date").alias("loss"),
        or_zero(clamp(finite_or_null("claimamount"), 0.0, cap)).alias("worth"),
    )
    quarter_end_records = latest_per_key(
        records, ["claim_id", "valued"], ["valued_at", "record_id"]
    )
    claim_window = Window.partitionBy("claim_id").orderBy("valued")
    full_claim_window = claim_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = quarter_end_records.select(
        last("loss").over(full_claim_window).alias("loss"),
        "valued",
        "worth",
        lag("worth").over(claim_window).alias("worth_before"),
    )
    # A record dated before its accident is assigned to development quarter 0.
    dev_quarter = greatest(col("valued") - col("loss"), lit(0)).alias("dev_quarter")
    return with_previous.groupBy("loss", dev_quarter).agg(
        F.max("valued").alias("last"),
        count_if(isnull("worth_before")).alias("new_claims"),
        F.sum(to_decimal("worth") - to_decimal(or_zero("worth_before"))).alias(
            "movement"
        ),
    )


def development_triangle(valuations: DataFrame, cap: float = CLAIM_CAP) -> DataFrame:
    """Return cumulative reported claims and capped incurred losses by loss and development quarter.

    Each claim uses the loss date on its latest record. Movements are accumulated over the small
    aggregated triangle, which avoids repeating a claim for quarters in which it had no activity.
    """
    movement_entry = struct("dev_quarter", struct("new_claims", "movement"))
    loss_quarters = (
        _quarterly_movements(valuations, cap)
        .groupBy("loss")
        .agg(
            map_from_entries(collect_list(movement_entry)).alias("ages"),
            F.max("last").alias("last"),
        )
        .withColumn(
            "oldest_age", F.max("last").over(Window.partitionBy()) - col("loss")
        )
    )
    dev_quarters = explode(sequence(lit(0), "oldest_age"))
    grid = loss_quarters.filter(col("oldest_age") >= 0).withColumn(
        "dev_quarter", dev_quarters
    )

    def cumulative_sum(name: str) -> Column:
        increment = try_element_at("ages", "dev_quarter")[name]
        return or_zero(
            F.sum(increment).over(Window.partitionBy("loss").orderBy("dev_quarter"))
        )

    return grid.select(
        quarter_start("loss").alias("loss_quarter"),
        "dev_quarter",
        cumulative_sum("new_claims").alias("reported_claims"),
        cumulative_sum("movement").cast("double").alias("incurred_capped"),
    )


def chain_ladder(triangle: DataFrame, measure: str = "incurred_capped") -> DataFrame:
    """Project each loss quarter to ultimate using volume-weighted development factors.

    No tail factor is applied beyond the development age of the oldest quarter.
    """
    loss_quarter_window = Window.partitionBy("loss_quarter").orderBy("dev_quarter")
    with_next = triangle.withColumn("next", lead(measure).over(loss_quarter_window))

    has_next = col("next").isNotNull()
    factor = safe_divide(F.sum("next"), F.sum(when(has_next, col(measure))))
    # All loss quarters end at the same valuation date, so at most one ends at each development age.
    latest_diagonal = F.max(
        when(~has_next, struct("loss_quarter", col(measure).alias("value")))
    )
    dev_factors = with_next.groupBy("dev_quarter").agg(
        coalesce(factor, lit(1.0)).alias("factor"), latest_diagonal.alias("latest")
    )
    to_ultimate = product("factor").over(Window.orderBy(desc("dev_quarter")))
    return (
        dev_factors.withColumn("to_ultimate", to_ultimate)
        .filter(col("latest").isNotNull())
        .select(
            "latest.loss_quarter",
            col("dev_quarter").alias("latest_dev"),
            col("latest.value").cast("double").alias("latest_incurred"),
            "to_ultimate",
            (col("latest.value") * col("to_ultimate")).alias("ultimate_losses"),
        )
    )
