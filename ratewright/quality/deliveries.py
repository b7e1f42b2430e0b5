"""Data quality checks for nightly policy deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    last,
    sequence,
)

from ratewright.basis import NULL_RATE_LIMIT_PCT, VOLUME_FLOOR
from ratewright.functions.numeric import decimal_literal, or_zero
from ratewright.operators.cleaning import in_valid_ranges, match_region

DELIVERY_KEYS = ["source_system", "delivered_on"]


def delivery_counts(feed_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the row count and distinct known ``regions`` per source and delivery date."""
    return (
        match_region(feed_df, regions)
        .groupBy(*DELIVERY_KEYS)
        .agg(count("*").alias("row_count"), collect_set("region_key").alias("regions"))
    )


def volume_drift(counts: DataFrame, min_ratio: float = VOLUME_FLOOR) -> DataFrame:
    """Compare each source's daily volume with its previous delivery, including dates with no rows."""
    date_range = counts.agg(
        sequence(F.min("delivered_on"), F.max("delivered_on"))
    ).scalar()
    sources = counts.select("source_system").distinct().withColumn("nights", date_range)
    date_spine = sources.select(
        "source_system", explode("nights").alias("delivered_on")
    )

    source_window = Window.partitionBy("source_system").orderBy("delivered_on")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline = last("row_count", ignorenulls=True).over(preceding_window)
    previous_regions = last("regions", ignorenulls=True).over(preceding_window)
    missing_regions = array_except(previous_regions, coalesce("regions", array()))
    meets_threshold = or_zero("row_count") >= floor(
        or_zero(baseline) * decimal_literal(min_ratio)
    )
    return date_spine.join(counts, DELIVERY_KEYS, "left").select(
        *DELIVERY_KEYS,
        or_zero("row_count").alias("row_count"),
        baseline.alias("baseline"),
        meets_threshold.alias("passed"),
        or_zero(array_size(missing_regions)).cast("long").alias("regions_lost"),
    )


def delivery_quality(
    feed_df: DataFrame, regions: DataFrame, limit_pct: float = NULL_RATE_LIMIT_PCT
) -> DataFrame:
    """Summarize defects in upserts per delivery date and source. ``feed_df`` may be a stream."""
    upserts = match_region(feed_df.filter(col("change_type") == "upsert"), regions)
    row_count = count("*")
    scaled_null_count = count_if(isnull("bonusmalus")) * 100
    return upserts.groupBy("delivered_on", "source_system").agg(
        row_count.alias("upserts"),
        count_if(~in_valid_ranges()).alias("out_of_range"),
        count_if(isnotnull("region") & isnull("region_key")).alias("unknown_region"),
        (scaled_null_count / row_count).alias("bm_null_rate_pct"),
        (scaled_null_count <= row_count * decimal_literal(limit_pct)).alias("passed"),
    )
