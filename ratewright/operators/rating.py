"""Premium calculation and rate adequacy under a multiplicative tariff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, lit, rint

from ratewright.basis import TARGET_LOSS_RATIO
from ratewright.functions.numeric import (
    finite_or_null,
    or_zero,
    safe_divide,
    round_float_noise,
)

TARIFF_FACTORS = ("age_band", "veh_age_band", "bm_band", "area", "veh_gas", "region")
# Key of the tariff row that holds the base rate, in euros per policy-year.
BASE_ROW = ("base", "all")
# Optional factor used to limit price changes. Its levels are (region, age band) pairs.
SEGMENT_FACTOR = "region_age_band"
SEGMENT_COLUMNS = ("region", "age_band")


def segment_level() -> Column:
    """Return each row's ``SEGMENT_FACTOR`` level."""
    return concat_ws("|", *SEGMENT_COLUMNS).alias(SEGMENT_FACTOR)


def rate_policies(policies: DataFrame, tariff: DataFrame) -> DataFrame:
    """Add ``annual_premium`` and ``earned_premium`` to policies.

    Levels missing from the tariff default to a multiplier of 1 and are counted in ``defaulted``.
    ``SEGMENT_FACTOR`` is excluded from the count because most segments intentionally have no row.
    """

    def get_multipliers(factor: str) -> DataFrame:
        return tariff.filter(col("factor_name") == factor).select(
            col("factor_level").alias(factor),
            finite_or_null("multiplier").alias(f"{factor}_multiplier"),
        )

    base_factor, base_level = BASE_ROW
    base_rate = get_multipliers(base_factor).filter(col(base_factor) == base_level)
    rated = policies.withColumn(
        "base_multiplier", base_rate.select("base_multiplier").scalar()
    )
    premium = coalesce("base_multiplier", lit(1.0))
    defaulted_count = isnull("base_multiplier").cast("int")
    for factor in TARIFF_FACTORS:
        rated = rated.join(get_multipliers(factor), factor, "left")
        premium *= coalesce(f"{factor}_multiplier", lit(1.0))
        defaulted_count += isnull(f"{factor}_multiplier").cast("int")
    rated = rated.select("*", segment_level())
    rated = rated.join(get_multipliers(SEGMENT_FACTOR), SEGMENT_FACTOR, "left")
    premium *= coalesce(f"{SEGMENT_FACTOR}_multiplier", lit(1.0))
    return rated.select(
        *policies.columns,
        premium.alias("annual_premium"),
        (premium * col("exposure")).alias("earned_premium"),
        defaulted_count.alias("defaulted"),
    )


def loss_ratio_indication(
    rated_base: DataFrame, bands: Sequence[str], target: float = TARGET_LOSS_RATIO
) -> DataFrame:
    """Compute each segment's loss ratio and the rate change needed to reach ``target``.

    Large losses are allocated in proportion to capped losses, so a random large loss does not
    drive a single segment's rate change.
    """
    totals = rated_base.groupBy(*bands).agg(
        F.sum("earned_premium").alias("earned_premium"),
        F.sum("policy_loss_capped").alias("capped_losses"),
        F.sum("policy_loss_raw").alias("raw_losses"),
    )
    window = Window.partitionBy()
    load_factor = safe_divide(
        F.sum("raw_losses").over(window), F.sum("capped_losses").over(window)
    )
    loaded_losses = or_zero(col("capped_losses") * load_factor).alias("loaded_losses")
    loss_ratio = safe_divide("loaded_losses", "earned_premium")
    return totals.select(
        *bands, "earned_premium", "capped_losses", loaded_losses
    ).withColumns(
        {
            "loss_ratio": loss_ratio,
            "indicated_change": loss_ratio / target - 1,
            "above_target": round_float_noise(loss_ratio) > target,
        }
    )


def premium_changes(
    policies: DataFrame,
    current_tariff: DataFrame,
    proposed_tariff: DataFrame,
    step_pct: int = 5,
) -> DataFrame:
    """Count policies by premium change under a new tariff, in buckets of ``step_pct`` percent.

    ``change_from_pct`` is the bucket's lower bound, or null where the current premium is zero.
    """
    cells = policies.groupBy(*TARIFF_FACTORS).agg(
        count("*").alias("policy_count"), F.sum("exposure").alias("exposure")
    )
    baseline = rate_policies(cells, current_tariff)
    baseline = baseline.select(
        *cells.columns, col("earned_premium").alias("current_premium")
    )
    change = round_float_noise(
        (safe_divide("earned_premium", "current_premium") - 1) * 100 / step_pct
    )
    # Floor as a double, since a mistyped multiplier could overflow an integer type.
    bucket = rint(change) - (rint(change) > change).cast("int") + 0.0
    return (
        rate_policies(baseline, proposed_tariff)
        .groupBy((bucket * step_pct).alias("change_from_pct"))
        .agg(
            F.sum("policy_count").alias("policy_count"),
            F.sum("current_premium").alias("current_premium"),
            F.sum("earned_premium").alias("proposed_premium"),
        )
    )
