"""Project policies along the bonus-malus scale and estimate their expected loss costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    rint,
    sequence,
    struct,
    try_element_at,
    when,
)

from ratewright.basis import LATEST_YEAR
from ratewright.functions.bands import BONUS_MALUS
from ratewright.functions.bonus_malus import STANDARD_SCALE, BonusMalusScale
from ratewright.operators.losses import filter_accident_year
from ratewright.operators.marts import mart, sum_cells
from ratewright.session import materialize


def _with_claim_free_paths(df: DataFrame, scale: BonusMalusScale) -> DataFrame:
    """Add the claim-free ``path`` that starts at each row's ``bonus_malus``.

    Paths are precomputed once per scale value, which bounds the size of the broadcast lookup.
    Only values above the ceiling are computed per row.
    """
    scale_values = df.sparkSession.range(
        scale.floor + 1, scale.ceiling + 1, numPartitions=1
    )
    start = col("bonus_malus")
    path_lookup = scale_values.select(col("id").cast("int").alias("bonus_malus"))
    path_lookup = path_lookup.withColumn("path", scale.path(start))
    fallback_path = when(start > scale.floor, scale.path(start)).otherwise(array(start))
    joined = df.join(broadcast(path_lookup), "bonus_malus", "left")
    return joined.withColumn("path", coalesce("path", fallback_path))


def claim_free_paths(
    policies: DataFrame, scale: BonusMalusScale = STANDARD_SCALE
) -> DataFrame:
    """Return ``bm_value`` and ``bm_band`` per policy and claim-free year, down to the floor."""
    steps = posexplode("path").alias("claim_free_years", "bm_value")
    paths = _with_claim_free_paths(policies, scale).select(*policies.columns, steps)
    return paths.select("*", BONUS_MALUS.label("bm_value"))


def _band_rates(bonus_malus_mart: DataFrame, year: int) -> DataFrame:
    """Select one year of the mart. With at most one row per band, it is safe to broadcast."""
    return filter_accident_year(bonus_malus_mart, year).select(
        "bm_band",
        "burning_cost_capped",
        col("earned_exposure").alias("band_exposure_py"),
        "relativity",
    )


def path_costs(
    policies: DataFrame,
    bonus_malus_mart: DataFrame,
    year: int = LATEST_YEAR,
    scale: BonusMalusScale = STANDARD_SCALE,
) -> DataFrame:
    """Return each claim-free step's band cost in ``year`` and its change from the first step."""
    rates = _band_rates(bonus_malus_mart, year)
    # Attach a map of all band costs, so the entry cost lookup needs no per-policy window.
    costs = collect_list(struct("bm_band", "burning_cost_capped")).over(
        Window.partitionBy()
    )
    band_lookup = rates.withColumn("costs", map_from_entries(costs))
    paths = claim_free_paths(policies.select("idpol", "bonus_malus"), scale)
    steps = paths.join(broadcast(band_lookup), "bm_band", "left")
    entry_cost = try_element_at("costs", BONUS_MALUS.label())
    change_cents = rint((col("burning_cost_capped") - entry_cost) * 100)
    return steps.select(
        "idpol",
        "claim_free_years",
        "bm_value",
        *rates.columns,
        (change_cents / 100).alias("bc_vs_entry_eur"),
    )


def book_outlook(
    base: DataFrame, year: int = LATEST_YEAR, scale: BonusMalusScale = STANDARD_SCALE
) -> DataFrame:
    """Project the book by band and number of claim-free years, using the costs of ``year``.

    Policies with the same coefficient share a path, so they are aggregated into one cohort. Band
    costs are derived from the same cohorts, so the book is scanned only once.
    """
    cohorts = materialize(
        sum_cells(base, ["accident_year", "bonus_malus", BONUS_MALUS.label()])
    )
    years = explode(sequence(lit(0), lit(scale.horizon_years)))
    bm_value = coalesce(get("path", "claim_free_years"), element_at("path", -1))
    outlook = (
        _with_claim_free_paths(cohorts, scale)
        .withColumn("claim_free_years", years)
        .groupBy("claim_free_years", BONUS_MALUS.label(bm_value))
        .agg(
            F.sum("policy_count").alias("policy_count"),
            F.sum("exposure").cast("double").alias("exposure"),
        )
    )
    rates = _band_rates(mart(cohorts, "mart_by_bonus_malus"), year)
    priced = outlook.join(broadcast(rates), "bm_band", "left")
    expected_losses = col("exposure") * col("burning_cost_capped")
    return priced.select(*outlook.columns, expected_losses.alias("expected_losses"))


def renewals(base: DataFrame, scale: BonusMalusScale = STANDARD_SCALE) -> DataFrame:
    """Compute each policy's coefficient and band for next year, treating all claims as at fault."""
    next_bm = scale.at_renewal(col("bonus_malus"), col("claim_count"))
    policies = base.select(
        "idpol", "bonus_malus", "claim_count", next_bm.alias("next_bonus_malus")
    )
    return policies.select(
        "*",
        BONUS_MALUS.label(),
        BONUS_MALUS.label("next_bonus_malus").alias("next_bm_band"),
    )
