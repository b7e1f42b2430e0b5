"""Rankings over tables that scale with the portfolio: granular cells, policies and factor values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from ratewright.basis import CORE_LOSS_SHARE
from ratewright.functions.numeric import (
    to_decimal,
    decimal_literal,
    or_zero,
    safe_divide,
    integer_divide,
)
from ratewright.operators.marts import roll_up, sum_cells
from ratewright.operators.ordering import running_totals
from ratewright.operators.reshape import unpivot_rows
from ratewright.session import materialize

_PER_MILLE = 1000


def cell_pareto(
    base: DataFrame, keys: Sequence[str], core_share: float = CORE_LOSS_SHARE
) -> DataFrame:
    """Rank cells by capped loss, and flag those whose cumulative share is within ``core_share``."""
    cells = sum_cells(base, keys).select(*keys, "losses")
    order = [desc("losses"), *(asc_nulls_last(key) for key in keys)]
    ranked = running_totals(cells, order, {"cells": lit(1), "loss": col("losses")})
    return ranked.select(
        *keys,
        col("losses").cast("double").alias("capped_losses"),
        col("running_cells").alias("loss_rank"),
        safe_divide("running_loss", "total_loss").alias("cumulative_share"),
        (col("running_loss") <= col("total_loss") * decimal_literal(core_share)).alias(
            "core"
        ),
    )


def loss_concentration(base: DataFrame) -> DataFrame:
    """Compute cumulative raw and capped loss shares per thousandth of policies, largest loss first.

    Policies with equal losses, notably claim-free ones, are grouped before ranking. Each group is
    then exploded into the curve points it spans. Losses are normalised by the maximum loss before
    summing to avoid decimal overflow.
    """
    measures = {
        name: {"loss": col(f"policy_loss_{name}")} for name in ("raw", "capped")
    }
    by_loss = base.select(unpivot_rows("measure", measures)).groupBy("measure", "loss")
    loss_counts = materialize(by_loss.count())
    # Broadcast the maximum losses, which have only one row per measure.
    max_losses = broadcast(
        loss_counts.groupBy("measure").agg(F.max("loss").alias("largest"))
    )
    loss_counts = loss_counts.join(max_losses, "measure").withColumn(
        "size", or_zero(safe_divide("loss", "largest"))
    )
    amounts = {
        "policies": col("count"),
        "losses": to_decimal(col("size") * col("count")),
    }
    ranked = running_totals(loss_counts, [desc("loss")], amounts, by=["measure"])

    def floor_per_mille(policy_count: Column) -> Column:
        return integer_divide(policy_count * _PER_MILLE, col("total_policies"))

    first = floor_per_mille(col("running_policies") - col("count")) + 1
    last = floor_per_mille(col("running_policies"))
    points = ranked.filter(first <= last).withColumn(
        "per_mille", explode(sequence(first, last))
    )

    cutoff_rank = (
        integer_divide(col("total_policies") * col("per_mille") - 1, _PER_MILLE) + 1
    )
    loss_after_cutoff = to_decimal(
        col("size") * (col("running_policies") - cutoff_rank)
    )
    share = safe_divide(col("running_losses") - loss_after_cutoff, "total_losses")
    curve = points.groupBy("per_mille").agg(
        F.max(cutoff_rank).alias("policy_count"),
        *(
            F.max(when(col("measure") == m, share)).alias(f"{m}_share")
            for m in measures
        ),
    )
    all_points = base.sparkSession.range(1, _PER_MILLE + 1, numPartitions=1).toDF(
        "per_mille"
    )
    full_curve = all_points.join(curve, "per_mille", "left").fillna(0, ["policy_count"])
    return full_curve.withColumn("per_mille", col("per_mille").cast("int"))


def sums_per_value(base: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute exact cell sums per ``factor_name`` and non-null ``value`` of numeric factors."""
    values = unpivot_rows(
        "factor_name", {name: {"value": col(name)} for name in factors}
    )
    unpivoted = base.select("exposure", "policy_loss_capped", values).dropna(
        subset="value"
    )
    return sum_cells(unpivoted, ["factor_name", "value"])


def equal_exposure_bands(
    base: DataFrame, factors: Sequence[str], num_bands: int = 10
) -> DataFrame:
    """Bin each numeric factor into bands of roughly equal exposure. Equal values share a band."""
    banded = _with_band_no(sums_per_value(base, factors), num_bands, by=["factor_name"])
    return banded.groupBy("factor_name", "band_no").agg(
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
        *_band_aggregates(),
    )


def lift_table(base: DataFrame, rate_col: str, num_bands: int = 10) -> DataFrame:
    """Bin policies by predicted rate into bands of roughly equal exposure, with their actual cost.

    A larger increase in ``burning_cost`` from the first band to the last means better risk
    discrimination. Bands where it outpaces ``mean_rate`` are underpriced. Rates are rounded to the
    cent, and equal rates share a band.
    """
    rounded_rate = F.round(F.round(rate_col, 9), 2)
    values = roll_up(
        sum_cells(base, [rate_col]).withColumn("value", rounded_rate), ["value"]
    )
    exposure = col("exposure").cast("double")
    mean_rate = safe_divide(F.sum(col("value") * exposure), F.sum(exposure)).alias(
        "mean_rate"
    )
    return (
        _with_band_no(values, num_bands)
        .groupBy("band_no")
        .agg(mean_rate, *_band_aggregates())
    )


def _with_band_no(
    values: DataFrame, num_bands: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each ``value`` a ``band_no`` from the share of exposure at strictly smaller values."""
    ranked = running_totals(values, [asc("value")], {"years": col("exposure")}, by)
    preceding_exposure = col("running_years") - col("exposure")
    band_no = integer_divide(preceding_exposure * num_bands, col("total_years")) + 1
    return ranked.withColumn("band_no", band_no.cast("int"))


def _band_aggregates() -> list[Column]:
    return [
        F.sum("policy_count").alias("policy_count"),
        F.sum("exposure").cast("double").alias("earned_exposure"),
        safe_divide(F.sum("losses"), F.sum("exposure")).alias("burning_cost"),
    ]
