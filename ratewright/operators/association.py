"""Association between rating factors. One-way tables double count effects of correlated factors."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, lit, sqrt, struct

from ratewright.functions.numeric import safe_divide
from ratewright.operators.reshape import join_null_safe, unpivot_rows
from ratewright.session import materialize
from ratewright.sources.tables import create_small_table

_PAIR = ["factor_a", "factor_b"]
# The product of two policy counts can overflow a 64-bit integer.
_WIDE_COUNT = "decimal(18,0)"


def factor_association(policies: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each factor pair, treating null as a level."""
    cells = materialize(policies.groupBy(*factors).count())
    levels = unpivot_rows(
        "factor", {f: {"level": col(f).cast("string")} for f in factors}
    )
    marginals = materialize(_counts(cells, levels).withColumnRenamed("count", "margin"))
    level_counts = marginals.groupBy("factor").agg(count("*").alias("levels"))
    sample_size = marginals.filter(col("factor") == factors[0]).agg(
        F.sum("margin").cast(_WIDE_COUNT)
    )

    pairs = list(combinations(factors, 2))
    observed = _counts(cells, _level_pairs(pairs)).withColumn(
        "size", sample_size.scalar()
    )
    report = create_small_table(
        policies.sparkSession, pairs, "factor_a string, factor_b string"
    )
    for side in "ab":
        join_keys = [f"factor_{side}", f"level_{side}"]
        observed = join_null_safe(
            observed, _add_column_suffix(marginals, side), join_keys
        )
        report = report.join(
            _add_column_suffix(level_counts, side), f"factor_{side}", "left"
        )

    report = report.join(_chi_squares(observed), _PAIR, "left").fillna(0)
    min_dof = least("levels_a", "levels_b") - 1
    cramers_v = sqrt(safe_divide("chi_square", col("size") * min_dof)).alias(
        "cramers_v"
    )
    return report.select(*_PAIR, "levels_a", "levels_b", "chi_square", cramers_v)


def _chi_squares(observed: DataFrame) -> DataFrame:
    """Compute each factor pair's chi-square statistic from its sparse contingency table.

    An empty cell contributes its expected count. These sum to the sample size minus the expected
    counts of the observed cells, so empty cells never need to be materialised.
    """
    sample_size = col("size")
    product = col("margin_a").cast(_WIDE_COUNT) * col("margin_b").cast(_WIDE_COUNT)
    expected = safe_divide(product, sample_size)
    observed_term = F.sum(F.pow(col("count") - expected, 2) / expected)
    empty_term = safe_divide(sample_size * sample_size - F.sum(product), sample_size)
    return observed.groupBy(*_PAIR, "size").agg(
        (observed_term + empty_term).alias("chi_square")
    )


def _counts(cells: DataFrame, generator: Column) -> DataFrame:
    """Explode the cells with ``generator`` and sum the policy ``count`` per distinct output row."""
    exploded = cells.select(generator, "count")
    return exploded.groupBy(*exploded.columns[:-1]).agg(F.sum("count").alias("count"))


def _level_pairs(pairs: Sequence[tuple[str, str]]) -> Column:
    structs = (
        struct(
            lit(a).alias("factor_a"),
            lit(b).alias("factor_b"),
            col(a).cast("string").alias("level_a"),
            col(b).cast("string").alias("level_b"),
        )
        for a, b in pairs
    )
    return inline(array(*structs))


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
