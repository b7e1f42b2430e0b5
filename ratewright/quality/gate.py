"""Quality gate: four checks that must pass before marts are published.

All checks read the aggregated cells from :meth:`ratewright.Book.compute_cells`, so validating a
build needs no extra scan of the policies. Pass grouping columns as ``by`` to validate several
books at once.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, min_by, struct, when

from ratewright.basis import NULL_RATE_LIMIT_PCT, VOLUME_FLOOR
from ratewright.functions.numeric import decimal_literal, or_zero, rounded_ratio
from ratewright.functions.periods import sum_in_year
from ratewright.operators.marts import mart
from ratewright.operators.reshape import union_all
from ratewright.quality.assertions import (
    EXPOSURE_MARTS,
    EXPOSURE_TOLERANCE,
    reconcile_exposure,
)
from ratewright.sources.tables import create_small_table

# Maximum deviation of a year's policy count from the mean across years, in percent.
IMBALANCE_LIMIT_PCT = 50.0


def _min_row_count(baseline: int, min_ratio: float = VOLUME_FLOOR) -> int:
    return int(baseline * Decimal(str(min_ratio)))


def row_count_check(
    cells: DataFrame,
    baseline: int,
    min_ratio: float = VOLUME_FLOOR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Detect a partial extract: fewer policies than ``min_ratio * baseline``. Increases pass."""
    threshold = _min_row_count(baseline, min_ratio)
    row_count = or_zero(F.sum("policy_count"))
    return cells.groupBy(*by).agg(
        (row_count >= threshold).alias("passed"),
        row_count.alias("row_count"),
        lit(baseline).cast("long").alias("baseline"),
        lit(threshold).cast("long").alias("threshold_90pct"),
        rounded_ratio(row_count * 100, lit(baseline), 2).alias("pct_of_baseline"),
    )


def null_rate_check(
    cells: DataFrame, limit_pct: float = NULL_RATE_LIMIT_PCT, by: Sequence[str] = ()
) -> DataFrame:
    """Check the bonus-malus null rate to detect a feed that omits the value for some policies."""
    row_count = or_zero(F.sum("policy_count"))
    null_count = or_zero(F.sum(when(col("no_bonus_malus"), col("policy_count"))))
    return cells.groupBy(*by).agg(
        (null_count * 100 <= row_count * decimal_literal(limit_pct)).alias("passed"),
        or_zero(rounded_ratio(null_count * 100, row_count, 4)).alias("null_rate_pct"),
        lit(float(limit_pct)).alias("threshold_pct"),
    )


def exposure_check(
    cells: DataFrame, tolerance: float = EXPOSURE_TOLERANCE, by: Sequence[str] = ()
) -> DataFrame:
    """Reconcile exposure between two marts to detect dropped or duplicated policies."""
    marts = {name: mart(cells, name, by) for name in EXPOSURE_MARTS}
    return reconcile_exposure(marts, tolerance, by)


def balance_check(
    cells: DataFrame,
    limit_pct: float = IMBALANCE_LIMIT_PCT,
    expected: Sequence[int] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Detect skew in policy counts across accident years. A book with no policies fails.

    Only years with policies are compared, unless ``expected`` lists the years required for a
    single book. Each expected year also gets a ``rows_<year>`` column.
    """
    years_df = cells.select(*by, "accident_year", "policy_count")
    if expected:
        zero_counts = create_small_table(
            cells.sparkSession, [(year, 0) for year in expected], years_df.schema
        )
        years_df = years_df.unionByName(zero_counts)
    book_window = Window.partitionBy(*by)
    counts = years_df.groupBy(*by, "accident_year").agg(
        F.sum("policy_count").alias("rows")
    )
    counts = counts.withColumns(
        {
            "all_rows": F.sum("rows").over(book_window),
            "years": count("*").over(book_window),
        }
    )
    # Scale the numerator and denominator of |rows - mean| / mean by the year count to use integers.
    deviation = F.abs(col("rows") * col("years") - col("all_rows"))
    scaled_max_deviation = F.max(deviation) * 100
    total_rows = or_zero(F.sum("rows"))
    return counts.groupBy(*by).agg(
        (
            (total_rows > 0)
            & (scaled_max_deviation <= total_rows * decimal_literal(limit_pct))
        ).alias("passed"),
        *(sum_in_year(year, "rows").alias(f"rows_{year}") for year in expected),
        rounded_ratio(total_rows, count("*"), 1).alias("mean_rows"),
        min_by("accident_year", struct(-deviation, "accident_year")).alias(
            "worst_year"
        ),
        rounded_ratio(scaled_max_deviation, total_rows, 2).alias("worst_deviation_pct"),
        lit(float(limit_pct)).alias("threshold_pct"),
    )


def gate_report(cells: DataFrame, baseline: int, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per check, each with a ``published`` flag for whether all four passed."""
    checks = {
        "row_count": (
            row_count_check(cells, baseline, by=by),
            "row_count",
            "threshold_90pct",
        ),
        "null_rate": (null_rate_check(cells, by=by), "null_rate_pct", "threshold_pct"),
        "exposure_reconcile": (
            exposure_check(cells, by=by),
            "absolute_diff_py",
            "tolerance_py",
        ),
        "partition_balance": (
            balance_check(cells, by=by),
            "worst_deviation_pct",
            "threshold_pct",
        ),
    }
    report = union_all(
        result_df.select(
            *by,
            lit(name).alias("check_name"),
            col(observed_column).cast("double").alias("observed"),
            col(threshold_column).cast("double").alias("threshold"),
            _worst_year(result_df),
            "passed",
        )
        for name, (result_df, observed_column, threshold_column) in checks.items()
    )
    return report.withColumn(
        "published", bool_and("passed").over(Window.partitionBy(*by))
    )


class GateSequenceResult(NamedTuple):
    """The combined gate report, the keys of blocked books and the baseline for the next run."""

    report: DataFrame
    blocked: list
    baseline: int


def run_gate_sequence(
    cells: DataFrame, by: str, book_keys: Sequence, baseline: int
) -> GateSequenceResult:
    """Validate books in order, using the row count of the last passing book as the baseline.

    ``book_keys`` lists the values of column ``by`` that identify the books.
    """
    report = gate_report(cells, 0, [by])
    report_rows = report.collect()
    output_rows = []
    blocked = []
    for book_key in book_keys:
        book_rows = [row for row in report_rows if row[by] == book_key] or gate_report(
            cells.limit(0), 0
        ).collect()
        checks = {row.check_name: {by: book_key, **row.asDict()} for row in book_rows}
        volume_check = checks["row_count"]
        min_rows = float(_min_row_count(baseline))
        volume_check.update(
            threshold=min_rows, passed=volume_check["observed"] >= min_rows
        )
        if published := all(check["passed"] for check in checks.values()):
            baseline = int(volume_check["observed"])
        else:
            blocked.append(book_key)
        output_rows += [
            (check | {"published": published}).values() for check in checks.values()
        ]
    result_df = create_small_table(
        cells.sparkSession, output_rows, report.schema.toNullable()
    )
    return GateSequenceResult(result_df.coalesce(1), blocked, baseline)


def _worst_year(result_df: DataFrame) -> Column:
    year = col("worst_year") if "worst_year" in result_df.columns else lit(None)
    return year.cast("int").alias("worst_year")
