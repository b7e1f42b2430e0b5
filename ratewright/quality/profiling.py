"""Data quality profiling of the raw tables and reconciliation of claims by outcome."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    trim,
    when,
)

from ratewright.basis import CLAIM_CAP, NULL_RATE_LIMIT_PCT
from ratewright.functions.numeric import (
    cap_amount,
    decimal_literal,
    finite_or_null,
    or_zero,
    safe_divide,
    total,
)
from ratewright.operators import cleaning
from ratewright.operators.reshape import unpivot_rows, union_all
from ratewright.operators.skew import skew_lookup_join
from ratewright.sources.tables import create_small_table

CLAIM_OUTCOMES = ("unvalued", "not_positive", "no_policy", "policy_dropped", "counted")


def _policy_ids(raw_policies: DataFrame) -> DataFrame:
    return raw_policies.select("idpol").distinct()


def orphan_claims(raw_claims: DataFrame, raw_policies: DataFrame) -> DataFrame:
    """Return raw claims whose policy ID is null or has no match in the raw policies."""
    claims = raw_claims.select("idpol", col("claimamount").alias("claim_amount"))
    return skew_lookup_join(claims, _policy_ids(raw_policies), "idpol", "left_anti")


def defect_profile(
    raw_policies: DataFrame, raw_claims: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the number of raw rows with each known defect and their table's total row count."""
    policy_defects = {
        "region_case": trim("region") != col("region_canonical"),
        "region_padding": trim("region") != col("region"),
        "brand_padding": trim("vehbrand") != col("vehbrand"),
        "bad_age": ~cleaning.has_valid_age(),
        "bad_exposure": ~cleaning.has_valid_exposure(),
    }
    return union_all(
        [
            _count_defects(
                cleaning.match_region(raw_policies, regions), policy_defects
            ),
            _count_defects(
                raw_claims, {"null_amount": finite_or_null("claimamount").isNull()}
            ),
            _count_id_defects(raw_policies, raw_claims),
        ]
    )


def _unpivot_defect_counts(
    counts: DataFrame, row_count_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot a single row of defect counts and table row counts into one row per defect."""
    metrics = {
        defect: {"row_count": or_zero(defect), "table_rows": or_zero(row_count_column)}
        for defect, row_count_column in row_count_columns.items()
    }
    return counts.select(unpivot_rows("defect", metrics))


def _count_defects(df: DataFrame, defects: Mapping[str, Column]) -> DataFrame:
    count_exprs = (
        count_if(condition).alias(defect) for defect, condition in defects.items()
    )
    counts = df.agg(count("*").alias("rows"), *count_exprs)
    return _unpivot_defect_counts(counts, dict.fromkeys(defects, "rows"))


def _count_id_defects(raw_policies: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Count duplicate policies and orphan claims from one aggregation of both tables by ID."""
    ids = raw_policies.select("idpol", lit(True).alias("is_policy")).unionByName(
        raw_claims.select("idpol", lit(False).alias("is_policy"))
    )
    counts_by_id = ids.groupBy("idpol").agg(
        count_if("is_policy").alias("policies"),
        count_if(~col("is_policy")).alias("claims"),
    )
    is_orphan = isnull("idpol") | (col("policies") == 0)
    counts = counts_by_id.agg(
        F.sum("policies").alias("policy_rows"),
        F.sum("claims").alias("claim_rows"),
        F.sum(greatest(col("policies") - 1, lit(0))).alias("duplicate_policy"),
        F.sum(when(is_orphan, col("claims"))).alias("orphan_claim"),
    )
    return _unpivot_defect_counts(
        counts, {"duplicate_policy": "policy_rows", "orphan_claim": "claim_rows"}
    )


def null_rates(
    tables: Mapping[str, DataFrame], limit_pct: float = NULL_RATE_LIMIT_PCT
) -> DataFrame:
    """Compute the null rate of every column with a single scan of each table."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = (
            count(finite_or_null(column) if dtype == "double" else column).alias(column)
            for column, dtype in df.dtypes
        )
        row_count = col("row_count")
        metrics = {
            c: {"row_count": row_count, "null_count": row_count - col(c)}
            for c in df.columns
        }
        counts = df.agg(count("*").alias("row_count"), *non_null_counts)
        return counts.select(
            lit(name).alias("table_name"), unpivot_rows("column_name", metrics)
        )

    scaled_null_count = col("null_count") * 100
    return union_all(count_nulls(name, df) for name, df in tables.items()).withColumns(
        {
            "null_rate_pct": or_zero(safe_divide(scaled_null_count, "row_count")),
            "passed": scaled_null_count
            <= col("row_count") * decimal_literal(limit_pct),
        }
    )


def claim_count_mismatches(base_df: DataFrame) -> DataFrame:
    """Return policies whose reported claim count is null or differs from the valued claim count."""
    difference = col("claim_nb") - col("claim_count")
    finding = (
        when(difference > 0, "claims_missing")
        .when(difference < 0, "claims_extra")
        .otherwise("count_missing")
    )
    return base_df.filter(~col("claim_nb").eqNullSafe(col("claim_count"))).select(
        "idpol",
        "claim_nb",
        "claim_count",
        difference.alias("difference"),
        finding.alias("finding"),
    )


def loss_waterfall(
    raw_policies: DataFrame, raw_claims: DataFrame, cap: float = CLAIM_CAP
) -> DataFrame:
    """Aggregate raw claim counts and amounts by the first matching outcome in ``CLAIM_OUTCOMES``."""
    amount = finite_or_null("claimamount")
    agg_exprs = (
        count("*").alias("claim_rows"),
        total(amount).alias("amount"),
        total(cap_amount(amount, cap)).alias("capped_amount"),
    )
    rejected_by_outcome = cleaning.rejected_claims(raw_claims).groupBy(
        col("reason").alias("outcome")
    )

    policy_outcome = when(cleaning.in_valid_ranges(), "counted").otherwise(
        "policy_dropped"
    )
    policies = cleaning.deduplicate_raw_policies(raw_policies).select(
        "idpol", policy_outcome.alias("outcome")
    )
    totals_by_id = (
        raw_claims.filter(cleaning.is_payable("claimamount"))
        .groupBy("idpol")
        .agg(*agg_exprs)
    )
    payable_totals = (
        totals_by_id.join(policies, "idpol", "left")
        .fillna({"outcome": "no_policy"})
        .drop("idpol")
    )

    zero_totals = create_small_table(
        raw_claims.sparkSession,
        [(outcome, 0, 0.0, 0.0) for outcome in CLAIM_OUTCOMES],
        "outcome string, claim_rows bigint, amount double, capped_amount double",
    )
    return (
        union_all([zero_totals, rejected_by_outcome.agg(*agg_exprs), payable_totals])
        .groupBy("outcome")
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            *(total(name).alias(name) for name in ("amount", "capped_amount")),
        )
    )


def approx_policy_counts(
    raw_policies: DataFrame, regions: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count rows and approximate distinct IDs per region and for 'all', without shuffling IDs.

    Uses HyperLogLog sketches with ``2 ** sketch_bits`` buckets. The relative error is about 0.8%
    at the default size.
    """
    region = coalesce("region_canonical", lit("other")).alias("region")
    sketches = (
        cleaning.match_region(raw_policies, regions)
        .groupBy(region)
        .agg(
            count("*").alias("rows"), hll_sketch_agg("idpol", sketch_bits).alias("ids")
        )
    )
    agg_exprs = (
        or_zero(F.sum("rows")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ids", True)).alias("distinct_policies"),
    )
    overall_counts = sketches.agg(lit("all").alias("region"), *agg_exprs)
    return sketches.groupBy("region").agg(*agg_exprs).unionByName(overall_counts)
