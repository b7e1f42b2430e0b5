"""Data quality tests for the staged tables and marts. Failures are reported, never raised."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from ratewright.basis import ACCIDENT_YEARS, FUELS
from ratewright.book import Book
from ratewright.functions.bands import BANDINGS
from ratewright.operators.marts import (
    MART_BANDS,
    build_marts,
    mart_keys,
    roll_up,
    sum_cells,
)
from ratewright.operators.reshape import unpivot_rows, union_all
from ratewright.quality import assertions
from ratewright.session import materialize
from ratewright.sources.tables import create_small_table


class DataTest(NamedTuple):
    """A test on one column of a model. ``values`` applies only to accepted-values tests."""

    model: str
    test_name: str
    column_name: str
    values: Sequence = ()


_NOT_NULL_COLUMNS = {
    "stage_policies": (
        "idpol",
        "exposure",
        "driv_age",
        "bonus_malus",
        "region",
        "veh_gas",
        "accident_year",
    ),
    "stage_claims": ("idpol", "claim_amount"),
    **{
        mart: (*mart_keys(mart), "earned_exposure", "burning_cost_capped")
        for mart in MART_BANDS
    },
}

TESTS = (
    *(
        DataTest(model, "not_null", name)
        for model, names in _NOT_NULL_COLUMNS.items()
        for name in names
    ),
    *(
        DataTest(model, "accepted_values", "accident_year", ACCIDENT_YEARS)
        for model in ("stage_policies", *MART_BANDS)
    ),
    DataTest("stage_policies", "accepted_values", "veh_gas", FUELS),
    DataTest("stage_policies", "unique", "idpol"),
    DataTest("stage_policies", "valid_regions", "region"),
    DataTest("marts", "totals_reconcile", "totals"),
)

MART_TESTS = tuple(test for test in TESTS if test.model.startswith("mart"))
EXPOSURE_TEST = DataTest("marts", "exposure_reconcile", "earned_exposure")

_POLICY_TESTS = tuple(test for test in TESTS if test.model == "stage_policies")


class Suite:
    """Runs data quality tests against a book and its marts.

    If ``marts`` is omitted, they are built in the same pass that tests the policies. ``book`` is
    not required when testing only the marts.
    """

    def __init__(self, book: Book | None, marts: Mapping[str, DataFrame] | None = None):
        self._book = book
        self._given_marts = marts

    @cached_property
    def _policy_cells(self) -> DataFrame:
        """Policies aggregated by the mart dimensions and by their test violations."""
        regions_df = self._book.regions.select("region_canonical").distinct()
        base_df = self._book.base(*_NOT_NULL_COLUMNS["stage_policies"], *BANDINGS)
        # Cleaning already partitions the rows by id, so this window adds no shuffle.
        row_number = F.row_number().over(Window.partitionBy("idpol").orderBy("idpol"))
        df = base_df.withColumn("copy", row_number)
        df = df.join(regions_df, col("region") == col("region_canonical"), "left")
        group_keys = ["accident_year", *BANDINGS, *map(_violation, _POLICY_TESTS)]
        return materialize(sum_cells(df, group_keys))

    @cached_property
    def _marts(self) -> Mapping[str, DataFrame]:
        if self._given_marts is not None:
            return self._given_marts
        cells_df = roll_up(self._policy_cells, ["accident_year", *BANDINGS])
        return build_marts(materialize(cells_df).coalesce(1))

    def _model(self, name: str) -> DataFrame:
        if name in MART_BANDS:
            return self._marts[name]
        return (
            self._book.policies() if name == "stage_policies" else self._book.claims()
        )

    def failing_rows(self, test: DataTest) -> DataFrame:
        """Return the rows that fail ``test``, one per failure counted in the report."""
        match test.test_name:
            case "totals_reconcile":
                return assertions.reconcile_marts(self._marts).filter(~col("passed"))
            case "exposure_reconcile":
                return assertions.reconcile_exposure(self._marts).filter(~col("passed"))
        df = self._model(test.model)
        match test.test_name:
            case "not_null":
                return assertions.not_null(df, test.column_name)
            case "accepted_values":
                return assertions.accepted_values(df, test.column_name, test.values)
            case "unique":
                return assertions.unique(df, test.column_name)
            case "valid_regions":
                return assertions.valid_regions(df, self._book.regions)
        raise ValueError(f"Unknown kind of test: {test.test_name}")

    def report(self, tests: Sequence[DataTest] = TESTS) -> DataFrame:
        """Return one row per test with its ``failures`` count and ``passed`` flag.

        All tests on the same model run in a single pass.
        """
        tests_by_model: dict[str, dict[int, DataTest]] = {}
        counts = []
        for index, test in enumerate(tests):
            if test.model == "marts":
                failures = lit(1).cast("long").alias("failures")
                counts.append(
                    self.failing_rows(test).select(lit(index).alias("test"), failures)
                )
            else:
                tests_by_model.setdefault(test.model, {})[index] = test
        counts += [
            self._failures(model, group) for model, group in tests_by_model.items()
        ]

        tests_df = create_small_table(
            counts[0].sparkSession,
            [(index, *test[:3]) for index, test in enumerate(tests)],
            "test int, model string, test_name string, column_name string",
        )
        totals_df = (
            union_all(counts).groupBy("test").agg(F.sum("failures").alias("failures"))
        )
        report_df = (
            tests_df.join(totals_df, "test", "left")
            .fillna(0, ["failures"])
            .drop("test")
        )
        return report_df.withColumn("passed", col("failures") == 0)

    def _failures(self, model: str, tests: Mapping[int, DataTest]) -> DataFrame:
        """Count failing rows by test index; accepted-values tests count distinct invalid values."""
        if model == "stage_policies":
            flagged_df = self._policy_cells.withColumnRenamed("policy_count", "rows")
        else:
            flagged_df = self._model(model).select(*map(_violation, tests.values()))
            flagged_df = flagged_df.withColumn("rows", lit(1))
        violations = {
            index: {"offence": col(_test_id(test))} for index, test in tests.items()
        }
        failed_df = flagged_df.select("rows", unpivot_rows("test", violations)).dropna(
            subset="offence"
        )
        value_test_indices = [index for index, test in tests.items() if test.values]
        failures = when(col("test").isin(value_test_indices), 1).otherwise(
            F.sum("rows")
        )
        return (
            failed_df.groupBy("test", "offence")
            .agg(failures.alias("failures"))
            .drop("offence")
        )


def _test_id(test: DataTest) -> str:
    return f"{test.test_name}_{test.column_name}"


def _violation(test: DataTest) -> Column:
    """Return null for passing rows, else the invalid value (accepted-values) or an empty string."""
    value = col(test.column_name)
    match test.test_name:
        case "not_null":
            violation = when(value.isNull(), "")
        case "unique":
            violation = when(value.isNotNull() & (col("copy") == 2), "")
        case "valid_regions":
            violation = when(value.isNotNull() & isnull("region_canonical"), "")
        case _:
            violation = when(~value.isin(*test.values), value.cast("string"))
    return violation.alias(_test_id(test))
