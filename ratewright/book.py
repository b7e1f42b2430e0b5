"""A book of business and the layers derived from it."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, isnull, lit

from ratewright.basis import CLAIM_CAP
from ratewright.functions.bands import BANDINGS
from ratewright.functions.numeric import or_zero
from ratewright.operators import cleaning, losses, marts
from ratewright.operators.skew import skew_lookup_join
from ratewright.session import materialize
from ratewright.sources.stored_base import PolicyBaseStore
from ratewright.sources.tables import TableFolder


def _unique_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))


def _is_bonus_malus_null() -> Column:
    return isnull("bonus_malus").alias("no_bonus_malus")


def _has_id() -> Column:
    return isnotnull("idpol").alias("has_id")


def _count_non_null_ids(cells: DataFrame) -> int:
    return cells.filter("has_id").agg(or_zero(F.sum("policy_count"))).first()[0]


@dataclass(frozen=True)
class Book:
    """The data layers between the raw tables and the marts.

    ``tables`` holds ``raw_policies``, ``raw_claims`` and ``region_lookup``. Methods that take
    ``columns`` return ``idpol`` and those staged columns or rating bands; selecting fewer shrinks
    the only large shuffle, on policy id. An up-to-date ``stored`` base avoids that shuffle.
    """

    tables: Mapping[str, DataFrame]
    cap: float = CLAIM_CAP
    stored: PolicyBaseStore | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, cap: float = CLAIM_CAP) -> "Book":
        """Open a book from the Parquet tables in ``folder``."""
        return cls(TableFolder(spark, folder), cap, PolicyBaseStore(spark, folder))

    @property
    def raw_policies(self) -> DataFrame:
        """The policy table as loaded."""
        return self.tables["raw_policies"]

    @property
    def raw_claims(self) -> DataFrame:
        """The claim table as loaded."""
        return self.tables["raw_claims"]

    @property
    def regions(self) -> DataFrame:
        """The lookup table of canonical region names."""
        return self.tables["region_lookup"]

    @cached_property
    def _stored_base(self) -> DataFrame | None:
        return self.stored.read(self.cap) if self.stored else None

    def policies(self, *columns: str, in_ranges: bool = False) -> DataFrame:
        """Return the cleaned policies, with all staged columns by default.

        ``in_ranges`` range-partitions the result by policy id, for tables stored for lookups.
        """
        selected_columns = _unique_columns(
            "idpol", *(columns or cleaning.POLICY_COLUMNS)
        )
        if self._stored_base is not None:
            stored_df = cleaning.select_policy_columns(
                self._stored_base, selected_columns
            )
            return stored_df.repartitionByRange("idpol") if in_ranges else stored_df
        return cleaning.stage_policies(
            self.raw_policies, self.regions, selected_columns, in_ranges
        )

    def claims(self) -> DataFrame:
        """Return the cleaned claims."""
        return cleaning.stage_claims(self.raw_claims)

    def capped_claims(self) -> DataFrame:
        """Return the cleaned claims with both uncapped and capped amounts."""
        return losses.cap_claims(self.claims(), self.cap)

    def policy_losses(self) -> DataFrame:
        """Return the claim count and loss totals per policy id."""
        return losses.policy_losses(self.capped_claims())

    def base(self, *columns: str, year: int | None = None) -> DataFrame:
        """Return cleaned policies with exposure and losses, optionally for one accident year."""
        selected_columns = _unique_columns(
            "idpol", "accident_year", *(columns or cleaning.POLICY_COLUMNS), "exposure"
        )
        if self._stored_base is not None:
            stored_df = losses.filter_accident_year(self._stored_base, year)
            return cleaning.select_policy_columns(
                stored_df, [*selected_columns, *losses.BASE_MEASURES]
            )
        policies = losses.filter_accident_year(self.policies(*selected_columns), year)
        return losses.policy_base(policies, self.policy_losses())

    def insured_claims(self, *columns: str) -> DataFrame:
        """Inner join cleaned claims to cleaned policies, adding the given policy ``columns``."""
        return skew_lookup_join(
            self.claims(), self.policies("idpol", *columns), "idpol", "inner"
        )

    def mart(self, name: str) -> DataFrame:
        """Build the named mart across all accident years."""
        keys = marts.mart_keys(name)
        return marts.mart(marts.sum_cells(self.base(*keys), keys), name)

    @cached_property
    def _census(self) -> DataFrame:
        """Aggregated cells for both valid and invalid policies, computed in a single pass."""
        columns = ["idpol", "exposure", "accident_year", "bonus_malus", *BANDINGS]
        if self._stored_base is None:
            flagged_df = cleaning.flag_valid_policies(
                self.raw_policies, self.regions, columns
            )
            base = losses.policy_base(flagged_df, self.policy_losses())
        else:
            base = self.base(*columns).withColumn("is_valid", lit(True))
        keys = [
            "is_valid",
            _has_id(),
            "accident_year",
            *BANDINGS,
            _is_bonus_malus_null(),
        ]
        # Coalesce to one partition so downstream operations need no shuffle.
        return materialize(marts.sum_cells(base, keys)).coalesce(1)

    def compute_cells(self) -> DataFrame:
        """Aggregate the book in one pass to the few hundred cells used by all marts and checks."""
        return self._census.filter("is_valid")

    def count_policy_ids(self) -> int:
        """Count distinct policy ids in the raw table: the expected row count after cleaning.

        Unless the base is stored, this reuses the pass made for :meth:`compute_cells`.
        """
        if self._stored_base is None:
            return _count_non_null_ids(self._census)
        return self.raw_policies.agg(count_distinct("idpol")).first()[0]

    def policy_counts(self) -> DataFrame:
        """Return cells with only a ``policy_count``, for checks that do not need claims."""
        policies = self.policies("accident_year", "bonus_malus")
        grouped = policies.groupBy("accident_year", _is_bonus_malus_null())
        return grouped.agg(count("*").alias("policy_count"))

    def volumes(self) -> tuple[DataFrame, int]:
        """Return valid policy counts and the :meth:`count_policy_ids` total from one shuffle."""
        flagged_df = cleaning.flag_valid_policies(
            self.raw_policies, self.regions, ["idpol"]
        )
        counts = flagged_df.groupBy("is_valid", _has_id()).agg(
            count("*").alias("policy_count")
        )
        cells = materialize(counts).coalesce(1)
        return cells.filter("is_valid"), _count_non_null_ids(cells)

    def layers(self) -> dict[str, DataFrame]:
        """Return every layer keyed by name, from the raw tables to the marts."""
        cells = marts.sum_cells(
            self.base(*BANDINGS), ["accident_year", *BANDINGS]
        ).coalesce(1)
        return {
            "raw_policies": self.raw_policies,
            "raw_claims": self.raw_claims,
            "stage_policies": self.policies(),
            "stage_claims": self.claims(),
            "cap_claims": self.capped_claims(),
            "policy_losses": self.policy_losses(),
            "policy_base": self.base(),
            **marts.build_marts(cells),
        }

    def register_views(self) -> list[str]:
        """Register every layer as a temporary view for ad-hoc SQL, and return the view names."""
        layers = self.layers()
        for name, df in layers.items():
            df.createOrReplaceTempView(name)
        return list(layers)
