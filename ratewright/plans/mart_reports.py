"""Reports and dashboard metrics derived from the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ratewright.basis import ACCIDENT_YEARS, LATEST_YEAR
from ratewright.book import Book
from ratewright.functions.bands import VEHICLE_AGE
from ratewright.operators import mart_analysis
from ratewright.operators.losses import filter_accident_year
from ratewright.operators.marts import MART_BANDS, build_marts, stack_marts
from ratewright.operators.reshape import sort_report, union_all

_CELL_KEYS = MART_BANDS["mart_heatmap"]
_VEHICLE_HEADINGS = ("veh_0_1", "veh_2_5", "veh_6_10", "veh_11_15", "veh_16_plus")


def _heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return Book.open(spark, folder).mart("mart_heatmap")


def segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return losses, exposure and burning cost by driver and vehicle age band across all years."""
    return sort_report(
        mart_analysis.segment_totals(_heatmap(spark, folder), _CELL_KEYS), *_CELL_KEYS
    )


def pareto_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rank heatmap cells by loss and flag those that account for the first 80% of losses."""
    return sort_report(
        mart_analysis.pareto(_heatmap(spark, folder), _CELL_KEYS), "loss_rank"
    )


def period_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each age band's burning cost change from the first to the latest year, largest first."""
    mart = Book.open(spark, folder).mart("mart_by_age")
    movement = mart_analysis.period_movement(mart, ["age_band"])
    return sort_report(movement, F.abs("bc_change_eur").desc(), "age_band")


def outlier_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return cells whose cost exceeds 1.5 times their age band's average, highest ratio first."""
    outliers = mart_analysis.outlier_cells(_heatmap(spark, folder))
    return sort_report(
        outliers, desc("ratio_to_band_avg"), "accident_year", *_CELL_KEYS
    )


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four dashboard KPIs for the latest accident year."""
    return mart_analysis.scorecard(Book.open(spark, folder).mart("mart_by_age"))


def age_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the heatmap to burning cost by driver age band and year for the trend chart."""
    keys = ["age_band", "accident_year"]
    return sort_report(mart_analysis.pooled_costs(_heatmap(spark, folder), keys), *keys)


def heatmap_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the latest year's burning costs into a driver age by vehicle age matrix."""
    latest_year_df = filter_accident_year(_heatmap(spark, folder), LATEST_YEAR)
    pivot_columns = dict(zip(VEHICLE_AGE.labels(), _VEHICLE_HEADINGS, strict=True))
    pivoted_df = mart_analysis.pivot_costs(
        latest_year_df, ["age_band"], "veh_age_band", pivot_columns
    )
    return sort_report(pivoted_df, "age_band")


def band_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each mart segment's burning cost to one column per year for the grouped bar charts."""
    stacked_df = stack_marts(build_marts(Book.open(spark, folder).compute_cells()))
    pivot_columns = {year: f"bc_{year}" for year in ACCIDENT_YEARS}
    pivoted_df = mart_analysis.pivot_costs(
        stacked_df, ["mart", "segment"], "accident_year", pivot_columns
    )
    return sort_report(pivoted_df, "mart", "segment")


def band_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return each banded factor's pricing leverage: the ratio of highest to lowest band cost."""
    marts = build_marts(Book.open(spark, folder).compute_cells())
    return union_all(
        mart_analysis.band_spread(marts[name], bands[-1])
        for name, bands in MART_BANDS.items()
    )
