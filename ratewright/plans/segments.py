"""Loss cost estimates by segment and measures of their reliability."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.basis import RELIABLE_BAND_POLICIES, RELIABLE_CELL_POLICIES
from ratewright.book import Book
from ratewright.functions.bands import BANDINGS
from ratewright.models import bootstrap
from ratewright.operators import association, concentration, segments
from ratewright.sources.tables import read_table

_CELL_KEYS = ("age_band", "veh_age_band")
_FACTORS = (*BANDINGS, "veh_power", "veh_brand", "veh_gas", "area", "region")


def one_way_factor_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequency, severity, burning cost and relativity for each rating factor level."""
    return segments.one_way_tables(Book.open(spark, folder).base(*_FACTORS), _FACTORS)


def segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a drill-down cube of burning cost by year, region and the three bands, with subtotals."""
    keys = ("accident_year", "region", *BANDINGS)
    return segments.segment_cube(Book.open(spark, folder).base(*keys), keys)


def thin_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Flag heatmap cells and bonus-malus bands with too few policies for a reliable estimate."""
    grains = {
        "age_x_vehicle": (_CELL_KEYS, RELIABLE_CELL_POLICIES),
        "bonus_malus": (("bm_band",), RELIABLE_BAND_POLICIES),
    }
    return segments.thin_segments(Book.open(spark, folder).policies(*BANDINGS), grains)


def burning_cost_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each heatmap cell's burning cost, standard error and 95% confidence interval."""
    return segments.burning_cost_confidence(
        Book.open(spark, folder).base(*_CELL_KEYS), _CELL_KEYS
    )


def bootstrap_burning_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return burning cost per heatmap cell with a bootstrap interval to allow for skewed losses."""
    return bootstrap.bootstrap_burning_cost(
        Book.open(spark, folder).base(*_CELL_KEYS), _CELL_KEYS
    )


def credibility_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Credibility-weight each regional cell's burning cost with the same cell across all regions."""
    base_df = Book.open(spark, folder).base("region", *_CELL_KEYS)
    return segments.credibility_costs(base_df, "region", _CELL_KEYS)


def mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the book's change in burning cost into mix and cost effects."""
    bands = ("age_band", "bm_band")
    return segments.mix_shift(Book.open(spark, folder).base(*bands), bands)


def appetite_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the burning cost change for each region and age band with its appetite threshold."""
    base_df = Book.open(spark, folder).base("region", "age_band")
    return segments.appetite_movement(
        base_df, read_table(spark, folder, "rate_appetite")
    )


def factor_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the strength of association between each pair of rating factors."""
    policies = Book.open(spark, folder).policies(*_FACTORS)
    return association.factor_association(policies, sorted(_FACTORS))


def fine_cell_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank fine-grained rating cells by loss and flag those that account for the first 80%."""
    keys = ("region", "veh_brand", "veh_power", *BANDINGS)
    return concentration.cell_pareto(Book.open(spark, folder).base(*keys), keys)


def policy_loss_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of losses from the highest-loss policies, in steps of 0.1% of the book."""
    return concentration.loss_concentration(Book.open(spark, folder).base("idpol"))


def equal_exposure_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return burning cost for ten bands of approximately equal exposure per numeric factor."""
    factors = ("driv_age", "veh_age", "bonus_malus", "density")
    return concentration.equal_exposure_bands(
        Book.open(spark, folder).base(*factors), factors
    )
