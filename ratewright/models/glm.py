"""Log-link GLMs (a base rate times one relativity per factor), fitted by maximum likelihood.

Each Newton iteration is one Spark pass over the cells. Tasks accumulate the gradient and Hessian
for their partitions, Spark sums them, and only the resulting small system is solved on the driver.

MLlib's generalised linear regression is not used because rating data needs three things it lacks:
exact zeros for levels without claims, support for collinear factors, and smoothing between
adjacent levels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratewright.models.curvature import Curvature
from ratewright.models.factors import Factor, Totals, grand_total
from ratewright.models.shrinkage import choose_penalty, contrasts

# Variance power of each family: the variance is proportional to the mean raised to this power.
POISSON = 1
GAMMA = 2

_MAX_ITERATIONS = 200
_INITIAL_STEP_LIMIT = 5.0
# Floor on a gamma cell's Hessian weight, which vanishes when the cell is far below its fitted mean.
_MIN_GAMMA_CURVATURE = 1e-6
_BALANCE_TOLERANCE = 1e-9
_PENALTY_TUNING_ITERATIONS = 2


@dataclass(frozen=True, eq=False)
class Model:
    """A GLM of ``response`` per unit of ``weight`` on ``factors``. Both are summed cell columns.

    Without ``dispersion`` the fit is unpenalised maximum likelihood. With it, sparse levels are
    shrunk towards their neighbours or the mean, by an amount that depends on the dispersion.

    The last factor must be unordered, and is the only one that may have high cardinality.
    """

    factors: Sequence[Factor]
    response: str
    weight: str
    family: int = POISSON
    dispersion: float | None = None

    @property
    def edges(self) -> list[int]:
        """Each factor's coefficient offset, followed by the total count. Index 0 is the intercept."""
        return list(
            accumulate((len(factor.levels) for factor in self.factors), initial=1)
        )

    def block(self, factor: Factor) -> slice:
        """Return the factor's slice of the coefficient vector."""
        position = self.factors.index(factor)
        return slice(self.edges[position], self.edges[position + 1])


@dataclass(frozen=True, eq=False)
class Fit:
    """A fitted model. Coefficients are on the log scale; only differences within a factor matter.

    ``covariance`` excludes the last factor.
    """

    model: Model
    coefficients: np.ndarray
    covariance: np.ndarray

    @property
    def base_rate(self) -> float:
        """The rate before relativities are applied."""
        return float(np.exp(self.coefficients[0]))

    def relativities(self, factor: Factor) -> np.ndarray:
        """Return one multiplier per level of the factor."""
        return np.exp(self.coefficients[self.model.block(factor)])

    def times(self, other: "Fit") -> "Fit":
        """Return the product of two independent fits on the same factors."""
        coefficients = self.coefficients + other.coefficients
        return Fit(self.model, coefficients, self.covariance + other.covariance)

    def rate(self) -> Column:
        """Return the fitted response per unit of weight. Requires the factor code columns."""
        rate = lit(self.base_rate)
        for factor in self.model.factors:
            rate *= factor.lookup(self.relativities(factor))
        return rate


def fit(model: Model, cells_df: DataFrame, totals: Totals) -> Fit:
    """Fit the model to checkpointed cells, given their per-level totals."""
    initial = _initial_coefficients(model, totals)
    num_narrow = model.edges[-2]
    num_wide = len(model.factors[-1].levels)
    if initial[0] == -np.inf:
        return Fit(model, initial, np.zeros((num_narrow, num_narrow)))

    # Levels with an initial relativity of 0 are fixed there and excluded from the Newton updates.
    log_mask = np.where(np.isinf(initial), -np.inf, 0.0)
    candidate = np.where(np.isinf(initial), 0.0, initial)
    use_shrinkage = model.dispersion is not None
    # Convergence is quadratic, so the remaining error is about the square of the final step size.
    tolerance = 0.05 if use_shrinkage else 1e-5
    penalty = Curvature(
        np.zeros((num_narrow, num_narrow)),
        np.zeros((num_narrow, num_wide)),
        np.zeros(num_wide),
    )
    best = candidate
    best_loss = np.inf
    step_limit = _INITIAL_STEP_LIMIT
    for iteration in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _evaluate_likelihood(
            model, cells_df, candidate + log_mask
        )
        objective_change = (
            loss
            - best_loss
            + (candidate @ (penalty @ candidate) - best @ (penalty @ best)) / 2
        )
        if not objective_change <= 1e-11 * abs(best_loss):
            candidate = (candidate + best) / 2
            step_limit = _INITIAL_STEP_LIMIT
            continue
        best, best_loss = candidate, loss
        if use_shrinkage and iteration < _PENALTY_TUNING_ITERATIONS:
            penalty = choose_penalty(
                _contrasts(model, totals), hessian, hessian @ best - gradient
            )
        inverse_hessian = (hessian + penalty).inverse()
        penalised_gradient = gradient + penalty @ best
        # If the optimum is at infinity, the gradient vanishes but the step size never shrinks.
        if (np.abs(penalised_gradient) <= _BALANCE_TOLERANCE * hessian.diagonal).all():
            return Fit(model, best + log_mask, inverse_hessian.narrow)
        step = -(inverse_hessian @ penalised_gradient)
        step_size = np.abs(step).max()
        if step_size < tolerance:
            return Fit(model, best + step + log_mask, inverse_hessian.narrow)
        candidate = best + step * min(1.0, step_limit / step_size)
        # Double the limit while clipped steps succeed, to reach a distant optimum in few iterations.
        step_limit = 2 * step_limit if step_size > step_limit else _INITIAL_STEP_LIMIT
    raise ArithmeticError(
        f"The model of {model.response} did not settle in {_MAX_ITERATIONS} passes."
    )


def _initial_coefficients(model: Model, totals: Totals) -> np.ndarray:
    """Return starting coefficients from one-way estimates, with shrinkage for sparse levels."""
    total_response = grand_total(totals, model.response)
    if total_response <= 0:
        return np.full(model.edges[-1], -np.inf)
    rate = total_response / grand_total(totals, model.weight)
    prior = total_response / 1000
    blocks = [[np.log(rate)]]
    for factor in model.factors:
        actual = totals[factor.name][model.response]
        effects = np.log(
            (actual + prior) / (totals[factor.name][model.weight] * rate + prior)
        )
        blocks.append(
            effects if model.dispersion else np.where(actual > 0, effects, -np.inf)
        )
    return np.concatenate(blocks)


def _contrasts(model: Model, totals: Totals) -> list[np.ndarray]:
    """Return the contrast matrices to penalise, over the coefficients of all but the last factor."""
    identity = np.eye(model.edges[-2])
    return [
        contrast_matrix @ identity[model.block(factor)]
        for factor in model.factors[:-1]
        for contrast_matrix in contrasts(factor, totals[factor.name][model.weight])
    ]


def _evaluate_likelihood(
    model: Model, cells_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, Curvature]:
    """Compute the negative log-likelihood, its gradient and its Hessian in one Spark pass."""
    input_df = cells_df.filter(col(model.weight) > 0).select(
        model.response, model.weight, *(factor.column for factor in model.factors)
    )
    sum_partition = partial(
        _sum_likelihood_terms,
        coefficients=coefficients,
        edges=model.edges,
        family=model.family,
    )
    partial_sums_df = input_df.mapInArrow(sum_partition, "slot long, value double")
    sums_table = (
        partial_sums_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )

    num_narrow, num_coefs = model.edges[-2:]
    sums = np.zeros(1 + num_coefs + num_narrow * num_coefs)
    sums[sums_table["slot"].to_numpy()] = sums_table["value"].to_numpy() / (
        model.dispersion or 1.0
    )
    upper, cross = np.hsplit(
        sums[1 + num_coefs :].reshape(num_narrow, num_coefs), [num_narrow]
    )
    # Every cell includes the intercept, so its row of the cross block is the wide block's diagonal.
    return (
        sums[0],
        sums[1 : 1 + num_coefs],
        Curvature(upper + np.triu(upper, 1).T, cross, cross[0]),
    )


def _sum_likelihood_terms(
    batches: Iterator[pa.RecordBatch],
    coefficients: np.ndarray,
    edges: list[int],
    family: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums for :func:`_evaluate_likelihood` as a sparse flat array."""
    num_narrow, num_coefs = edges[-2:]
    loss = 0.0
    gradient = np.zeros(num_coefs)
    hessian = np.zeros(num_narrow * num_coefs)
    for batch in batches:
        response, weight, *codes = (column.to_numpy() for column in batch.columns)
        coef_indices = [np.zeros(len(weight), int)]
        coef_indices += [
            code.astype(int) + offset for code, offset in zip(codes, edges)
        ]
        log_rate = sum(coefficients[indices] for indices in coef_indices)
        if family == POISSON:
            cell_hessian = weight * np.exp(log_rate)
            cell_gradient = cell_hessian - response
            loss += (
                cell_hessian - response * np.where(response > 0, log_rate, 0.0)
            ).sum()
        else:
            cell_hessian = np.exp(np.log(response) - log_rate)
            cell_gradient = weight - cell_hessian
            loss += (cell_hessian + weight * log_rate).sum()
            cell_hessian = np.maximum(cell_hessian, _MIN_GAMMA_CURVATURE * weight)
        for indices in coef_indices:
            gradient += np.bincount(indices, cell_gradient, num_coefs)
        for i, indices in enumerate(coef_indices[:-1]):
            for other_indices in coef_indices[i:]:
                np.add.at(hessian, indices * num_coefs + other_indices, cell_hessian)
    sums = np.concatenate([[loss], gradient, hessian])
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch({"slot": nonzero_indices, "value": sums[nonzero_indices]})
