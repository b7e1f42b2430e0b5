"""Estimation of smoothing penalties for a model's relativities.

Ordered factors are smoothed by penalising second differences (Whittaker-Henderson graduation), and
the levels of other factors are shrunk towards their mean. The strength of each penalty comes from
the Fellner-Schall update (Wood and Fasiolo, Biometrics, 2017), which needs no extra data pass.
"""

from collections.abc import Sequence

import numpy as np

from ratewright.models.curvature import Curvature
from ratewright.models.factors import Factor

# Bounds on the variance of a penalised contrast of log relativities.
_MIN_VARIANCE = 1e-7
_MAX_VARIANCE = 4.0
_UPDATES = 12


def contrasts(factor: Factor, weights: np.ndarray) -> list[np.ndarray]:
    """Return contrast matrices over a factor's levels, one per group to shrink towards zero."""
    identity = np.eye(len(factor.levels))
    if not factor.ordered:
        return [identity - identity.mean(axis=0)]
    ordered_levels = identity[:-1]
    second_diffs = np.diff(ordered_levels, n=2, axis=0)
    last_vs_first = ordered_levels[-1:] - ordered_levels[:1]
    null_vs_mean = (
        identity[-1:] - (weights[:-1] + 1) / (weights[:-1] + 1).sum() @ ordered_levels
    )
    return [second_diffs, last_vs_first, null_vs_mean]


def choose_penalty(
    groups: Sequence[np.ndarray], curvature: Curvature, rhs: np.ndarray
) -> Curvature:
    """Estimate the penalty matrix that maximises the marginal likelihood.

    ``groups`` are the contrasts of the narrow factors. The levels of the wide factor are shrunk
    towards 0, which is their mean because the base rate is not penalised.

    ``curvature`` and ``rhs`` approximate the likelihood near the current fit: with a penalty
    ``P``, the optimal coefficients solve ``(curvature + P) @ coefficients = rhs``.
    """
    gram_matrices = np.array([group.T @ group for group in groups]).reshape(
        -1, *curvature.narrow.shape
    )
    ranks = np.array(
        [*(np.linalg.matrix_rank(group) for group in groups), len(curvature.wide)]
    )

    def build_penalty(variances: np.ndarray) -> Curvature:
        narrow = np.tensordot(1 / variances[:-1], gram_matrices, axes=1)
        return Curvature(
            narrow, np.zeros_like(curvature.cross), np.ones(ranks[-1]) / variances[-1]
        )

    variances = np.full(len(ranks), 0.01)
    for _ in range(_UPDATES):
        inverse = (curvature + build_penalty(variances)).inverse()
        narrow_coef, wide_coef = np.split(inverse @ rhs, [len(curvature.narrow)])
        sum_squares = np.append(
            gram_matrices @ narrow_coef @ narrow_coef, wide_coef @ wide_coef
        )
        posterior_var = np.append(
            (gram_matrices * inverse.narrow).sum((1, 2)), inverse.wide_variances.sum()
        )
        effective_dof = ranks - posterior_var / variances
        variances = np.clip(
            sum_squares / np.maximum(effective_dof, 1e-6), _MIN_VARIANCE, _MAX_VARIANCE
        )
    return build_penalty(variances)
