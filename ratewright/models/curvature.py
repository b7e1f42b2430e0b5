"""Block Hessian for a model with one high-cardinality ("wide") factor, such as region.

Each policy has one level per factor, so that factor's own block is diagonal. It is eliminated via
the Schur complement before inversion, so memory and time scale linearly with its number of levels.
"""

from dataclasses import dataclass

import numpy as np

# Directions whose scaled eigenvalue does not exceed this tolerance are treated as unidentifiable.
_CURVATURE_TOLERANCE = 1e-11


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros(len(values)), where=values > 0)


@dataclass(frozen=True, eq=False)
class Curvature:
    """The symmetric block matrix ``[[narrow, cross], [cross.T, diag(wide)]]``."""

    narrow: np.ndarray
    cross: np.ndarray
    wide: np.ndarray

    def __add__(self, other: "Curvature") -> "Curvature":
        blocks = (
            self.narrow + other.narrow,
            self.cross + other.cross,
            self.wide + other.wide,
        )
        return Curvature(*blocks)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(self.narrow)])
        upper = self.narrow @ head + self.cross @ tail
        lower = head @ self.cross + self.wide * tail
        return np.append(upper, lower)

    @property
    def diagonal(self) -> np.ndarray:
        """The diagonal of the full matrix."""
        return np.append(np.diag(self.narrow), self.wide)

    def inverse(self) -> "Inverse":
        """Return a generalised inverse that ignores unidentifiable directions.

        The matrix is rescaled first so that a sparse level is not mistaken for an unidentifiable one.
        """
        scaled_cross = self.cross * _safe_reciprocal(self.wide)
        scale = _safe_reciprocal(np.sqrt(np.diag(self.narrow)))[:, None]
        eigvals, eigvecs = np.linalg.eigh(
            scale * (self.narrow - scaled_cross @ self.cross.T) * scale.T
        )
        basis = (scale * eigvecs)[:, eigvals > _CURVATURE_TOLERANCE]
        return Inverse(
            basis / eigvals[eigvals > _CURVATURE_TOLERANCE] @ basis.T,
            scaled_cross,
            _safe_reciprocal(self.wide),
        )


@dataclass(frozen=True, eq=False)
class Inverse:
    """The inverse of a :class:`Curvature`. ``narrow`` is the covariance of its leading block."""

    narrow: np.ndarray
    shares: np.ndarray
    own: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(self.narrow)])
        head_solution = self.narrow @ (head - self.shares @ tail)
        return np.append(head_solution, self.own * tail - head_solution @ self.shares)

    @property
    def wide_variances(self) -> np.ndarray:
        """The variance of each coefficient of the high-cardinality factor."""
        return self.own + (self.shares * (self.narrow @ self.shares)).sum(axis=0)
