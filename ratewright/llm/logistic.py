"""In-memory logistic regression on sparse features."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"

_LBFGS_HISTORY_SIZE = 6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> Self:
        """Build a count matrix from (row, column) index pairs."""
        dtype = np.int32 if shape[0] * shape[1] < 2**31 else np.int64
        keys = rows.astype(dtype) * dtype(shape[1]) + columns.astype(dtype)
        unique_keys, counts = np.unique(keys, return_counts=True)
        row_idx = unique_keys // shape[1]
        return cls(
            row_idx, unique_keys - row_idx * shape[1], counts.astype(np.float32), shape
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> Self:
        """Build a sparse matrix from the nonzero entries of a dense matrix."""
        rows, columns = np.nonzero(matrix)
        return cls(
            rows, columns, matrix[rows, columns].astype(np.float32), matrix.shape
        )

    @classmethod
    def from_arrow(cls, array: pa.ChunkedArray, num_columns: int) -> Self:
        """Build a sparse matrix from an Arrow column of type ``SPARSE_ROW_SCHEMA``."""
        columns, values = array.combine_chunks().flatten()
        entries = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
        return cls(*(part.to_numpy() for part in entries), (len(array), num_columns))

    @classmethod
    def joined(cls, parts: Sequence[Self], axis: int) -> Self:
        """Concatenate matrices vertically (axis 0) or horizontally (axis 1)."""
        starts = np.cumsum([0, *(part.shape[axis] for part in parts)]).tolist()
        num_rows, num_columns = parts[0].shape
        return cls(
            np.concatenate(
                [part.rows + start * (1 - axis) for part, start in zip(parts, starts)]
            ),
            np.concatenate(
                [part.columns + start * axis for part, start in zip(parts, starts)]
            ),
            np.concatenate([part.values for part in parts]),
            (num_rows, starts[-1]) if axis else (starts[-1], num_columns),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one ``SPARSE_ROW_SCHEMA`` struct per row."""
        order = np.argsort(self.rows, kind="stable")
        offsets = np.searchsorted(
            self.rows[order], np.arange(self.shape[0] + 1)
        ).astype(np.int32)
        parts = (
            self.columns[order].astype(np.int32),
            self.values[order].astype(np.float32),
        )
        list_arrays = [pa.ListArray.from_arrays(offsets, part) for part in parts]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and new values."""
        return SparseRows(
            self.rows, self.columns, values.astype(np.float32), self.shape
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product with ``column_weights``."""
        return np.bincount(
            self.rows, self.values * column_weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the vector-matrix product with ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log odds for each row."""
        return features.row_sums(self.weights) + self.bias

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.margins(features))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    penalty: float,
    row_weights: np.ndarray | float = 1.0,
    max_iter: int = 100,
) -> LogisticModel:
    """Fit a model by minimising the summed log loss plus ``penalty / 2 * ||weights||^2``.

    Targets may be soft labels. For empty input, all weights and the bias are 0.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = LogisticModel(weights, params[-1]).margins(features)
        loss = np.sum(row_weights * (np.logaddexp(0.0, margins) - targets * margins))
        errors = row_weights * (sigmoid(margins) - targets)
        gradient = np.append(
            features.column_sums(errors) + penalty * weights, errors.sum()
        )
        return loss + penalty / 2 * (weights @ weights), gradient

    solution = _minimise(loss_and_gradient, np.zeros(features.shape[1] + 1), max_iter)
    return LogisticModel(solution[:-1], float(solution[-1]))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= 1e-5 * max(loss, 1.0):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
