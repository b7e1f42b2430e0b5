"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015).

Each unit vector is pseudo-randomly rotated and hashed to the nearest signed axis. Similar vectors
tend to hash to the same axis or one that is almost as close, so multi-probe lookups visit buckets
in order of similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Three rounds of sign flips and Hadamard transforms perform as well as a true random rotation.
_ROTATION_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each row, scaled to preserve its L2 norm."""
    num_rows, dim = vectors.shape
    for step in range(dim.bit_length() - 1):
        halves = vectors.reshape(num_rows, dim >> step + 1, 2, 1 << step)
        left, right = halves[:, :, 0], halves[:, :, 1]
        vectors = np.stack([left + right, left - right], axis=2)
    return vectors.reshape(num_rows, dim) / math.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables that each concatenate polytope hashes, where polytope ``p`` has ``axes[p]`` axes.

    ``signs[table, polytope, round]`` holds the sign flips for one rotation round. Bucket IDs are
    unique across tables.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, buckets: float, seed: int
    ) -> "CrossPolytopeHash":
        """Sample random hash functions with at least ``buckets`` buckets per table.

        Each table starts with one full-dimensional polytope, and more are added as needed.
        """
        padded_dim = 1 << max(dimensions - 1, 1).bit_length()
        axes = [padded_dim]
        while (
            remaining_factor := buckets / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(min(padded_dim, math.ceil(remaining_factor / 2)))
        shape = (tables, len(axes), _ROTATION_ROUNDS, padded_dim)
        return cls(np.random.default_rng(seed).choice([-1.0, 1.0], shape), tuple(axes))

    @property
    def buckets_per_table(self) -> int:
        """The number of buckets in each table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def first(self, tables: int) -> "CrossPolytopeHash":
        """Return a hash restricted to the first ``tables`` tables, preserving bucket IDs."""
        return CrossPolytopeHash(self.signs[:tables], self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets, indexed by ``[vector, table, rank]``.

        Rank 0 is the bucket that the vector itself hashes to.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        dim = self.signs.shape[-1]
        unit_vectors = np.pad(
            unit_vectors, ((0, 0), (0, max(dim - unit_vectors.shape[1], 0)))
        )[:, :dim]
        tables = range(len(self.signs))
        return np.stack(
            [self._nearest(unit_vectors, table, num_probes) for table in tables], axis=1
        )

    def _nearest(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Find the nearest buckets in one table using beam search.

        Scores are additive across polytopes, so only the best partial buckets need extending.
        """
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1))
        for similarities in self._closeness(unit_vectors, table):
            num_vertices = similarities.shape[1]
            candidate_scores = (scores[:, :, None] + similarities[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_indices = _top_k_indices(candidate_scores, num_probes)
            prefix_indices, vertices = np.divmod(top_indices, num_vertices)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1) * num_vertices
                + vertices
            )
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
        return buckets

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the inner products of the rotated vectors with each polytope's signed axes."""
        for rounds, num_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for sign_flips in rounds:
                rotated = hadamard_transform(rotated * sign_flips)
            yield np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1)[:, None]
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
