"""Binary quantisation of randomly rotated vectors, with an unbiased inner product estimator and its error bound.

Implements RaBitQ (Gao and Long, SIGMOD 2024), which uses one bit per dimension, with a spherical k-means index.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np

_KMEANS_ITERATIONS = 4
_MAX_SCORES_PER_BATCH = 1 << 22
_ROUNDING_TOLERANCE = 1e-4
_MIDDLE_LEVEL = 7.5


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and divide each row by a power of two, which is exact and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as the signs of their rotated residuals from a centre."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, seed: int) -> Quantiser:
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(unit_vectors.shape[1],) * 2)
        )
        return cls(unit_vectors.mean(axis=0), q * np.sign(np.diag(r)))

    @property
    def layout(self) -> np.dtype:
        """Structured dtype of a code: sign bits, four-bit ``levels`` for use as a query, and correction factors.

        ``scale`` corrects the bias caused by the angle between a vector and its sign vector, and ``spread``
        bounds the remaining standard error. ``shift`` is the vector's inner product with the centre,
        ``norm`` is its distance from the centre, and ``step`` is the quantisation step size.
        """
        dimensions = len(self.centre)
        packed_fields = [
            ("signs", "u1", (ceil(dimensions / 8),)),
            ("levels", "u1", (ceil(dimensions / 2),)),
        ]
        return np.dtype(
            packed_fields
            + [
                (factor, "<f4")
                for factor in ("scale", "spread", "shift", "norm", "step")
            ]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = (unit_vectors - self.centre) @ self.rotation
        dimensions = len(self.centre)
        squared_norms = np.square(rotated).sum(axis=1)
        magnitudes = np.maximum(np.abs(rotated), np.finfo(np.float32).tiny)
        scale = squared_norms / magnitudes.sum(axis=1)
        step = magnitudes.max(axis=1) / _MIDDLE_LEVEL
        levels = np.rint(rotated / step[:, None] + _MIDDLE_LEVEL).astype(np.uint8)
        levels = np.pad(levels, [(0, 0), (0, dimensions % 2)])

        codes = np.empty(len(unit_vectors), self.layout)
        codes["signs"], codes["levels"] = (
            np.packbits(rotated > 0, axis=1),
            levels[:, 0::2] << 4 | levels[:, 1::2],
        )
        codes["scale"], codes["step"] = scale, step
        codes["spread"] = np.sqrt(
            np.maximum(dimensions * scale**2 - squared_norms, 0)
            / max(dimensions - 1, 1)
        )
        codes["shift"], codes["norm"] = unit_vectors @ self.centre, np.sqrt(
            squared_norms
        )
        return codes

    def upper_bounds(
        self, codes: np.ndarray, queries: np.ndarray, z_score: float
    ) -> np.ndarray:
        """Return the estimated cosine similarity plus ``z_score`` standard errors for each code and encoded query.

        All bounds are computed in a single matrix product.
        """
        dimensions = len(self.centre)
        signs = 2.0 * np.unpackbits(codes["signs"], axis=1, count=dimensions) - 1
        levels = np.stack(np.divmod(queries["levels"], 16), axis=2).reshape(
            len(queries), -1
        )[:, :dimensions]
        terms = [
            (
                signs * codes["scale"][:, None],
                (levels - _MIDDLE_LEVEL) * queries["step"][:, None],
            ),
            (
                codes["shift"]
                - self.centre @ self.centre
                + z_score * _ROUNDING_TOLERANCE,
                np.ones(len(queries)),
            ),
            (np.ones(len(codes)), queries["shift"]),
            (z_score * codes["spread"], queries["norm"]),
            (z_score * codes["scale"] * sqrt(dimensions / 12), queries["step"]),
        ]
        left, right = (
            np.column_stack(factors).astype(np.float32) for factors in zip(*terms)
        )
        return left @ right.T


@dataclass(frozen=True)
class CoarseQuantiser:
    """Assigns vectors to cells with unit-length centroids. Similar vectors share one of their nearest cells."""

    centroids: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, max_cells: int, threshold: float
    ) -> CoarseQuantiser:
        """Fit spherical k-means centroids to the sample.

        Initialisation skips near-duplicate rows, so a large group of duplicates gets a single cell.
        """
        centroids = np.empty((max_cells, unit_vectors.shape[1]))
        num_centroids = 0
        for vector in unit_vectors:
            if (
                num_centroids < max_cells
                and not (centroids[:num_centroids] @ vector >= threshold).any()
            ):
                centroids[num_centroids], num_centroids = vector, num_centroids + 1
        quantiser = cls(centroids[:num_centroids])
        for _ in range(_KMEANS_ITERATIONS):
            sums = quantiser.centroids * 1e-6
            np.add.at(sums, quantiser.nearest(unit_vectors, 1)[:, 0], unit_vectors)
            quantiser = cls(normalize_rows(sums))
        return quantiser

    def nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return up to ``k`` nearest cells for each row, closest first."""
        centroids = self.centroids.astype(np.float32)
        batch_results = []
        batch_size = max(_MAX_SCORES_PER_BATCH // len(centroids), 1)
        for start in range(0, len(unit_vectors), batch_size):
            scores = (
                unit_vectors[start : start + batch_size].astype(np.float32)
                @ centroids.T
            )
            nearest_cells = []
            for _ in range(min(k, len(centroids))):
                nearest_cells.append(scores.argmax(axis=1))
                scores[np.arange(len(scores)), nearest_cells[-1]] = -np.inf
            batch_results.append(np.column_stack(nearest_cells))
        return np.concatenate(batch_results).astype(np.int32)

    def in_core(
        self, unit_vectors: np.ndarray, cell_ids: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Check whether each row is within half the threshold angle of its cell's centroid.

        Any two such rows in the same cell meet the similarity threshold.
        """
        return (unit_vectors * self.centroids[cell_ids]).sum(axis=1) >= sqrt(
            (1 + threshold) / 2
        ) + 1e-9
