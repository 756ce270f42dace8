"""Locality-sensitive hashing for cosine similarity, using E8 lattice cells as buckets."""

import math
from itertools import product

import numpy as np

from scorebook.llm.hashing import mix64

# Per-coordinate distance between two projected vectors at the cosine threshold, in lattice units.
SPREAD = 0.15

# Fixed-point scale. Quantized sums are exact regardless of summation order, so a vector hashes to
# the same cells in any batch and on any machine.
QUANTIZATION_SCALE = 2.0**15


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the E8 point nearest to each row of eight coordinates (Conway and Sloane, 1982)."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_error, half_integer_error = (
        np.square(points - candidate).sum(axis=-1)
        for candidate in (integers, half_integers)
    )
    return np.where(
        (integer_error <= half_integer_error)[..., None], integers, half_integers
    )


def e8_roots() -> np.ndarray:
    """Return the 240 root vectors: the offsets from an E8 point to its Voronoi neighbours."""
    integers = np.array(list(product((-1, 0, 1), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    return np.vstack(
        [
            integers[np.abs(integers).sum(axis=1) == 2],
            half_integers[half_integers.sum(axis=1) % 2 == 0],
        ]
    )


class LatticeHasher:
    """Multi-probe LSH: each table projects a unit vector and decodes it to ``blocks`` E8 points."""

    def __init__(
        self,
        dimensions: int,
        min_cosine: float,
        tables: int,
        blocks: int,
        probes: int,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        gaussian = rng.standard_normal((tables, dimensions, 8 * blocks))
        u, _, vh = np.linalg.svd(gaussian, full_matrices=False)
        self._projection = np.rint(np.hstack(u @ vh) * QUANTIZATION_SCALE)
        threshold_distance = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        self._scale = (
            SPREAD / threshold_distance * math.sqrt(max(dimensions, 8 * blocks))
        )
        self._shifts = np.rint(
            rng.uniform(0, 2 * QUANTIZATION_SCALE, (tables, blocks, 8))
        )
        self._factors = rng.integers(-(2**63), 2**63, (tables, blocks, 8)) | 1
        self._roots = e8_roots().astype(np.float32)
        self._probes = probes

    def cells(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return the bucket keys for each vector and table.

        The vector's own cell comes first, followed by the neighbours with the nearest boundaries.
        Vectors with different values in ``scopes`` share no key.
        """
        quantized = np.rint(
            vectors / np.abs(vectors).max(axis=1, keepdims=True) * QUANTIZATION_SCALE
        )
        norms = np.sqrt(np.square(quantized).sum(axis=1, keepdims=True))
        projected = np.rint(quantized @ self._projection / norms * self._scale)
        coordinates = (
            projected.reshape(-1, *self._shifts.shape) + self._shifts
        ) / QUANTIZATION_SCALE
        points = nearest_e8_points(coordinates)

        # Keys are linear in the point, so a neighbour's key is this key plus the root vector's key.
        keys = [
            ((2 * points).astype(np.int64) * self._factors).sum(axis=(2, 3))
            + scopes[:, None]
        ]
        table_ids = np.arange(len(self._factors))
        key_deltas = (self._factors @ (2 * self._roots.T).astype(np.int64)).reshape(
            len(table_ids), -1
        )
        residuals = (coordinates - points).astype(np.float32).reshape(-1, 8)
        probe_scores = (residuals @ self._roots.T).reshape(-1, *key_deltas.shape)
        for _ in range(self._probes):
            nearest_boundary = probe_scores.argmax(axis=2)
            keys.append(keys[0] + key_deltas[table_ids, nearest_boundary])
            np.put_along_axis(
                probe_scores, nearest_boundary[..., None], -np.inf, axis=2
            )
        return mix64(
            (np.stack(keys, axis=2) + table_ids[:, None]).view(np.uint64)
        ).view(np.int64)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_max_error * parity * np.where(errors < 0, -1, 1)
