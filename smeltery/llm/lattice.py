"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice.

E8 is the densest lattice in eight dimensions. Its cells are nearly spherical, so they separate
fewer nearby points than the cubic cells of standard projection hashing (Jégou et al., 2008).
"""

from dataclasses import dataclass, replace
from itertools import combinations, product
from math import ceil, log, sqrt
from typing import Self

import numpy as np

from smeltery.llm.arrays import combine_hashes

# Standard deviation of the per-coordinate difference, in lattice units, between two vectors exactly
# at the similarity threshold.
_SPREAD_AT_THRESHOLD = 0.2
# Acceptable fraction of cells that contain an unrelated vector by chance.
_RANDOM_OCCUPANCY = 0.1
_MAX_BLOCKS = 4
_SIMULATED_PAIRS = 4000


def _build_e8_roots() -> np.ndarray:
    basis = np.eye(8)
    integer_roots = [
        sign_i * basis[i] + sign_j * basis[j]
        for i, j in combinations(range(8), 2)
        for sign_i, sign_j in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        root for root in product((0.5, -0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


ROOTS = _build_e8_roots()
"""The 240 root vectors of E8: the offsets from a lattice point to those of its adjacent cells."""


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row of 8 coordinates (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, plus the same points shifted by one half.
    """
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each point. If its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    worst_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), worst_dims]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """A set of multi-probe LSH tables based on the E8 lattice.

    Attributes:
        scale: the multiplier applied to projections; larger values give smaller cells.
        blocks: the number of E8 copies per table. A cell is one lattice point from each.
        tables: the number of independent projections.
        probes: the number of neighbouring cells probed per table, besides a vector's own cell.
    """

    scale: float
    blocks: int
    tables: int
    probes: int

    @classmethod
    def tuned(
        cls, threshold: float, miss_probability: float, num_vectors: int, probes: int
    ) -> Self:
        """Tune the tables to miss a pair at the cosine `threshold` with at most `miss_probability`.

        The number of blocks grows with `num_vectors` to limit random collisions, and tables are
        added to compensate, so recall is independent of dataset size. Collision probabilities are
        estimated by simulation.
        """
        scale = _SPREAD_AT_THRESHOLD / sqrt(max(2 - 2 * threshold, 1e-6))
        random_collision_rate = cls(scale, 1, 1, 0)._chance_to_meet(scale * sqrt(2))
        required_blocks = ceil(
            log(_RANDOM_OCCUPANCY / max(num_vectors, 1), random_collision_rate)
        )
        single_table = cls(scale, min(required_blocks, _MAX_BLOCKS), 1, probes)
        table_miss_rate = 1 - single_table._chance_to_meet(_SPREAD_AT_THRESHOLD)
        return replace(
            single_table, tables=ceil(log(miss_probability, table_miss_rate))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell keys per table: its own cell, then the probed cells."""
        rng = np.random.RandomState(vectors.shape[1])
        projected_dim = self.tables * self.blocks * 8
        projection = self.scale * rng.standard_normal((vectors.shape[1], projected_dim))
        points = vectors @ projection + rng.uniform(0, 2, projected_dim)
        keys = self._keys(points.reshape(-1, self.blocks * 8))
        return combine_hashes(
            keys.reshape(len(vectors), self.tables, -1), np.arange(self.tables)[:, None]
        )

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Return the keys of each point's cell and the adjacent cells with the nearest boundaries.

        Keys are linear in the lattice point, so adding a root vector's key gives a neighbour's key.
        """
        nearest = nearest_e8(points.reshape(-1, 8))
        multipliers = combine_hashes(
            combine_hashes(np.arange(self.blocks * 8), 1), 1
        ).view(np.int64)
        cell_keys = (
            (2 * nearest).astype(np.int64).reshape(len(points), -1) @ multipliers
        )[:, None]
        if not self.probes:
            return cell_keys
        root_keys = (
            multipliers.reshape(-1, 8) @ (2 * ROOTS).astype(np.int64).T
        ).ravel()
        residuals = (points.reshape(-1, 8) - nearest).astype(np.float32)
        probe_scores = (residuals @ ROOTS.T.astype(np.float32)).reshape(len(points), -1)
        probe_indices = np.argpartition(probe_scores, -self.probes, axis=1)[
            :, -self.probes :
        ]
        return np.hstack([cell_keys, cell_keys + root_keys[probe_indices]])

    def _chance_to_meet(self, stddev: float) -> float:
        """Estimate the single-table collision probability for a per-coordinate offset of `stddev`.

        Two points collide if they share a cell or either probes the other's cell.
        """
        rng = np.random.RandomState(0)
        points = rng.uniform(0, 2, (_SIMULATED_PAIRS, self.blocks * 8))
        left = self._keys(points)
        right = self._keys(rng.normal(points, stddev))
        collided = (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(
            axis=1
        )
        return (collided.sum() + 1) / (_SIMULATED_PAIRS + 2)
