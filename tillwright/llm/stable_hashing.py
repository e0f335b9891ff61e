"""LSH with 2-stable projections (Datar et al., 2004) and query-directed multiprobing (Lv et al., 2007).

Vectors are L2-normalised first, so a smaller Euclidean distance is equivalent to a higher cosine similarity.
"""

from dataclasses import dataclass, replace

import numpy as np

# Candidate slot widths for tuning. At the largest, a query's slot and the adjacent slots cover every vector.
WIDTHS = np.geomspace(0.25, 512, 89)


@dataclass(frozen=True)
class StableHash:
    """LSH tables in which each hash function quantises a random projection into slots of size ``width``.

    A bucket key is linear in the slots of a table's functions, so an adjacent slot adds or subtracts one multiplier.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    table_keys: np.ndarray
    probes: int
    width: float

    @classmethod
    def draw(
        cls, dimension: int, tables: int, functions: int, probes: int, seed: int
    ) -> "StableHash":
        """Create random hash tables that each probe ``probes`` buckets, using the largest width."""
        rng = np.random.default_rng(seed)
        keys = rng.integers(-(2**63), 2**63, (tables, functions + 1), np.int64)
        directions = rng.normal(size=(tables, functions, dimension))
        shifts = rng.random((tables, functions))
        return cls(directions, shifts, keys[:, 1:], keys[:, 0], probes, WIDTHS[-1])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, starting with the likeliest to contain neighbours.

        The probability that a neighbour falls into an adjacent slot decreases with the squared distance to that slot,
        so a perturbation's cost is the sum of those squares. Costs never decrease, so only the cheapest perturbations
        need to be kept after each hash function.
        """
        positions = self._positions(vectors)
        lower_gaps = positions - np.floor(positions)
        keys = self._keys(positions)[..., None]
        costs = np.zeros(keys.shape)
        for hash_idx in range(positions.shape[-1]):
            gap = lower_gaps[..., hash_idx, None]
            step = self.multipliers[:, hash_idx, None]
            costs = np.concatenate(
                [costs, costs + gap**2, costs + (1 - gap) ** 2], axis=-1
            )
            keys = np.concatenate([keys, keys - step, keys + step], axis=-1)
            best_indices = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            costs = np.take_along_axis(costs, best_indices, -1)
            keys = np.take_along_axis(keys, best_indices, -1)
        return keys

    def recall(
        self, queries: np.ndarray, neighbours: np.ndarray, query_idx: np.ndarray
    ) -> float:
        """Return the fraction of known neighbours in a probed bucket. ``query_idx`` maps each to its query's row."""
        probed = self.probe_sequences(queries)[query_idx]
        return float(
            (probed == self.buckets(neighbours)[..., None]).any(axis=(1, 2)).mean()
        )

    def narrowed(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        query_idx: np.ndarray,
        recall: float,
    ) -> "StableHash":
        """Return a copy with the smallest width that reaches ``recall`` on known neighbours, using binary search."""
        low, high = 0, len(WIDTHS) - 1
        while low < high:
            middle = (low + high) // 2
            meets_target = (
                replace(self, width=WIDTHS[middle]).recall(
                    queries, neighbours, query_idx
                )
                >= recall
            )
            low, high = (low, middle) if meets_target else (middle + 1, high)
        return replace(self, width=WIDTHS[low])

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        """Project the normalised vectors onto every direction, in units of the slot width."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            np.tensordot(unit_vectors, self.directions, (1, 2)) / self.width
            + self.shifts
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(
            axis=-1
        ) + self.table_keys
