"""Multi-probe LSH (Lv et al., 2007) with 2-stable projections (Datar et al., 2004).

These locality-sensitive hashes target Euclidean distance, so vectors are lifted onto a unit
sphere with one extra dimension, where the nearest point has the largest inner product.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Slot width as a multiple of the neighbour distance at ``_FAR_QUANTILE``.
_WIDTH_FACTOR = 3.0
_FAR_QUANTILE = 0.9
_MIN_WIDTH = 1e-3
_QUERY_BATCH_SIZE = 128
_PROBE_OFFSETS = np.array([0, -1, 1])


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimension`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    padded_dimension = max(dimension, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), padded_dimension))
    matrix[np.arange(padded_dimension) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dimension]


def lift_rows(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale indexed vectors into the unit ball and append a coordinate that gives them unit norm."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each query vector and append a zero coordinate."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


@dataclass(frozen=True)
class HashTables:
    """Random projections indexed by (table, hash), in units of the slot width.

    A bucket key is the table's salt plus a random multiple of each slot number, modulo 2**64,
    so the key for an adjacent slot can be computed with a single addition.
    """

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    salts: np.ndarray
    probes_per_table: int

    @classmethod
    def draw(
        cls,
        tables: int,
        hashes: int,
        dimension: int,
        width: float,
        probes: int,
        seed: int,
    ) -> "HashTables":
        """Create tables of ``hashes`` random projections each, with a total budget of ``probes``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, hashes, dimension)) / width,
            rng.random((tables, hashes)),
            rng.integers(1, 2**63, (tables, hashes)),
            rng.integers(1, 2**63, tables),
            max(probes // tables, 1),
        )

    def coarser(self) -> "HashTables":
        """Return a copy with the last hash function removed from each table."""
        return replace(
            self,
            directions=self.directions[:, :-1],
            shifts=self.shifts[:, :-1],
            factors=self.factors[:, :-1],
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return self._keys(np.floor(self._positions(points)))

    def probes(self, points: np.ndarray, n_probes: int | None = None) -> np.ndarray:
        """Return the keys of the ``n_probes`` buckets most likely to hold each point's neighbours."""
        starts = range(0, len(points), _QUERY_BATCH_SIZE)
        batches = (points[start : start + _QUERY_BATCH_SIZE] for start in starts)
        return np.concatenate([self._probes(batch)[:, :n_probes] for batch in batches])

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("nd,thd->nth", points, self.directions) + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.factors).sum(axis=2) + self.salts

    def _probes(self, points: np.ndarray) -> np.ndarray:
        """Return perturbed bucket keys from all tables, sorted by squared distance from each point.

        The distance is additive over the hashes, so pruning to the best partial perturbations
        after each hash still gives exactly the best complete perturbations.
        """
        slots, fractions = np.divmod(self._positions(points), 1)
        step_costs = np.square(
            np.stack([np.zeros_like(fractions), fractions, 1 - fractions], axis=-1)
        )
        keys = self._keys(slots)[:, :, None]
        costs = np.zeros(keys.shape)
        flat_shape = (*keys.shape[:2], -1)
        for hash_index in range(slots.shape[2]):
            key_deltas = (
                self.factors[:, hash_index, None, None] * _PROBE_OFFSETS[:, None]
            )
            keys = (keys[:, :, None] + key_deltas).reshape(flat_shape)
            costs = (costs[:, :, None] + step_costs[:, :, hash_index, :, None]).reshape(
                flat_shape
            )
            best_indices = np.argsort(costs, kind="stable")[
                :, :, : self.probes_per_table
            ]
            keys = np.take_along_axis(keys, best_indices, 2)
            costs = np.take_along_axis(costs, best_indices, 2)
        order = np.argsort(costs.reshape(len(points), -1), kind="stable")
        return np.take_along_axis(keys.reshape(len(points), -1), order, 1)


def estimate_slot_width(queries: np.ndarray, neighbours: np.ndarray) -> float:
    """Estimate a width that puts most lifted neighbours in their query's slot or an adjacent one."""
    distances = np.linalg.norm(queries - neighbours, axis=1)
    distance_quantile = np.quantile(distances, _FAR_QUANTILE) if len(distances) else 1.0
    return max(_WIDTH_FACTOR * float(distance_quantile), _MIN_WIDTH)


def tune_hash_tables(
    tables: HashTables,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
) -> tuple[HashTables, int, float]:
    """Find the most selective tables and fewest probes that reach ``target_recall``.

    ``query_indices`` maps each ground-truth neighbour to its query. Returns the tables, the probe
    count and the achieved recall. The search always terminates because tables with no hash
    functions have a single bucket and therefore full recall.
    """
    if not len(query_indices):
        return tables, 1, 1.0
    while True:
        probes = tables.probes(queries)[query_indices]
        is_hit = np.any(
            [probes == keys[:, None] for keys in tables.buckets(neighbours).T], axis=0
        )
        probes_needed = np.where(is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf)
        n_probes = np.quantile(probes_needed, target_recall, method="higher")
        if np.isfinite(n_probes):
            return tables, int(n_probes), float(np.mean(probes_needed <= n_probes))
        tables = tables.coarser()
