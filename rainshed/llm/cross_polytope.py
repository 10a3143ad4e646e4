"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH", 2015)."""

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np

from rainshed.llm.words import splitmix64

# Three random sign flips, each followed by a Hadamard transform, approximate a random rotation.
_SIGN_FLIP_ROUNDS = 3
_VERTICES_PER_HASH = 4
_BUCKETS_PER_VECTOR = 16
_TRIAL_PAIRS = 2_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to columns whose length is a power of two."""
    result, stride = np.array(columns, order="C"), 1
    while stride < len(result):
        pairs = result.reshape(-1, 2, stride, result.shape[1])
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Hashes unit vectors of up to ``width`` dimensions into several independent LSH tables.

    Each hash rotates a vector and returns the nearest signed axis. A bucket key combines ``hashes``
    such values. In each table, a vector has one primary bucket and also probes the buckets next
    most likely to hold its neighbours, for a total of ``probes`` buckets.
    """

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHasher":
        """Choose enough hashes to separate unrelated vectors and enough tables to reach ``recall``.

        Per-table recall is measured on random pairs at exactly ``cosine``, the worst case.
        """
        num_hashes = max(2, ceil(log(_BUCKETS_PER_VECTOR * num_vectors, 2 * width)))
        hasher = cls(
            width, num_hashes, 1, min(probes, _VERTICES_PER_HASH**num_hashes), seed
        )
        left, noise = np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, width))
        left = normalize_rows(left)
        noise = normalize_rows(noise - (noise * left).sum(axis=1, keepdims=True) * left)
        right = cosine * left + np.sqrt(1 - cosine**2) * noise
        left_keys = hasher.keys(left)
        right_keys = hasher.keys(right)
        collided = (
            (left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1])
        ).any(axis=1)
        miss_rate = (np.count_nonzero(~collided) + 1) / (_TRIAL_PAIRS + 2)
        return replace(hasher, tables=ceil(log(1 - recall, miss_rate)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's ``probes`` bucket keys for each table in turn, primary bucket first."""
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.hstack(
            [self._table_keys(padded, table) for table in range(self.tables)]
        )

    def _table_keys(self, padded: np.ndarray, table: int) -> np.ndarray:
        """Find one table's most likely bucket keys by beam search, one hash at a time."""
        rng = np.random.default_rng([self.seed, table])
        count = padded.shape[1]
        keys = splitmix64(np.full((count, 1), table + 1, np.uint64))
        costs = np.zeros((count, 1))
        for _ in range(self.hashes):
            vertices, vertex_costs = self._nearest_vertices(padded, rng)
            keys = splitmix64(keys[:, :, None] + vertices[:, None, :]).reshape(
                count, -1
            )
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(count, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys.view(np.int64)

    def _nearest_vertices(
        self, padded: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        for signs in rng.choice(
            np.float32([-1, 1]), (_SIGN_FLIP_ROUNDS, self.width, 1)
        ):
            padded = hadamard_transform(padded * signs)
        rotated = np.ascontiguousarray(padded.T)
        magnitudes = np.abs(rotated)
        rows = np.arange(len(rotated))
        axes = []
        for _ in range(_VERTICES_PER_HASH):
            axes.append(magnitudes.argmax(axis=1))
            magnitudes[rows, axes[-1]] = -1
        axes = np.stack(axes, axis=1)
        coords = np.take_along_axis(rotated, axes, 1)
        return (2 * axes + (coords < 0)).astype(np.uint64), (
            abs(coords[:, :1]) - abs(coords)
        ) ** 2


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
