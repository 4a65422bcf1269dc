"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), sized for a target recall."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SKETCH_BITS = 64

_ROTATION_STEPS = 20
_CALIBRATION_PAIRS = 4_000

# If this many tables do not reach the target recall, the keys are shortened until they do.
_MAX_TABLES = 192


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as a 64-bit sketch followed by disjoint keys for ``tables`` hash tables.

    Two vectors are candidates if they share a key and the Hamming distance between their sketches
    is at most ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        index_size: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "BinaryCoder":
        """Fit on a sample of unit vectors, for an index of ``index_size`` rows.

        Key length grows with the index size to keep buckets small. Tables are then added until
        ``recall`` is reached on calibration pairs whose cosine similarity is exactly ``threshold``.
        """
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        rotations = _learned_rotations(sample - mean, rng)
        left, right = (
            vectors - mean
            for vectors in _sample_calibration_pairs(sample, threshold, rng)
        )
        columns, bit_mismatches = [], []

        def compute_hamming_distances(start: int, end: int) -> np.ndarray:
            """Return each pair's Hamming distance over a bit range, learning more bits as needed."""
            while len(columns) < end:
                rotation = next(rotations)
                columns.extend(rotation.T)
                bit_mismatches.extend(
                    ((left @ rotation > 0) != (right @ rotation > 0)).T
                )
            return sum(bit_mismatches[start:end], np.zeros(len(left), int))

        distances = compute_hamming_distances(0, SKETCH_BITS)
        radius = int(np.quantile(distances, 1 - (1 - recall) / 10, method="higher")) + 1
        for key_bits in range(min(index_size.bit_length() + 1, 62), -1, -1):
            is_candidate = np.zeros(len(left), bool)
            for num_tables in range(1, _MAX_TABLES + 1):
                end = SKETCH_BITS + num_tables * key_bits
                is_candidate |= (
                    compute_hamming_distances(end - key_bits, end) == 0
                ) & (distances <= radius)
                if is_candidate.mean() >= recall:
                    return cls(
                        mean,
                        np.column_stack(columns[:end]),
                        num_tables,
                        key_bits,
                        radius,
                    )
        raise ValueError("The recall cannot be more than 1.")

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's sketch and its key for every hash table."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        sketches = np.packbits(bits[:, :SKETCH_BITS]).view(np.int64)
        substrings = bits[:, SKETCH_BITS:].reshape(
            len(unit_vectors), self.tables, self.key_bits
        )
        return sketches, substrings @ (1 << np.arange(self.key_bits))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating binary quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ROTATION_STEPS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # The second term keeps the random initialisation in directions the sample does not span.
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _learned_rotations(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield PCA projections, each composed with a rotation learned from a new initialisation."""
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -SKETCH_BITS:]
    points = centred @ principal_axes
    while True:
        # Add fresh noise per rotation, or on clustered data they would all converge to the same bits.
        noise = rng.normal(scale=points.std() / 2, size=points.shape)
        yield principal_axes @ learn_rotation(points + noise, rng)


def _sample_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with rotated copies that have the given cosine similarity.

    Rotation directions follow the sample's own distribution.
    """
    anchors, targets, origins = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = targets - origins + rng.normal(scale=1e-3, size=anchors.shape)
    tangents -= anchors * np.einsum("ij,ij->i", anchors, tangents)[:, None]
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents
