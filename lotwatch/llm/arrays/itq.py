"""Binary codes learned by iterative quantisation (ITQ), and multi-index hash tables for searching them.

See Gong and Lazebnik, "Iterative Quantization: A Procrustean Approach to Learning Binary Codes"
(2011), and Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from typing import NamedTuple

import numpy as np

from lotwatch.llm.arrays.ragged import Ragged, concat_ranges

CODE_BITS = 256
MOST_TABLES = 256

_ROTATION_STEPS = 30
_TRIAL_PAIRS = 2000
_ROWS_PER_BUCKET = 32
_BALL_SEEDS = 2000
_SMALLEST_BALL = 8
_MOST_BALLS = 64


def normalize_vectors(vectors: Ragged) -> Ragged:
    """L2-normalize finite, non-zero vectors in double precision, rescaling first to avoid overflow."""
    max_abs = np.maximum.reduceat(np.abs(vectors.values), vectors.bounds[:-1])
    scaled = vectors.values.astype(np.float64) / max_abs.repeat(vectors.lengths)
    return Ragged(
        scaled
        / np.sqrt(Ragged(scaled**2, vectors.bounds).sums()).repeat(vectors.lengths),
        vectors.bounds,
    )


def as_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Stack vectors into rows of ``width``. Shorter ones are zero-padded; longer ones wrap around and are summed."""
    if (vectors.lengths == width).all():
        return vectors.values.reshape(-1, width)
    rows = np.arange(len(vectors))
    flat_indices = (rows * width).repeat(vectors.lengths) + concat_ranges(
        0 * rows, vectors.lengths
    ) % width
    return np.bincount(flat_indices, vectors.values, len(vectors) * width).reshape(
        -1, width
    )


def hamming(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each pair of codes."""
    return np.bitwise_count(left_codes ^ right_codes).sum(axis=1)


class BinaryCoder(NamedTuple):
    """An encoder that mean-centres a vector, applies the learned rotations and keeps the sign bits."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "BinaryCoder":
        """Rotate the principal components of ``sample`` towards the hypercube's vertices to balance the bits.

        Each rotation yields one bit per dimension. Additional, randomly initialised rotations fill the code.
        """
        centred = sample - sample.mean(axis=0)
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        rotations = [
            learn_rotation(centred @ components, rng)
            for _ in range(0, CODE_BITS, components.shape[1])
        ]
        return cls(
            sample.mean(axis=0), (components @ np.hstack(rotations))[:, :CODE_BITS]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a binary code packed into unsigned 64-bit words."""
        return _pack_bits((unit_vectors - self.mean) @ self.projection > 0)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation with an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(steps):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


class HammingTables(NamedTuple):
    """Multi-index hash tables. Candidate pairs match on some table's mask and are within Hamming ``radius``."""

    masks: np.ndarray
    radius: int

    @classmethod
    def plan(
        cls,
        left_codes: np.ndarray,
        right_codes: np.ndarray,
        rows: int,
        recall: float,
        rng: np.random.Generator,
    ) -> "HammingTables":
        """Choose tables that reach the target ``recall`` on the given code pairs for a dataset of size ``rows``.

        Substring length grows logarithmically with the row count to keep buckets small, and the number
        of tables grows to compensate. Substrings are shortened only if more than ``MOST_TABLES`` tables
        would be needed. The fallback is a single table with an empty mask, which matches every pair.
        """
        radius = int(hamming(left_codes, right_codes).max())
        for num_bits in range((rows // _ROWS_PER_BUCKET).bit_length(), 0, -1):
            tables = cls(_substring_masks(num_bits, rng), radius)
            num_tables = (
                int(
                    np.quantile(
                        tables.first_shared(left_codes, right_codes),
                        recall,
                        method="higher",
                    )
                )
                + 1
            )
            if num_tables <= MOST_TABLES:
                return cls(tables.masks[:num_tables], radius)
        return cls(_pack_bits(np.zeros((1, CODE_BITS), bool)), CODE_BITS)

    def first_shared(
        self, left_codes: np.ndarray, right_codes: np.ndarray
    ) -> np.ndarray:
        """Return the first table in which each pair of codes collides, or the number of tables if there is none."""
        first_table, pending, diff_bits = (
            np.full(len(left_codes), len(self.masks)),
            np.arange(len(left_codes)),
            (left_codes ^ right_codes).T,
        )
        for table, mask in enumerate(self.masks):
            is_mismatch = (
                np.bitwise_or.reduce(
                    [word & mask_word for word, mask_word in zip(diff_bits, mask)]
                )
                != 0
            )
            first_table[pending[~is_mismatch]] = table
            pending, diff_bits = pending[is_mismatch], diff_bits[:, is_mismatch]
        return first_table


def _substring_masks(num_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Build one mask per table by splitting random permutations of the code's bits into disjoint substrings."""
    masks_per_perm = CODE_BITS // num_bits
    perms = [
        rng.permutation(CODE_BITS)[: masks_per_perm * num_bits]
        for _ in range(0, MOST_TABLES, masks_per_perm)
    ]
    masks = np.zeros((MOST_TABLES, CODE_BITS), bool)
    np.put_along_axis(
        masks, np.concatenate(perms).reshape(-1, num_bits)[:MOST_TABLES], True, axis=1
    )
    return _pack_bits(masks)


def make_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with similarity exactly ``cosine`` by rotating unit vectors from ``sample`` towards others."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    targets = targets + rng.normal(0, 1e-6, targets.shape)
    orthogonal = targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-300
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


class Balls(NamedTuple):
    """Regions of the unit sphere small enough that any two vectors in the same region are near duplicates."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> "Balls":
        """Greedily cover dense clusters of ``sample``, largest first, with balls of half the threshold angle."""
        min_cosine = np.sqrt((1 + threshold) / 2) + 1e-9
        seeds = sample[:_BALL_SEEDS]
        adjacency = np.vstack(
            [chunk @ sample.T >= min_cosine for chunk in np.array_split(seeds, 16)]
        )
        centres = []
        while (
            len(centres) < _MOST_BALLS
            and (sizes := np.count_nonzero(adjacency, axis=1)).max() >= _SMALLEST_BALL
        ):
            members = adjacency[sizes.argmax()].copy()
            centre = sample[members].sum(axis=0)
            centres.append(centre / np.linalg.norm(centre))
            adjacency[:, members | (sample @ centres[-1] >= min_cosine)] = False
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_cosine)

    def holding(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first ball containing each unit vector, or 0 if there is none."""
        return np.pad(
            unit_vectors @ self.centres.T >= self.least_cosine, [(0, 0), (1, 0)]
        ).argmax(axis=1)
