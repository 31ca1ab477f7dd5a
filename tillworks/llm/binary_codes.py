"""Binary vector encoding by iterative quantisation (Gong and Lazebnik, 2011), with a Hamming distance index."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import mix64

CODE_BITS = 256
ROTATION_STEPS = 30
# Centring balances the bits but widens angles between vectors near the centre. This cap keeps it away from the data.
MAX_CENTRE_NORM = 0.5
MIN_TABLE_BITS = 8
MAX_TABLES = 512
TARGET_BUCKET_SIZE = 64
NUM_CALIBRATION_PAIRS = 4000


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero rows stay zero."""
    scaled = rescale_rows(vectors)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and rescale to a magnitude near 1, using powers of two to preserve cosines exactly."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternately assigning points to their nearest hypercube vertices and refitting."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            points.T @ np.where(points @ rotation > 0, 1.0, -1.0) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, rng: np.random.Generator) -> Quantiser:
        """Fit PCA followed by a learned rotation. Low-dimensional vectors use several rotations to fill the code."""
        mean = unit_vectors.mean(axis=0)
        centre = mean * MAX_CENTRE_NORM / max(MAX_CENTRE_NORM, np.linalg.norm(mean))
        centred = unit_vectors - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        rotations = [
            learn_rotation(centred @ axes, rng)
            for _ in range(math.ceil(CODE_BITS / axes.shape[1]))
        ]
        return cls(centre, axes @ np.hstack(rotations)[:, :CODE_BITS])

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as 64-bit words, using a random projection if its dimension is not the fitted one."""
        if unit_vectors.shape[1] == len(self.centre):
            projected = (unit_vectors - self.centre) @ self.projection
        else:
            projected = unit_vectors @ np.random.default_rng(0).standard_normal(
                (unit_vectors.shape[1], CODE_BITS)
            )
        return np.packbits(projected > 0, axis=1).view(np.uint64)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012): each hash table buckets codes by the bits its mask selects.

    Two vectors are candidates if they share a bucket in some table and their codes differ in at most `radius` bits.
    """

    quantiser: Quantiser
    masks: np.ndarray
    radius: int
    cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_rows: int, cosine: float, recall: float, seed: int
    ) -> HammingIndex:
        """Fit the quantiser on half of `sample` and calibrate on the rest to find pairs at `cosine` with `recall`.

        The number of bits per table grows with `num_rows` to keep buckets small.
        """
        rng = np.random.default_rng(seed)
        unit_vectors = normalise_rows(sample)
        quantiser = Quantiser.fit(unit_vectors[: (len(unit_vectors) + 1) // 2], rng)
        anchors = rng.choice(
            unit_vectors[len(unit_vectors) // 2 :], NUM_CALIBRATION_PAIRS
        )
        learned_diffs = quantiser.codes(anchors) ^ quantiser.codes(
            _sample_vectors_at_cosine(anchors, cosine, rng)
        )
        # Also calibrate for the random projection fallback, where bits differ in proportion to the angle.
        random_diffs = np.packbits(
            rng.random((NUM_CALIBRATION_PAIRS, CODE_BITS))
            < math.acos(cosine) / math.pi,
            axis=1,
        )
        bit_diffs = np.stack([learned_diffs, random_diffs.view(np.uint64)])
        stage_recall = (1 + recall) / 2
        radius = np.quantile(
            np.bitwise_count(bit_diffs).sum(axis=2),
            stage_recall,
            axis=1,
            method="higher",
        ).max()
        for num_bits in range(
            max(MIN_TABLE_BITS, math.ceil(math.log2(num_rows / TARGET_BUCKET_SIZE))),
            -1,
            -1,
        ):
            masks = _generate_substring_masks(num_bits, rng)
            found = np.zeros(bit_diffs.shape[:2], bool)
            for num_tables, mask in enumerate(masks, 1):
                found |= ~(bit_diffs & mask).any(axis=2)
                if found.mean(axis=1).min() >= stage_recall:
                    return cls(quantiser, masks[:num_tables], int(radius), cosine)
        raise AssertionError("a table without bits finds every pair")

    def buckets(self, codes: np.ndarray, dimensions: np.ndarray) -> np.ndarray:
        """Return a bucket key for each code and table. Vectors of different dimensions get different keys."""
        keys = mix64(dimensions.astype(np.uint64))[:, None]
        for word in range(codes.shape[1]):
            keys = mix64(keys ^ (codes[:, word, None] & self.masks[:, word]))
        return keys.view(np.int64)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs within the Hamming radius, excluding pairs that share a bucket in an earlier table."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(left.shape[1]):
            distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
        left_indices, right_indices = np.nonzero(distances <= self.radius)
        for mask in self.masks[:table_index]:
            if not len(left_indices):
                break
            buckets_differ = (
                (left & mask).take(left_indices, axis=0)
                != (right & mask).take(right_indices, axis=0)
            ).any(axis=1)
            left_indices = left_indices[buckets_differ]
            right_indices = right_indices[buckets_differ]
        return left_indices, right_indices


def _sample_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a neighbour at exactly `cosine` for each vector, mostly along a direction in which the data varies."""
    directions = (
        rng.permutation(unit_vectors)
        - rng.permutation(unit_vectors)
        + 1e-3 * rng.standard_normal(unit_vectors.shape)
    )
    directions = normalise_rows(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * directions


def _generate_substring_masks(num_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Generate masks from disjoint substrings of the shuffled bit positions, reshuffling when they run out."""
    masks_per_permutation = CODE_BITS // max(num_bits, 1)
    permutations = [
        rng.permutation(CODE_BITS)[: masks_per_permutation * num_bits]
        for _ in range(math.ceil(MAX_TABLES / masks_per_permutation))
    ]
    selected = np.zeros((MAX_TABLES, CODE_BITS), bool)
    np.put_along_axis(
        selected,
        np.concatenate(permutations)[: MAX_TABLES * num_bits].reshape(
            MAX_TABLES, num_bits
        ),
        True,
        axis=1,
    )
    return np.packbits(selected, axis=1).view(np.uint64)
