"""Spherical-cap filters from random product codes, and sign sketches (SimHash).

A filter is a direction, and a unit vector passes it if their dot product is at least the cap
height. Similar vectors tend to pass the same filters. Each direction concatenates one codeword per
block, so a vector's few matching filters can be list-decoded without scanning the rest. See Becker,
Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016).
"""

import math

import numpy as np

from shoptrail.llm.arrays import concat_ranges

BLOCKS = 3
MIN_BLOCK_WIDTH = 16
MIN_CODEWORDS = 16
FILTERS_PER_VECTOR = 8
VECTORS_PER_FILTER = 2
TRIAL_PAIRS = 1000

SKETCH_BITS = 256


class CapFilters:
    """Locality-sensitive filters built from independent random rotations of one product code.

    The code size scales with `num_vectors`, so each filter matches only a few unrelated vectors.
    The number of rotations is chosen so that a pair with cosine similarity `threshold` shares a
    filter with probability `recall`. Random rotation gives all such pairs the same collision
    probability, so it can be estimated from simulated pairs.
    """

    def __init__(
        self,
        dimensions: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ):
        rng = np.random.default_rng([seed, dimensions])
        block_width = max(math.ceil(dimensions / BLOCKS), MIN_BLOCK_WIDTH)
        target_size = num_vectors * FILTERS_PER_VECTOR / VECTORS_PER_FILTER
        codebook_size = max(math.ceil(target_size ** (1 / BLOCKS)), MIN_CODEWORDS)
        self.size = codebook_size**BLOCKS
        self.codewords = l2_normalize(
            rng.normal(size=(BLOCKS, codebook_size, block_width))
        ) / math.sqrt(BLOCKS)
        self.height = _cap_height(BLOCKS * block_width, FILTERS_PER_VECTOR / self.size)
        num_rotations = math.log(1 - recall) / math.log(self._miss_rate(threshold, rng))
        shape = (max(math.ceil(num_rotations), 1), BLOCKS * block_width, dimensions)
        self._rotations = np.linalg.qr(rng.normal(size=shape))[0]

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, filter ids) of the unit vectors' matches across all rotations."""
        matches = [self.decode(vectors @ rotation.T) for rotation in self._rotations]
        return (
            np.concatenate([rows for rows, _ in matches]),
            np.concatenate(
                [
                    i * self.size + filter_ids
                    for i, (_, filter_ids) in enumerate(matches)
                ]
            ),
        )

    def decode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode block by block, pruning prefixes that cannot reach the cap height."""
        num_points = len(points)
        codebook_size = self.codewords.shape[1]
        scores = points.reshape(num_points, BLOCKS, -1).swapaxes(
            0, 1
        ) @ self.codewords.swapaxes(1, 2)
        max_scores = scores.max(axis=2)
        rows = np.arange(num_points)
        filter_ids = np.zeros(num_points, np.int64)
        slack = max_scores.sum(axis=0) - self.height
        for losses in max_scores[:, :, None] - scores:
            order = np.argsort(losses, axis=1)
            losses = np.take_along_axis(losses, order, axis=1)
            # Losses and slack lie in (-2, 2), so rows offset by 4 can share one binary search.
            offset_losses = (losses + 4 * np.arange(num_points)[:, None]).ravel()
            counts = (
                np.searchsorted(offset_losses, slack + 4 * rows, "right")
                - rows * codebook_size
            )
            selected = concat_ranges(rows * codebook_size, counts)
            rows = np.repeat(rows, counts)
            filter_ids = (
                np.repeat(filter_ids, counts) * codebook_size + order.ravel()[selected]
            )
            slack = np.repeat(slack, counts) - losses.ravel()[selected]
        return rows, filter_ids

    def _miss_rate(self, threshold: float, rng: np.random.Generator) -> float:
        anchors, orthogonal = l2_normalize(
            rng.normal(size=(2, TRIAL_PAIRS, BLOCKS * self.codewords.shape[2]))
        )
        orthogonal = l2_normalize(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        hits = [
            rows * self.size + filter_ids
            for rows, filter_ids in map(self.decode, (anchors, neighbors))
        ]
        num_collisions = len(np.unique(np.intersect1d(*hits) // self.size))
        return (TRIAL_PAIRS - num_collisions + 1) / (TRIAL_PAIRS + 2)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length, rescaling first so squaring cannot overflow."""
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def compute_sign_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return each vector's random-hyperplane sign bits, packed into a row of 64-bit words."""
    hyperplanes = np.random.default_rng(seed).normal(
        size=(vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64)


def max_sketch_distance(threshold: float, recall: float) -> int:
    """Return the Hamming distance cutoff that achieves `recall` at cosine similarity `threshold`."""
    flip_prob = math.acos(threshold) / math.pi
    distance_pmf = [
        math.comb(SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS)
    ]
    return int(np.searchsorted(np.cumsum(distance_pmf), recall))


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the height above which `area_fraction` of the unit sphere's surface lies."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_mass = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_mass, area_fraction * cumulative_mass[-1])]
    )
