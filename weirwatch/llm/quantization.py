"""Encode unit vectors as binary codes using iterative quantization (ITQ, Gong and Lazebnik).

Vectors are centered and projected onto their principal components. A learned rotation then moves them
close to the vertices of a hypercube, which balances variance across bits. Rotations from different random
initializations are concatenated to reach the required code length. The code is split into one substring
per hash table.
"""

from dataclasses import dataclass

import numpy as np

_MAX_AXES = 64
_ROTATION_ITERATIONS = 20
_CALIBRATION_PAIRS = 48
_TRIAL_PAIRS = 4096
# Standard deviations by which a candidate may exceed the mean Hamming distance of the calibration pairs.
_RADIUS_MARGIN = 6


@dataclass(frozen=True)
class Quantizer:
    """Encodes each vector as ``tables`` substrings. Similar vectors share one and are within Hamming distance ``radius``."""

    center: np.ndarray
    projection: np.ndarray
    tables: int
    radius: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of integer-encoded substrings per vector."""
        bits = (l2_normalize_rows(vectors) - self.center) @ self.projection > 0
        width = self.projection.shape[1] // self.tables
        return (
            bits.reshape(len(vectors), self.tables, width) @ (1 << np.arange(width))
        ).astype(np.int32)


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_rotation(
    points: np.ndarray,
    rng: np.random.Generator,
    num_iterations: int = _ROTATION_ITERATIONS,
) -> np.ndarray:
    """Learn an ITQ rotation by alternately binarizing the rotated points and refitting the rotation to those codes."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2, points.dtype))[
        0
    ]
    for _ in range(num_iterations):
        # Regularize toward the previous rotation to preserve the axes that the points do not span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, min_cosine: float, recall: float, substring_bits: int
) -> Quantizer:
    """Fit a quantizer on ``sample`` and size its hash tables to reach ``recall`` at ``min_cosine``.

    Rotations are trained on half of the sample. Training pushes those points away from the bit decision
    boundaries, so recall is measured on calibration pairs generated from the held-out half, exactly at the
    threshold. The smallest sufficient number of tables is used. If even the maximum is not enough, the
    substrings are shortened, ultimately falling back to a single table with a single bucket.
    """
    rng = np.random.default_rng(0)
    sample = l2_normalize_rows(sample)
    center = sample.mean(axis=0)
    components = np.linalg.eigh((sample - center).T @ (sample - center))[1][
        :, -_MAX_AXES:
    ]
    train = sample[::2]
    held_out = sample[min(1, len(sample) - 1) :: 2]
    points = ((train - center) @ components).astype(np.float32)
    num_rotations = -(-_CALIBRATION_PAIRS * substring_bits // components.shape[1])
    projection = components @ np.hstack(
        [learn_rotation(points, rng) for _ in range(num_rotations)]
    )

    anchors, neighbors = _make_calibration_pairs(held_out, train, min_cosine)
    bit_diffs = ((anchors - center) @ projection > 0) != (
        (neighbors - center) @ projection > 0
    )
    for width in range(substring_bits, 0, -1):
        misses = (
            bit_diffs[:, : _CALIBRATION_PAIRS * width]
            .reshape(_TRIAL_PAIRS, _CALIBRATION_PAIRS, width)
            .any(axis=2)
        )
        meets_recall = (
            1 - np.logical_and.accumulate(misses, axis=1).mean(axis=0) >= recall
        )
        if meets_recall.any():
            num_tables = int(meets_recall.argmax()) + 1
            distances = bit_diffs[:, : num_tables * width].sum(axis=1)
            radius = max(
                distances.max(), distances.mean() + _RADIUS_MARGIN * distances.std()
            )
            return Quantizer(
                center, projection[:, : num_tables * width], num_tables, int(radius)
            )
    return Quantizer(center, projection[:, :0], tables=1, radius=0)


def _make_calibration_pairs(
    anchor_pool: np.ndarray, target_pool: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample anchors and pair each with a copy rotated toward a random target, at the given cosine similarity."""
    rng = np.random.default_rng(1)
    anchors, targets = (
        vectors[rng.integers(len(vectors), size=_TRIAL_PAIRS)]
        for vectors in (anchor_pool, target_pool)
    )
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = l2_normalize_rows(
        targets - anchors * np.sum(anchors * targets, axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
