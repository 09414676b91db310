"""Binary quantization of unit vectors for unbiased inner product estimates with error bounds.

As in RaBitQ (Gao and Long, 2024), a vector is padded, randomly rotated and quantized to its signs. Its correction
factor is the inner product of the rotated vector with the normalised sign vector. In expectation over the rotation,
the sign vector divided by the factor recovers the vector. Each vector gets two codes from independent rotations, so
the first code of one vector and the second code of another give an unbiased estimate of their inner product
without either original vector.
"""

from math import ceil, sqrt
from typing import NamedTuple

import numpy as np

MIN_CODE_BITS = 128

_ROUNDING_MARGIN = 1e-4


class VectorEstimates(NamedTuple):
    """Unbiased vector estimates, each with its error variance along any orthogonal direction."""

    vectors: np.ndarray
    noise: np.ndarray


class Quantizer:
    def __init__(self, dims: int, seed: int):
        self.bits = max(MIN_CODE_BITS, 8 * ceil(dims / 8))
        q, r = np.linalg.qr(
            np.random.default_rng([seed, dims]).standard_normal((2, self.bits, dims))
        )
        self.rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's two codes, packed into one row of bytes, and its two correction factors."""
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self.rotations], axis=1
        )
        codes = np.packbits(rotated > 0, axis=2).reshape(len(unit_vectors), -1)
        return codes, (np.abs(rotated).sum(axis=2) / sqrt(self.bits)).astype(np.float32)

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> VectorEstimates:
        """Reconstruct vector estimates from the first (0) or second (1) code."""
        signs = (
            2
            * np.unpackbits(
                codes.reshape(len(codes), 2, self.bits // 8)[:, code_index], axis=1
            ).astype(np.float32)
            - 1
        )
        factor = factors[:, code_index]
        vectors = (
            signs @ self.rotations[code_index] / (sqrt(self.bits) * factor[:, None])
        )
        return VectorEstimates(vectors, (1 - factor**2) / factor**2 / (self.bits - 1))


def candidate_pair_mask(
    left: VectorEstimates, right: VectorEstimates, threshold: float, n_stddevs: float
) -> np.ndarray:
    """Return a mask of the pairs whose inner product may reach ``threshold``, within ``n_stddevs`` standard deviations."""
    sin_squared = 1 - threshold**2
    variance = (
        np.outer((left.vectors.shape[1] - 1) * left.noise + sin_squared, right.noise)
        + sin_squared * left.noise[:, None]
    )
    return (
        left.vectors @ right.vectors.T + n_stddevs * np.sqrt(variance)
        >= threshold - _ROUNDING_MARGIN
    )
