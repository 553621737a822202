"""Inner product bounds from randomly rotated 1-bit codes, based on RaBitQ (Gao and Long, SIGMOD 2024).

Each vector is randomly rotated and quantized to its sign bits. Its alignment is the scale factor that minimizes the
code's reconstruction error. The residual has about 0.6 times the original norm and can be quantized again the same way.

A query gets the same rotation and is quantized to a few bit planes, so its inner product with a code reduces to a sum
of popcounts. By the Cauchy-Schwarz inequality, the errors from the final residual and from query quantization are each
bounded by a product of two known norms. The bounds are therefore deterministic rather than probabilistic.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

_QUERY_PLANES = 6
# Safety margin, well above the relative floating-point error.
_EPSILON = 1e-9


class Coded(NamedTuple):
    """A batch of quantized vectors. The last axis of each array indexes the vectors."""

    bits: np.ndarray
    alignments: np.ndarray
    remainders: np.ndarray

    def part(self, vector_slice: slice) -> "Coded":
        return Coded(*(values[..., vector_slice] for values in self))


class BinaryQuantizer:
    """Encode each vector as ``n_codes`` binary codes. The same arguments produce the same rotation in every task."""

    def __init__(self, n_dimensions: int, n_codes: int, seed: int = 0):
        self.n_dimensions = n_dimensions
        self.n_codes = n_codes
        self._seed = seed
        self.n_words = -(-n_dimensions // 64)

    def encode(self, vectors: np.ndarray) -> Coded:
        """Quantize each row of ``vectors``."""
        residual = vectors.astype(np.float64)
        bits = []
        alignments = []
        tolerance = _EPSILON * np.linalg.norm(residual, axis=1)
        for _ in range(self.n_codes):
            rotated = residual @ self._rotation
            alignment = np.abs(rotated).mean(axis=1)
            residual = rotated - np.where(
                rotated > 0, alignment[:, None], -alignment[:, None]
            )
            bits.append(self._packed(rotated > 0).T)
            alignments.append(alignment)
        return Coded(
            np.array(bits),
            np.array(alignments),
            np.linalg.norm(residual, axis=1) + tolerance,
        )

    def estimate(
        self, query: np.ndarray, codes: Coded
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each encoded vector's estimated inner product with ``query`` and its absolute error bound."""
        rotated = query.astype(np.float64)
        max_level = (1 << _QUERY_PLANES) - 1
        # Accumulate popcounts in the narrowest dtype so that more of them fit in each SIMD instruction.
        hamming_distances = np.zeros(
            codes.alignments.shape, np.min_scalar_type(max_level * self.n_dimensions)
        )
        steps = []
        rounding_errors = []
        xor_buffer = np.empty(len(codes.remainders), np.uint64)
        for bits, weighted_distance in zip(codes.bits, hamming_distances):
            rotated = rotated @ self._rotation
            # Quantize each component to an odd multiple of the step: a sum of +/-1, +/-2, +/-4 and so on.
            step = np.abs(rotated).max() / max_level
            levels = np.rint((rotated / (step or 1) + max_level) / 2).astype(np.int64)
            for plane in self._packed(
                levels >> np.arange(_QUERY_PLANES)[::-1, None] & 1
            ):
                weighted_distance += weighted_distance
                for code_words, query_word in zip(bits, plane):
                    weighted_distance += np.bitwise_count(
                        np.bitwise_xor(code_words, query_word, out=xor_buffer)
                    )
            steps.append(step)
            rounding_errors.append(
                np.linalg.norm(rotated - step * (2 * levels - max_level))
                * np.sqrt(self.n_dimensions)
            )
        products = hamming_distances * -2.0
        products += max_level * self.n_dimensions
        products *= codes.alignments
        return (
            steps @ products,
            rounding_errors @ codes.alignments
            + np.linalg.norm(rotated) * codes.remainders,
        )

    @cached_property
    def _rotation(self) -> np.ndarray:
        gaussian = np.random.RandomState(self._seed).standard_normal(
            (self.n_dimensions, self.n_dimensions)
        )
        rotation, upper_triangular = np.linalg.qr(gaussian)
        # Normalize the signs so the QR decomposition is unique across linear algebra backends.
        return rotation * np.sign(np.diag(upper_triangular))

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), 64 * self.n_words), bool)
        padded[:, : self.n_dimensions] = bits
        return np.packbits(padded, axis=1).view(np.uint64)
