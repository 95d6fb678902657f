"""HyperMinHash sketches of sets of 64-bit hashes.

Implements Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The leading bits of a hash
select its bucket. Each bucket stores its minimum hash in a floating-point encoding: the leading
zero count, plus a few mantissa bits after the first set bit. This uses 16 bits instead of 64, at
the cost of random collisions, whose expected count is subtracted when estimating similarity.
"""

from __future__ import annotations

import numpy as np

from crewbook.llm.arrays import RaggedArray, run_start_mask
from crewbook.llm.hashing import extend_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Hash bits used after the bucket prefix, limited to what a double represents exactly.
_VALUE_BITS = 53


def build_sketches(
    hash_sets: RaggedArray, mantissa_bits: int = MANTISSA_BITS
) -> np.ndarray:
    """Build one row of `BUCKETS` registers per sorted set. An empty bucket's register is 0."""
    register_indices = hash_sets.owners().astype(np.int64) << BUCKET_BITS
    register_indices |= (hash_sets.values >> 64 - BUCKET_BITS).view(np.int64)
    min_indices = np.flatnonzero(run_start_mask(register_indices))
    values = hash_sets.values[min_indices] << BUCKET_BITS >> 64 - _VALUE_BITS
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**mantissa_bits).astype(np.int32)
    registers = np.zeros(len(hash_sets.sizes) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << mantissa_bits | mantissa
    return registers.reshape(-1, BUCKETS)


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Compute one LSH key per band of `band_size` registers for each non-empty sketch."""
    num_bands = BUCKETS // band_size
    densified = _densify(sketches)
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(sketches), num_bands)
    )
    for start in range(0, num_bands * band_size, num_bands):
        keys = extend_hashes(keys, densified[:, start : start + num_bands])
    return keys


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Each empty bucket follows its own pseudorandom probe sequence. Without densification, all short
    texts would collide on their empty bands. See Shrivastava, "Optimal densification for fast and
    accurate minwise hashing" (2017).
    """
    buckets = np.arange(BUCKETS, dtype=np.uint32)
    tagged = np.where(sketches > 0, buckets << 16 | sketches, 0).ravel()
    probe_hashes = extend_hashes(
        extend_hashes(np.arange(BUCKETS**2, dtype=np.uint64), 1), 1
    ).reshape(BUCKETS, BUCKETS)
    densified = tagged.copy()
    empty_indices = np.flatnonzero(tagged == 0)
    for source_buckets in np.argsort(probe_hashes, axis=0):
        fill_values = tagged[
            empty_indices + (source_buckets - buckets)[empty_indices % BUCKETS]
        ]
        densified[empty_indices] = fill_values
        empty_indices = empty_indices[fill_values == 0]
    return densified.reshape(sketches.shape)


def expected_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray, mantissa_bits: int = MANTISSA_BITS
) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    Two minima collide if they fall in the same quantisation interval. Intervals with the same
    leading zero count have equal width, so the product of the two densities is integrated
    separately for each count.
    """
    exponents, inverse = np.unique(left_sizes + right_sizes - 1, return_inverse=True)
    upper_bounds = 2.0 ** -np.arange(BUCKET_BITS, BUCKET_BITS + _VALUE_BITS)
    survival = np.exp(np.outer(exponents, np.log1p(-upper_bounds)))
    collision_prob = (
        np.diff(survival, axis=1) @ upper_bounds[1:] / 2**mantissa_bits / exponents
    )
    return BUCKETS * collision_prob[inverse] * left_sizes * right_sizes


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, collisions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count per sketch pair."""
    num_occupied = (left | right > 0).sum(axis=1, dtype=np.int16)
    num_mismatches = (left != right).sum(axis=1, dtype=np.int16)
    return (num_occupied - num_mismatches - collisions) / num_occupied, num_occupied
