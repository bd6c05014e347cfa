"""HyperMinHash sketches (Yu and Weber 2017): MinHash with floating-point registers.

A set's hashes are bucketed by their leading bits. For the minimum hash in each bucket, a 16-bit register encodes
the number of leading zeros and the ten bits after the first set bit. The register of an empty bucket is 0.
"""

import numpy as np

from tillhouse.llm.arrays import Ragged, run_offsets, salts

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FLOAT_BITS = 53
# Lower bounds of the hash ranges with 0, 1, 2, ... leading zeros, as fractions of the full range.
_OCTAVES = 0.5 ** np.arange(1, 25)


def _build_probe_ranks() -> np.ndarray:
    """Build the densification table. Entry [source, target] packs the source bucket's probe rank, then its index."""
    sort_keys = salts(BUCKETS * BUCKETS, seed=6).reshape(BUCKETS, BUCKETS)
    np.fill_diagonal(sort_keys, 0)
    return np.uint16(
        sort_keys.argsort(axis=0).argsort(axis=0) * BUCKETS
        + np.arange(BUCKETS)[:, None]
    )


_PROBE_RANKS = _build_probe_ranks()


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Compute one row of registers per set. Each set's hashes must be sorted in ascending order."""
    register_idx = hash_sets.owners() * BUCKETS + (
        hash_sets.values >> 64 - BUCKET_BITS
    ).view(np.int64)
    min_idx = run_offsets(register_idx)[:-1]
    fraction, exponent = np.frexp(
        (hash_sets.values[min_idx] << BUCKET_BITS >> 64 - _FLOAT_BITS | 1).astype(float)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_idx[min_idx]] = (
        _FLOAT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), BUCKETS)


def densify(registers: np.ndarray) -> np.ndarray:
    """Build signatures for LSH banding by filling each empty bucket from a non-empty one (Shrivastava 2017).

    All sets use the same probe order, so two sets match at any position with probability equal to their Jaccard
    index. Without densification, bands of mostly empty registers would make all short texts collide.
    """
    source_buckets = (
        np.array(
            [_PROBE_RANKS[row > 0].min(axis=0, initial=0xFFFF) for row in registers]
        )
        % BUCKETS
    )
    return (
        np.take_along_axis(registers, source_buckets, axis=1)
        | source_buckets.astype(np.uint32) << 16
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    survival_probs = np.exp(-np.outer(rate + other_rates, _OCTAVES))
    expected_bin_width = (
        (survival_probs - survival_probs**2) @ _OCTAVES / (1 << MANTISSA_BITS)
    )
    return BUCKETS * expected_bin_width * rate * other_rates / (rate + other_rates)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's collision-corrected Jaccard index with each other set, and the bucket counts used."""
    n_matches = ((other_registers == registers) & (registers > 0)).sum(axis=1)
    n_occupied = ((other_registers | registers) > 0).sum(axis=1)
    return (
        np.maximum(n_matches - expected_collisions(size, other_sizes), 0) / n_occupied,
        n_occupied,
    )
