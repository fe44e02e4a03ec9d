"""MinHash signatures of shingle sets, computed with a family of universal hash functions."""

import numpy as np
import xxhash


def compute_signatures(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one row of ``num_permutations`` MinHash values per segment of ``hashes``, split at the ``starts`` offsets.

    Each hash function is ``a * x + b`` modulo 2**64 with an odd ``a``, from the multiply-shift family of
    Dietzfelbinger et al. It is a bijection, so equal minima come from equal shingles. Segments must be non-empty.
    """
    signatures = np.empty((num_permutations, len(starts)), np.uint64)
    permuted = np.empty_like(hashes)
    for i in range(num_permutations):
        np.multiply(
            hashes, np.uint64(xxhash.xxh3_64_intdigest(b"factor", i) | 1), out=permuted
        )
        permuted += np.uint64(xxhash.xxh3_64_intdigest(b"offset", i))
        np.minimum.reduceat(permuted, starts, out=signatures[i])
    return signatures.T
