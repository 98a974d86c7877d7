"""Word shingles and their SuperMinHash signatures (Ertl, 2017)."""

import itertools

import numpy as np
import pyarrow as pa

from loanloom.llm.kernels.arrays import (
    RaggedArray,
    Words,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_UNSET = np.iinfo(np.uint64).max
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return distinct ASCII-lowercased ``width``-word shingles. A shorter text is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return the hashes of each text's :func:`shingle_set`."""
    words = Words(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = hash_windows(words.hashes(), starts, np.repeat(widths, counts))
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return RaggedArray(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` slots for each set.

    The fraction of equal slots in two signatures estimates the sets' Jaccard similarity.
    Each element generates its own Fisher-Yates permutation of the slots and contributes the value
    ``j + r`` to the slot of rank ``j``, with ``r`` uniform in [0, 1). Since an element uses each
    rank only once, the slots are negatively correlated and the estimate has lower variance than
    MinHash. Step ``j`` is vectorised across all elements. A set stops early once all its slots
    are filled, because later ranks cannot lower a minimum.
    """
    signatures = np.full((len(sets.lengths), size), _UNSET, np.uint64)
    active = np.flatnonzero(sets.lengths)
    counts = sets.lengths[active]
    elements = sets.values
    signature_offsets = np.repeat(active * size, counts)
    permutations = perm_offsets = None
    for rank in range(size):
        random_bits = mix64(elements + (rank + 1) * _GOLDEN_GAMMA % 2**64)
        slots = swap_indices = (((random_bits >> 40) * (size - rank)) >> 24).view(
            np.int64
        ) + rank
        if rank:
            slots = permutations[perm_offsets + swap_indices]
            permutations[perm_offsets + swap_indices] = permutations[
                perm_offsets + rank
            ]
        np.minimum.at(
            signatures.ravel(),
            signature_offsets + slots,
            (random_bits & (2**40 - 1)) | (rank << 40),
        )
        unfinished = signatures[active].max(axis=1) == _UNSET
        if not unfinished.any():
            break
        if not rank or not unfinished.all():
            element_mask = np.repeat(unfinished, counts)
            active = active[unfinished]
            counts = counts[unfinished]
            elements = elements[element_mask]
            signature_offsets = signature_offsets[element_mask]
            perm_offsets = (
                perm_offsets[element_mask] if rank else np.arange(len(elements)) * size
            )
        if not rank:
            # Large sets are done by now, so only the elements of small ones need a permutation.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
            )
            permutations[perm_offsets + swap_indices[element_mask]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per signature and band, salted so that bands hash differently."""
    salts = mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    n_bands = signatures.shape[1] // rows_per_band
    return (
        mix64(signatures ^ salts)
        .reshape(len(signatures), n_bands, rows_per_band)
        .sum(axis=2)
    )
