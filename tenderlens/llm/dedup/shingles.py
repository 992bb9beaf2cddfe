"""Word shingle sets and their prefixes under several global orderings, for prefix filtering."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import xxhash

from tenderlens.llm.support.batches import mix_hashes, sorted_distinct
from tenderlens.llm.support.words import hash_words

# Any odd multiplier makes a shingle's hash depend on the order of its words.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# A prefilter with 16 to 32 slots per common shingle lets most rare ones skip the binary search.
_EXTRA_FILTER_BITS = 4

_SKETCH_BITS_PER_SHINGLE = 2


def build_shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingle hashes. Under ``width`` words form one shingle."""
    for word_hashes, offsets in hash_words([text.lower() for text in texts]):
        window_hashes = _hash_word_windows(word_hashes, width)
        for start, end in pairwise(offsets.tolist()):
            if end - start < width:
                yield _hash_word_windows(word_hashes[start:end], end - start)
            else:
                yield sorted_distinct(window_hashes[start : end - width + 1])


def _hash_word_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return hashes


def set_digest(shingles: np.ndarray) -> bytes:
    """Return the 16-byte digest of a set from ``build_shingle_sets``."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Hash a set into a power-of-two number of slots and pack each slot's count parity as a bit."""
    num_slots = max(64, 1 << (_SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length())
    counts = np.bincount(shingles.view(np.int64) & (num_slots - 1), minlength=num_slots)
    return np.packbits(counts & 1).view(np.int64)


class GlobalOrders:
    """Total orders over all shingles, numbered from 0.

    Each order puts rare shingles first, followed by ``common_shingles`` grouped into frequency
    levels by repeat count. Within a level, each order uses its own permutation.
    """

    def __init__(self, common_shingles: np.ndarray, repeats: np.ndarray) -> None:
        sort_indices = np.argsort(common_shingles)
        self._common = common_shingles[sort_indices]
        self._levels = 1 + np.log2(repeats[sort_indices]).astype(np.uint8)
        filter_bits = len(common_shingles).bit_length() + _EXTRA_FILTER_BITS
        self._sieve_shift = np.uint64(64 - filter_bits)
        self._sieve = np.zeros(1 << filter_bits, bool)
        self._sieve[common_shingles >> self._sieve_shift] = True

    def levels_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the frequency level of each shingle, with 0 for rare shingles."""
        levels = np.zeros(len(shingles), np.uint8)
        (candidates,) = self._sieve[
            (shingles >> self._sieve_shift).view(np.int64)
        ].nonzero()
        if len(candidates):
            indices = self._common.searchsorted(shingles[candidates], "right") - 1
            levels[candidates] = self._levels[indices] * (
                self._common[indices] == shingles[candidates]
            )
        return levels

    def prefix(
        self, shingles: np.ndarray, percent: int, order: int = 0, shared: int = 1
    ) -> np.ndarray:
        """Return a sorted set's prefix, sized to overlap any similar set by ``shared`` shingles."""
        length = len(shingles) * (100 - percent) // 100 + shared
        permuted = (
            shingles[np.argsort(mix_hashes(shingles, order))] if order else shingles
        )
        return permuted[np.argsort(self.levels_of(permuted), kind="stable")[:length]]
