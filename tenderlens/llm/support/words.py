"""Vectorised 64-bit word hashing that avoids creating a Python object per word."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from tenderlens.llm.support.batches import (
    lengths_to_offsets,
    mix_hashes,
    split_ranges_by_size,
)

# Bytes of text hashed at a time, small enough for the arrays to stay in the CPU cache.
GROUP_BYTES = 1 << 18

_TAB, _LINE_FEED, _CARRIAGE_RETURN, _SPACE = b"\t\n\r "
_LANE = 8
_LANE_MASKS = np.array(
    [256**num_bytes - 1 for num_bytes in range(_LANE + 1)], np.uint64
)
_LONG_WORD = 4 * _LANE
_LENGTH_HASHES = mix_hashes(np.arange(_LONG_WORD + 1, dtype=np.uint64), 0)


class HashedWords(NamedTuple):
    """Flattened word hashes of several texts; text i spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: Sequence[bytes]) -> Iterator[HashedWords]:
    """Split texts on ASCII whitespace and yield their word hashes, one group of texts at a time."""
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    for start, end in split_ranges_by_size(sizes, GROUP_BYTES):
        word_starts, hashes = _hash_padded_text(
            b" ".join([b"", *texts[start:end], b" " * _LANE])
        )
        yield HashedWords(
            hashes, np.searchsorted(word_starts, lengths_to_offsets(sizes[start:end]))
        )


def hash_words_by_line(texts: Sequence[bytes]) -> Iterator[HashedWords]:
    """Like ``hash_words`` on each ``\\n``-delimited line, without creating an object per line."""
    data, start = b"\n".join([*texts, b""]), 0
    while start < len(data):
        end = data.find(b"\n", start + GROUP_BYTES) + 1 or len(data)
        padded = b"".join([b"\n", data[start:end], b" " * _LANE])
        word_starts, hashes = _hash_padded_text(padded)
        line_breaks = np.flatnonzero(np.frombuffer(padded, np.uint8) == _LINE_FEED)
        yield HashedWords(hashes, np.searchsorted(word_starts, line_breaks))
        start = end


def _hash_padded_text(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and hash in a padded text, mixing eight bytes at a time."""
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != _SPACE) & ((codes < _TAB) | (codes > _CARRIAGE_RETURN))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    lanes = np.ndarray(len(data) - _LANE + 1, "<u8", data, strides=1)

    def mix_lane(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix_hashes(
            hashes ^ (lanes[positions] & _LANE_MASKS.take(remaining, mode="clip")), 0
        )

    hashes = mix_lane(_LENGTH_HASHES.take(lengths, mode="clip"), starts, lengths)
    pending = np.flatnonzero(lengths > _LANE)
    for offset in range(_LANE, _LONG_WORD, _LANE):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_lane(hashes[pending], starts[pending] + offset, remaining)
        pending = pending[remaining > _LANE]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in spans
    )
    hashes[pending] = np.fromiter(digests, np.uint64)
    return starts, hashes
