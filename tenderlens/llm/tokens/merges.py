"""Byte-level BPE for a single text: stitching pre-tokenised chunks, merging bytes and decoding."""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tenderlens.llm.support.batches import lengths_to_offsets
from tenderlens.llm.tokens.ids import ID_BYTES, PieceCache, pack_ids

# The pre-tokenisation pattern used by GPT-2 and vocabularies based on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern has no lookbehind and reads at most this many characters past a pre-token's end.
LOOKAHEAD = 2


class Vocabulary:
    """A BPE vocabulary of ranked byte strings, used to encode and decode inside a task."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._cache = PieceCache(
            lambda pieces: [
                pack_ids(merge_bytes(piece.encode(), ranks)) for piece in pieces
            ]
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for all out-of-range ids.
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())

    def encode(self, texts: Sequence[pa.StringArray]) -> pa.BinaryArray:
        """Encode pre-tokenised texts as packed ids."""
        offsets = pa.array(
            lengths_to_offsets([len(pieces) for pieces in texts]), pa.int32()
        )
        return self._cache.encode_texts(
            pa.ListArray.from_arrays(offsets, pa.concat_arrays(texts))
        )

    def decode(self, packed: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each value to its concatenated token bytes, or null if any id is unknown."""
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy() // ID_BYTES)
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), b""
        )


def stitch_chunks(
    chunks: Sequence[list[str]], stride: int, split: Callable[[str], list[str]]
) -> list[str]:
    """Reconstruct a text's pre-tokens from overlapping chunks that start ``stride`` apart.

    A chunk may start inside a pre-token, so its first boundaries can be wrong. They are correct
    from the first boundary shared with the previous chunk. If the overlap has no shared boundary,
    the text is split again from the last stable boundary.
    """
    stitched, current, start = [], chunks[0], 0
    for chunk_idx, next_chunk in enumerate(chunks[1:], 1):
        offsets = list(accumulate(map(len, current), initial=start))
        num_stable = bisect_right(offsets, offsets[-1] - LOOKAHEAD, lo=1)
        overlap = {
            offsets[i]: i
            for i in range(bisect_left(offsets, chunk_idx * stride), num_stable)
        }
        next_offsets = accumulate(map(len, next_chunk), initial=chunk_idx * stride)
        shared_boundary = next(
            ((i, pos) for i, pos in enumerate(next_offsets) if pos in overlap), None
        )
        if shared_boundary:
            num_skipped, start = shared_boundary
            stitched += current[: overlap[start]]
            current = next_chunk[num_skipped:]
        else:
            new_text = "".join(next_chunk)[offsets[-1] - chunk_idx * stride :]
            stitched += current[: num_stable - 1]
            current = split("".join(current[num_stable - 1 :]) + new_text)
            start = offsets[num_stable - 1]
    return stitched + current


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair is in ``ranks``.

    A heap of candidate merges keeps this fast for a pre-token of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
