"""Text utilities for line deduplication: normalisation, rarest word n-grams and edit distance."""

import math
import operator
import string
from collections.abc import Iterable, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlens.llm.support.batches import lengths_to_offsets, find_runs, mix_hashes
from tenderlens.llm.support.words import HashedWords, hash_words

# Spaces and punctuation of the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Scripts that are written without spaces: Thai and Lao, the kana, and the CJK ideographs.
_UNSPACED_SCRIPTS = r"[\x{E00}-\x{EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"
_ASCII_SEPARATORS = string.punctuation.encode() + bytes(range(0x1C, 0x20))
_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode() + _ASCII_SEPARATORS,
    string.ascii_lowercase.encode() + b"0" * 10 + b" " * len(_ASCII_SEPARATORS),
)

# Bits of a word hash reserved for the line index, so that a single sort covers all lines.
_LINE_BITS = np.uint64(20)
_WORD_BITS = np.uint64(64) - _LINE_BITS

# Number of hash slots used to count words.
WORD_SLOTS = 1 << 20

# Bits needed for the sum of the frequency levels of a trigram's words.
_LEVEL_BITS = np.uint64(6)
_MAX_LEVEL = 21

# Any odd multiplier makes an n-gram's hash depend on word order.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Number of edit distance matrix rows stored in one integer bit vector.
_BAND_ROWS = 4096


def normalise_texts(texts: pa.StringArray) -> list[bytes]:
    """Lowercase the texts, replacing punctuation with spaces and each digit with 0.

    In scripts written without spaces, each character becomes a word.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    non_ascii_indices = np.flatnonzero([not text.isascii() for text in encoded])
    pattern = f"{_UNICODE_PUNCTUATION}|({_UNSPACED_SCRIPTS})"
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts.take(non_ascii_indices), pattern, r" \1 ")
    )
    for i, text in zip(non_ascii_indices, lowercased.cast(pa.binary()).to_pylist()):
        encoded[i] = text
    return [text.translate(_FOLD_ASCII) for text in encoded]


def hash_normalised_lines(lines: HashedWords) -> np.ndarray:
    """Return an order-sensitive hash of each line's words."""
    sizes = np.diff(lines.offsets)
    positional_hashes = mix_hashes(
        lines.hashes + _get_positions_in_runs(sizes).view(np.uint64), 0
    )
    line_hashes = np.zeros(len(sizes), np.uint64)
    line_hashes[sizes > 0] = np.add.reduceat(
        positional_hashes, lines.offsets[:-1][sizes > 0]
    )
    return line_hashes


def get_word_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its slot in the word count table."""
    return hashes.view(np.int64) & (WORD_SLOTS - 1)


def word_levels(counts: np.ndarray) -> np.ndarray:
    """Return each slot's log2 frequency level. Slot 0 holds line padding and gets the maximum."""
    levels = np.minimum(np.log2(counts + 1), _MAX_LEVEL).astype(np.uint8)
    levels[0] = _MAX_LEVEL
    return levels


def get_rarest_grams(
    lines: HashedWords, levels: np.ndarray, width: int, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return hashes of each line's ``prefix_lengths`` rarest n-grams, concatenated in line order.

    An n-gram has ``width`` words, and lines are padded so that every word is in ``width`` n-grams.
    All lines use the same order: by the sum of the words' ``levels``, then by hash. Each occurrence
    of a repeated n-gram is treated as distinct.
    """
    sizes, padding = np.diff(lines.offsets), width - 1
    padded = np.insert(lines.hashes, np.repeat(lines.offsets, padding), 0)
    frequency_levels = levels.take(get_word_slots(padded))
    num_grams = len(padded) - padding
    grams = padded[:num_grams].copy()
    level_sums = frequency_levels[:num_grams].copy()
    for i in range(1, width):
        grams *= _HASH_MULTIPLIER
        grams += padded[i : i + num_grams]
        level_sums += frequency_levels[i : i + num_grams]
    grams >>= _LINE_BITS + _LEVEL_BITS
    grams |= level_sums.astype(np.uint64) << (_WORD_BITS - _LEVEL_BITS)
    grams |= np.repeat(
        np.arange(len(sizes), dtype=np.uint64) << _WORD_BITS, sizes + padding
    )
    grams.sort()
    skip_offsets = np.repeat(
        lengths_to_offsets(sizes + padding - prefix_lengths)[:-1], prefix_lengths
    )
    return _hash_occurrences(grams.take(np.arange(len(skip_offsets)) + skip_offsets))


def _get_positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each item's index within its run, for consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(lengths_to_offsets(sizes)[:-1], sizes)


def _hash_occurrences(tagged: np.ndarray) -> np.ndarray:
    """Hash sorted, line-tagged items so that repeats within a line get distinct hashes."""
    items = tagged << _LINE_BITS
    repeat_indices = 1 + np.flatnonzero(tagged[1:] == tagged[:-1])
    items[repeat_indices] += 1 + _get_positions_in_runs(
        find_runs(tagged[repeat_indices])[1]
    ).view(np.uint64)
    return mix_hashes(items, 0)


def compute_line_signatures(lines: Sequence[bytes], width: int) -> np.ndarray:
    """Return each line's word count, followed by a word bitmap of ``width`` 64-bit integers.

    Each occurrence of a word is hashed to a bit separately, so every bit set in only one of two
    signatures represents an occurrence that the other line cannot match.
    """
    signatures = []
    for hashes, offsets in hash_words(lines):
        sizes = np.diff(offsets)
        line_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        tagged = np.sort((line_indices << _WORD_BITS) | (hashes >> _LINE_BITS))
        bits = np.zeros((len(sizes), 64 * width), bool)
        bits[line_indices, _hash_occurrences(tagged) % np.uint64(64 * width)] = True
        signatures.append(
            np.column_stack([sizes, np.packbits(bits, axis=1).view(np.int64)])
        )
    return np.concatenate(signatures)


def is_within_edit_distance(one: Sequence, other: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Substitutions are checked first, as they often suffice and are the cheapest to count. Common
    prefixes and suffixes need no edits and are trimmed. Ukkonen's algorithm is quadratic in the
    number of edits, so it is tried only with a small limit before falling back to Myers' algorithm.
    """
    if sum(map(operator.ne, one, other)) + abs(len(one) - len(other)) <= max_edits:
        return True
    prefix_length = _common_prefix_length(one, other)
    one = one[prefix_length:]
    other = other[prefix_length:]
    suffix_length = _common_prefix_length(reversed(one), reversed(other))
    one = one[: len(one) - suffix_length]
    other = other[: len(other) - suffix_length]
    if max(len(one), len(other)) <= max_edits:
        return True
    ukkonen_limit = min(max_edits, math.isqrt(len(one)) // 2 + 1)
    return _is_within_distance_ukkonen(one, other, ukkonen_limit) or (
        ukkonen_limit < max_edits and _myers_edit_distance(one, other) <= max_edits
    )


def _common_prefix_length(one: Iterable, other: Iterable) -> int:
    return sum(takewhile(bool, map(operator.eq, one, other)))


def _myers_edit_distance(one: Sequence, other: Sequence) -> int:
    """Compute the edit distance using bit vectors of adjacent cell deltas (Myers, 1999)."""
    deltas = [1] * len(other)
    for start in range(0, len(one), _BAND_ROWS):
        band = one[start : start + _BAND_ROWS]
        match_masks = {}
        for i, item in enumerate(band):
            match_masks[item] = match_masks.get(item, 0) | 1 << i
        last_row = len(band) - 1
        row_mask = (1 << len(band)) - 1
        vert_pos, vert_neg = row_mask, 0
        for i, item in enumerate(other):
            delta = deltas[i]
            match_or_neg = match_masks.get(item, 0) | vert_neg | (delta < 0)
            diag_zero = (
                ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos
            ) | match_or_neg
            horiz_pos = vert_neg | row_mask & ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            deltas[i] = (horiz_pos >> last_row) - (horiz_neg >> last_row)
            horiz_pos = horiz_pos << 1 | (delta > 0)
            horiz_neg = horiz_neg << 1 | (delta < 0)
            vert_pos = row_mask & (horiz_neg | ~(diag_zero | horiz_pos))
            vert_neg = row_mask & horiz_pos & diag_zero
    return len(one) + sum(deltas)


def _is_within_distance_ukkonen(one: Sequence, other: Sequence, max_edits: int) -> bool:
    """Check the edit distance limit by tracking each diagonal's furthest point (Ukkonen, 1985)."""
    target_diagonal = len(other) - len(one)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        prev_furthest, furthest = furthest, {}
        min_diagonal = max(-edits, -len(one), target_diagonal - remaining)
        max_diagonal = min(edits, len(other), target_diagonal + remaining)
        for diagonal in range(min_diagonal, max_diagonal + 1):
            max_row = min(len(one), len(other) - diagonal)
            row = max(
                prev_furthest.get(diagonal, -2) + 1,
                prev_furthest.get(diagonal - 1, -2),
                prev_furthest.get(diagonal + 1, -2) + 1,
            )
            row = min(row, max_row)
            while row < max_row and one[row] == other[row + diagonal]:
                row += 1
            furthest[diagonal] = row
        if furthest.get(target_diagonal) == len(one):
            return True
    return False
