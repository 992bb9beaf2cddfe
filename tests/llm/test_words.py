"""Tests for word hashing."""

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from tenderlens.llm.support.words import hash_words

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\x1c",
    b"\xa0",
    b" ",
    b"\n",
    b"\x0b",
    b"1234567",
    b"x" * 15,
]


@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join)))
def test_words_and_hashes_map_one_to_one(texts):
    hashes_per_text = [
        hashes[start:end].tolist()
        for hashes, offsets in hash_words(texts)
        for start, end in pairwise(offsets)
    ]
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_per_text, strict=True)
        for pair in zip(text.split(), hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
