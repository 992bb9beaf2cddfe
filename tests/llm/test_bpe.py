"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.llm import queries
from tenderlens.llm.tokens.bpe import (
    ChunkConfig,
    decode_documents,
    encode_documents,
    read_ranks,
)
from tenderlens.llm.tokens.ids import pack_ids, resolve_vocabulary_path
from tenderlens.llm.tokens.merges import SPLIT_PATTERN, merge_bytes, stitch_chunks
from tests.llm.corpus import make_documents, generate_text, sample_rows
from tests.support import assert_same_rows, create_df, to_sorted_tuples

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"al's 1.\n\xa0\x1cé中😀", "'ll", "'re", "   ", "ing"]),
    max_size=40,
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def encode(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(max_examples=1000, deadline=None)
@given(EDGE_CASE_TEXTS, st.integers(1, 6), st.integers(0, 6))
def test_stitched_chunks_match_single_pass_split(text, overlap, extra_stride):
    split = regex.compile(SPLIT_PATTERN).findall
    stride = overlap + extra_stride
    starts = range(0, max(len(text) - overlap, 1), stride)
    chunks = [split(text[start : start + stride + overlap]) for start in starts]
    assert stitch_chunks(chunks, stride, split) == split(text)


@settings(deadline=None)
@given(text=EDGE_CASE_TEXTS)
def test_merge_bytes_matches_tiktoken(ranks, encode, text):
    pieces = regex.findall(SPLIT_PATTERN, text)
    assert [
        token for piece in pieces for token in merge_bytes(piece.encode(), ranks)
    ] == encode(text)


def test_edge_case_documents_round_trip_with_small_chunks(spark, ranks, encode):
    long_text = generate_text("long", 5000)
    char_runs = ["a" * 5000, " " * 999 + "x"]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|> we'll\x00",
        "😀中é " * 90,
        *char_runs,
        long_text,
    ]
    rows = [
        *enumerate(texts),
        (7, long_text),
        (7, generate_text("other", 50)),
        (None, long_text),
        (None, "x" * 40),
    ]
    encoded = encode_documents(
        make_documents(spark, rows), ranks, ChunkConfig(32, 8)
    ).cache()
    assert_same_rows(
        to_sorted_tuples(encoded),
        [(doc_id, pack_ids(encode(text or ""))) for doc_id, text in rows],
    )
    decoded = decode_documents(encoded, ranks)
    assert_same_rows(
        to_sorted_tuples(decoded),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )


def test_encodes_every_duplicate_of_long_document(skew_spark, ranks, encode):
    text = generate_text("repeated", 200)
    documents = make_documents(skew_spark, [(None, text)] * 500)
    counts = (
        encode_documents(documents, ranks, ChunkConfig(64, 16))
        .groupBy("doc_id", "ids")
        .count()
    )
    assert to_sorted_tuples(counts) == [(None, pack_ids(encode(text)), 500)]


def test_decode_returns_raw_bytes_or_null(spark, ranks):
    packed_ids = [pack_ids([ranks[b"\xc3"]]), None, pack_ids([7, 999_999]), b"\x01"]
    decoded = decode_documents(
        create_df(spark, "doc_id long, ids binary", enumerate(packed_ids)), ranks
    )
    assert to_sorted_tuples(decoded) == [(0, b"\xc3"), (1, b""), (2, None), (3, None)]


def test_sample_document_digests_match_tiktoken(spark, sample_dir, encode):
    def compute_digests(text):
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (pack_ids(ids), text.encode())
        )

    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    actual = to_sorted_tuples(queries.token_digests(spark, sample_dir))
    assert_same_rows(
        actual, [(doc_id, *compute_digests(text)) for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert encode_documents(make_documents(spark, []), ranks).isEmpty()
