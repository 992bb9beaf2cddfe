"""Tests for sequence packing against the tokenizers library and a sequential bin-packing reference."""

import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlens.llm import queries
from tenderlens.llm.tokens.bins import plan_bins
from tenderlens.llm.tokens.ids import pack_ids, unpack_ids, resolve_vocabulary_path
from tenderlens.llm.tokens.packing import assemble_sequences, pack_documents
from tenderlens.llm.tokens.tokenizer import TextEncoder
from tests.llm.corpus import make_documents, generate_text, sample_rows
from tests.support import assert_same_rows

WHITESPACE_CHARS = (
    " \n\t\r\x0b\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
)
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*WHITESPACE_CHARS, *"as'.!1é—😀", "'ll", "\n\n", "<|endoftext|>"]),
    max_size=25,
).map("".join)


def load(name):
    tokenizer_json = resolve_vocabulary_path(name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return (
        TextEncoder(tokenizer_json),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def encoders():
    return load(queries.PACKING_TOKENIZER)


def reference_bin_loads(lengths, capacity):
    """Run the bin-packing algorithm one item at a time and return the sorted bin loads."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if paired_item := max(
            (item for item in large_items if loads[-1] + item <= capacity), default=0
        ):
            large_items.remove(paired_item)
            loads[-1] += paired_item
    for length in sorted(
        (item for item in lengths if 3 * item <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (bin_load for bin_load in loads if bin_load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_bin_loads(placements, capacity):
    """Return sorted bin loads from (bin, offset, length) tuples, asserting contiguity from offset 0."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id] and offset + length <= capacity
        loads[bin_id] += length
    return sorted(loads.values())


def check_packing(packed_rows, rows, encode, capacity):
    expected = []
    for doc_id, text in rows:
        ids = [*encode(text or ""), 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(pack_ids(ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    actual = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in packed_rows
    ]
    assert_same_rows(actual, expected)
    loads = get_bin_loads(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], capacity
    )
    assert loads == reference_bin_loads([row.length for row in packed_rows], capacity)
    return loads


@settings(max_examples=500)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_bin_plan_matches_sequential_packing(lengths):
    placements, ranks = [], defaultdict(list)
    for length, first_rank, n_items, first_bin, items_per_bin, offset in plan_bins(
        Counter(lengths), 24
    ):
        for i in range(n_items):
            placements.append(
                (
                    first_bin + i // items_per_bin,
                    offset + i % items_per_bin * length,
                    length,
                )
            )
            ranks[length].append(first_rank + i)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_bin_loads(placements, 24) == reference_bin_loads(lengths, 24)


def test_bin_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_bins({length: 10**12 // length for length in range(1, 1025)}, 1024))
        < 10_000
    )


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_cached_segment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    actual = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert list(map(unpack_ids, actual)) == list(map(reference_encode, texts))


def test_other_tokenizers_use_full_text_encoding():
    encoder, reference_encode = load("word_bpe_49k.json")
    assert unpack_ids(
        encoder.encode(pa.array(["It's  Fine."]))[0].as_py()
    ) == reference_encode("It's  Fine.")


def test_packs_edge_case_documents(skew_spark, encoders):
    texts = [
        None,
        "",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        generate_text("long", 3000),
        *["same"] * 80,
    ]
    rows = [*enumerate(texts), (3, " a" * 32), (None, "no id"), (None, "no id")]
    rows += [(100 + count, generate_text(count, count)) for count in range(30)]
    tokenizer_file = resolve_vocabulary_path(queries.PACKING_TOKENIZER)
    packed_df = pack_documents(
        make_documents(skew_spark, rows), tokenizer_file, capacity=32
    ).cache()
    pieces = packed_df.collect()
    check_packing(pieces, rows, encoders[1], 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_packing_efficiency_on_sample_documents(spark, sample_dir, encoders):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    packed_rows = queries.packed_layout(spark, sample_dir).collect()
    loads = check_packing(packed_rows, rows, encoders[1], 1024)
    assert sum(loads) > 0.98 * 1024 * len(loads)


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("tenderlens.llm.tokens.ids._CACHE_BYTES", 2000)
    encoder, reference_encode = load(queries.PACKING_TOKENIZER)
    for text in (generate_text(seed % 3, 300) for seed in range(6)):
        assert unpack_ids(
            encoder.encode(pa.array([text]))[0].as_py()
        ) == reference_encode(text)
