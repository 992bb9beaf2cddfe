"""Encode text as token ids using a ``tokenizers`` JSON file.

A byte-level tokenizer encodes each pre-token independently. Its input is therefore split at
guaranteed pre-token boundaries and cached, so each distinct segment is encoded once per worker.
"""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlens.llm.support.batches import PerWorker, rebatch_by_bytes, sanitise_utf8
from tenderlens.llm.tokens.ids import PieceCache, pack_ids
from tenderlens.scale.parallel import repartition_small_scan

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_BEFORE_END_OF_WIDE_SPACE = b"\x80\x81\x9a\xc2"

_OTHER, _SPACE, _LETTER, _PUNCTUATION, _MAYBE_IN_SPACE = range(5)


def tokenize_documents(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and the packed token ``ids`` of the full text for each input row.

    Null text is treated as empty. No special tokens are added, and special-token strings in the
    input are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = PerWorker(documents.sparkSession, TextEncoder, tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids = encoder.value.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    return repartition_small_scan(texts).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


class TextEncoder:
    """Encodes Arrow string arrays with a tokenizer loaded from JSON."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            PieceCache(self._packed)
            if _is_byte_level(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if self._cache:
            return self._cache.encode_texts(_split_segments(texts.cast(pa.string())))
        return pa.array(
            [self._packed([text])[0] for text in texts.to_pylist()], pa.binary()
        )

    def _packed(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_ids(encoding.ids) for encoding in encodings]


def _is_byte_level(config: dict) -> bool:
    """Return whether the only preprocessing is byte-level splitting with the GPT-2 regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _build_byte_class_table() -> bytes:
    byte_classes = (
        dict.fromkeys(string.whitespace.encode(), _SPACE)
        | dict.fromkeys(string.ascii_letters.encode(), _LETTER)
        | dict.fromkeys(string.punctuation.encode(), _PUNCTUATION)
        | dict.fromkeys(_BEFORE_END_OF_WIDE_SPACE, _MAYBE_IN_SPACE)
    )
    return bytes(byte_classes.get(byte, _OTHER) for byte in range(256))


def _split_segments(texts: pa.StringArray) -> pa.ListArray:
    """Split before whitespace, between a letter and punctuation, and after a single newline."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    offsets = offsets - offsets[0]
    byte_classes = np.frombuffer(data.translate(_build_byte_class_table()), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]

    boundary_mask = np.zeros(len(data) + 1, bool)
    inner_mask = boundary_mask[1:-1]
    inner_mask |= (next_class == _SPACE) & (prev_class != _SPACE)
    inner_mask[1:] &= prev_class[:-1] != _MAYBE_IN_SPACE
    is_newline = np.frombuffer(data, np.uint8)[1:-1] == ord("\n")
    inner_mask[1:] |= inner_mask[:-1] & is_newline & (next_class[1:] == _LETTER)
    inner_mask |= (prev_class == _LETTER) & (next_class == _PUNCTUATION)
    boundary_mask[offsets] = True

    boundaries = np.flatnonzero(boundary_mask).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), segments
    )
