"""Byte-level BPE encoding over overlapping chunks, and decoding.

Texts are split into overlapping chunks, which are pre-tokenised in parallel. The chunks are then
stitched together where their pre-token boundaries realign, and the pre-tokens are encoded. The
ids are identical to those from encoding each text in a single pass. Single-chunk texts need no
stitching, so they skip the shuffle.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.support.batches import PerWorker, rebatch_by_bytes, sanitise_utf8
from tenderlens.llm.support.expressions import with_slicer
from tenderlens.llm.tokens.ids import ID_BYTES
from tenderlens.llm.tokens.merges import Vocabulary, stitch_chunks
from tenderlens.scale.parallel import repartition_small_scan

# Two bytes that never occur in UTF-8 delimit the pre-tokens of a chunk and the chunks of a text.
_PIECE_SEPARATOR = b"\xff".decode(errors="surrogateescape")
_CHUNK_SEPARATOR = b"\xfe"


@dataclass(frozen=True)
class ChunkConfig:
    """Chunks start every ``stride`` code points and overlap the next chunk by ``overlap``."""

    stride: int = 16_384
    overlap: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError(f"Need 0 < overlap <= stride, not {self}")

    def count(self, text_col: str) -> Column:
        """Return the number of chunks for each value of a text column."""
        return F.greatest(
            F.ceil((F.length(text_col) - self.overlap) / self.stride), F.lit(1)
        )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def encode_documents(
    documents: DataFrame,
    ranks: dict[bytes, int],
    chunk_config: ChunkConfig = ChunkConfig(),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each input row, returning its ``doc_id`` and the packed ``ids`` of its full text.

    With ``round_trip``, the ids are also decoded into ``decoded``. Special token strings are
    treated as ordinary text. Null and empty texts produce no ids. Duplicate rows and null document
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    vocabulary = PerWorker(documents.sparkSession, Vocabulary, ranks)
    texts = repartition_small_scan(
        documents.select(
            F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
        )
    )

    def stitch_pre_tokens(serialised_chunks: bytes) -> list[str]:
        chunks = [
            chunk.decode(errors="surrogateescape").split(_PIECE_SEPARATOR)
            for chunk in serialised_chunks.split(_CHUNK_SEPARATOR)
        ]
        return stitch_chunks(chunks, chunk_config.stride, vocabulary.value.split)

    def encode_rows(df: DataFrame, get_pre_tokens: Callable) -> DataFrame:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                pieces = [
                    pa.array(get_pre_tokens(text), pa.string())
                    for text in batch["text"].to_pylist()
                ]
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": vocabulary.value.encode(pieces),
                }
                if round_trip:
                    columns["decoded"] = vocabulary.value.decode(columns["ids"])
                yield pa.record_batch(columns)

        decoded_field = ", decoded binary" if round_trip else ""
        return df.mapInArrow(encode_batches, f"doc_id long, ids binary{decoded_field}")

    is_multi_chunk = chunk_config.count("text") > 1
    single_chunk_tokens = encode_rows(
        texts.filter(~is_multi_chunk), lambda text: vocabulary.value.split(text)
    )
    chunks = _pre_tokenize(
        _split_into_chunks(texts.filter(is_multi_chunk), chunk_config), vocabulary
    )
    return single_chunk_tokens.union(
        encode_rows(_group_chunks(chunks), stitch_pre_tokens)
    )


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id`` and the raw bytes as ``decoded``.

    A slice of ids may end mid-character, so the bytes are not interpreted as text. Null ids decode
    to empty bytes; a value containing an unknown or truncated id decodes to null.
    """
    vocabulary = PerWorker(tokens.sparkSession, Vocabulary, ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids"):
            decoded = vocabulary.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    unknown_id = F.lit(b"\xff" * ID_BYTES)
    ids = F.when(F.length("ids") % ID_BYTES > 0, unknown_id).otherwise(F.col("ids"))
    packed = tokens.select(
        F.col("doc_id").cast("long"), F.coalesce(ids, F.lit(b"")).alias("ids")
    )
    return packed.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _split_into_chunks(texts: DataFrame, chunk_config: ChunkConfig) -> DataFrame:
    """Split texts into chunks and repartition. ``content`` distinguishes texts that share an id."""
    chunk_indices = F.sequence(F.lit(0), chunk_config.count("text") - 1)
    stride = chunk_config.stride
    size = chunk_config.stride + chunk_config.overlap
    chunks = with_slicer(
        F.col("text"),
        lambda slice_text: F.transform(
            chunk_indices, lambda i: slice_text(i * stride, i * stride + size)
        ),
    )
    chunked = texts.select(
        "doc_id", F.xxhash64("text").alias("content"), chunks.alias("chunks")
    )
    exploded = chunked.select(
        "doc_id", "content", F.posexplode_outer("chunks").alias("chunk", "text")
    )
    return exploded.repartition("doc_id", "content", "chunk")


def _pre_tokenize(chunks: DataFrame, vocabulary: PerWorker) -> DataFrame:
    def pre_tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            pieces = [
                _PIECE_SEPARATOR.join(vocabulary.value.split(text)).encode(
                    errors="surrogateescape"
                )
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("pieces", pa.array(pieces))

    return chunks.mapInArrow(
        pre_tokenize_batches, "doc_id long, content long, chunk int, pieces binary"
    )


def _group_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate each text's chunks in order. Duplicate rows are collected once, then restored."""
    grouped = chunks.groupBy("doc_id", "content").agg(
        F.sort_array(F.collect_set(F.struct("chunk", "pieces"))).alias("chunks"),
        F.count_if(F.col("chunk") == 0).alias("copies"),
    )
    pieces = F.col("chunks.pieces").cast("array<string>")
    separator = F.lit(_CHUNK_SEPARATOR).cast("string")
    text = F.call_function("array_join", pieces, separator).cast("binary")
    joined = grouped.select("doc_id", text.alias("text"), "copies")
    return joined.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )
