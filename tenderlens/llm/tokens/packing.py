"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Packing is global across the corpus, not per partition. Only a histogram of chunk lengths is
collected to the driver; ``bins.plan_bins`` turns it into a bin-packing plan of bounded size, and
each chunk is matched to the plan by its rank among chunks of the same length.
"""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.support.expressions import bind_once
from tenderlens.llm.tokens.bins import Placement, plan_bins
from tenderlens.llm.tokens.ids import ID_BYTES, pack_ids
from tenderlens.llm.tokens.tokenizer import tokenize_documents
from tenderlens.workspace import materialize_as_table

CAPACITY = 1024
END_OF_DOCUMENT = 2

# Shards per length when ranking. Avoids skew, since most chunks may have the same length.
RANK_SHARDS = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = CAPACITY,
    eos_token_id: int = END_OF_DOCUMENT,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and bin-pack them into sequences.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, the checksum ``ids_crc32``, ``sequence_id``, ``offset``
    (in the sequence), and the packed ``ids`` if ``with_ids`` is set. A document is split only if
    it exceeds ``capacity``, and only its first chunk may be partial. No tokens are dropped.

    Null or empty text yields a chunk containing only ``eos_token_id``. Chunks of equal length are
    placed in a deterministic order derived from their ids. Duplicate rows and null ids are packed
    as usual, extra columns are ignored, and empty input produces empty output.
    """
    chunks = split_into_pieces(
        tokenize_documents(documents, tokenizer_file), capacity, eos_token_id
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids"))
    return assign_sequences(chunks if with_ids else chunks.drop("ids"), capacity)


def split_into_pieces(tokens: DataFrame, capacity: int, eos_token_id: int) -> DataFrame:
    """Append ``eos_token_id`` to each row's packed ``ids`` and chunk them, partial chunk first."""

    def split_ids(ids: Column) -> Column:
        def build_chunk(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            return F.struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                (end - start).cast("long").alias("length"),
                ids.substr(start * ID_BYTES + 1, (end - start) * ID_BYTES).alias("ids"),
            )

        num_tokens = (F.length(ids) / ID_BYTES).cast("int")
        return F.transform(
            F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)),
            build_chunk,
        )

    return tokens.select(
        "doc_id",
        F.inline(
            bind_once(F.concat("ids", F.lit(pack_ids([eos_token_id]))), split_ids)
        ),
    )


def assign_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``."""
    chunks = materialize_as_table(chunks.drop("sequence_id", "offset"))
    plan = plan_bins(dict(chunks.groupBy("length").count().collect()), capacity)
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    placements = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist([placement._asdict() for placement in plan], schema)
    )
    local_rank = F.col("rank") - F.col("first_rank")
    joined = _rank_within_length(chunks).join(F.broadcast(placements), "length")
    return joined.filter(local_rank.between(0, F.col("items") - 1)).select(
        "row.*",
        (F.col("first_bin") + F.floor(local_rank / F.col("per_bin"))).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + local_rank % F.col("per_bin") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the packed ``ids`` and the chunks' ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return each chunk as ``row``, with its ``length`` and zero-based ``rank`` for that length."""
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SHARDS))
    sharded = chunks.select("length", shard.alias("shard"), F.struct("*").alias("row"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("earlier", rank_offset)
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(shard_window) - 1
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "row", "length", rank.alias("rank")
    )
