"""Fuzzy line deduplication across a corpus, using an exact similarity join on word edit distance.

Lines are normalised with ``line_text.normalise_texts`` and identified by a 64-bit hash of their
words. An aggregation collapses exact duplicates, however frequent. Distinct lines are bucketed by
their rarest word n-grams, falling back to their rarest words when an n-gram's bucket is hot.
Similar lines always share a bucket (see ``line_candidates``) and are linked, and only the first
occurrence in each connected component is kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.llm.dedup.line_candidates import (
    FuzzyLineConfig,
    compute_corpus_frequency_levels,
    pack_word_counts,
    get_rarest_word_keys,
    find_shared_grams,
)
from tenderlens.llm.dedup.line_text import (
    WORD_SLOTS,
    hash_normalised_lines,
    normalise_texts,
    compute_line_signatures,
    get_word_slots,
    is_within_edit_distance,
)
from tenderlens.llm.dedup.linking import (
    prefilter_pair_endpoints,
    filter_shared_buckets,
    prefilter_by_keys,
    link_hot_buckets,
    with_both_ends,
)
from tenderlens.llm.support.batches import (
    rebatch_by_bytes,
    lengths_to_offsets,
    sanitise_utf8,
    small_batches,
)
from tenderlens.llm.support.documents import (
    content_hash,
    join_decisions,
    get_unused_column_name,
    with_text,
)
from tenderlens.llm.support.expressions import bind_once
from tenderlens.llm.support.words import hash_words_by_line
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.scale.parallel import repartition_small_scan
from tenderlens.workspace import IntermediateTables

_LINE_KEY = ("doc_id", "content", "line")
# With fewer bits, lines just beyond the edit limit pass the filter against most of a hot bucket.
_SIGNATURE_WIDTH = 16


def drop_repeated_lines(
    documents: DataFrame,
    config: FuzzyLineConfig = FuzzyLineConfig(),
    count_as: str = "n_lines_dropped",
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on ``\\n`` and never truncated. The first occurrence by ``doc_id`` (nulls
    first) and line number is kept. Lines without a letter or digit are always kept, as are null
    and empty texts. All rows and columns are returned, with ``text`` and ``n_chars`` updated and
    the number of dropped lines in ``count_as``, which overwrites any column of that name.
    Rows with the same id and text count as one document and get the same result; rows that share
    only an id are ordered by a hash of their text. Empty input produces empty output.
    """
    spark = documents.sparkSession
    with IntermediateTables(spark, hash_joins=True) as steps, small_batches(spark):
        occurrences, word_counts = _extract_lines_and_word_counts(steps, documents)
        distinct_lines = steps.store(_aggregate_distinct_lines(occurrences))
        roots = _cluster_similar_lines(
            steps, documents, distinct_lines, word_counts, config
        )
        duplicates = steps.keep(
            _find_duplicate_lines(steps, occurrences, distinct_lines, roots)
        )
    dropped_col = get_unused_column_name(
        documents.withColumn(count_as, F.lit(0)), "dropped"
    )
    annotated = join_decisions(
        documents, duplicates.withColumnRenamed("lines", dropped_col), "left"
    )
    deduped_text = bind_once(
        F.split("text", "\n"), partial(_remove_lines, numbers=F.col(dropped_col))
    )
    deduped = with_text(
        annotated, F.when(F.isnull(dropped_col), F.col("text")).otherwise(deduped_text)
    )
    dropped_count = F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long")
    return deduped.withColumn(count_as, dropped_count).drop(dropped_col)


def _remove_lines(lines: Column, numbers: Column) -> Column:
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    return F.array_join(
        F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
    )


def _extract_lines_and_word_counts(
    steps: IntermediateTables, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return line occurrences and word counts from a single pass over the texts.

    The first DataFrame has a row per line containing a word: its location, its normalised hash as
    ``node``, and its ``length``. The second has each task's output from ``pack_word_counts``.
    """
    schema = StructType.fromDDL(
        "doc_id long, content long, line int, node long, length long, block long, tally binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_batch(num_rows: int, columns: dict) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_counts = np.zeros(WORD_SLOTS, np.int64)
        for batch in rebatch_by_bytes(batches):
            texts = normalise_texts(batch["text"])
            line_counts = [text.count(b"\n") + 1 for text in texts]
            chunks = []
            for words in hash_words_by_line(texts):
                chunks.append((hash_normalised_lines(words), np.diff(words.offsets)))
                np.add.at(word_counts, get_word_slots(words.hashes), 1)
            line_hashes, lengths = map(np.concatenate, zip(*chunks))
            has_words = lengths > 0
            doc_indices = np.repeat(np.arange(len(texts)), line_counts)[has_words]
            line_numbers = (
                np.flatnonzero(has_words) - lengths_to_offsets(line_counts)[doc_indices]
            )
            yield build_batch(
                len(doc_indices),
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "content": batch["content"].take(doc_indices),
                    "line": line_numbers.astype(np.int32),
                    "node": line_hashes[has_words].view(np.int64),
                    "length": lengths[has_words],
                },
            )
        packed = pack_word_counts(word_counts)
        yield build_batch(len(packed["block"]), packed)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        content_hash().alias("content"),
        sanitise_utf8("text").alias("text"),
    )
    extracted = steps.store(
        repartition_small_scan(texts).mapInArrow(process_partition, schema)
    )
    occurrences = extracted.where(F.isnull("block")).drop("block", "tally")
    return occurrences, extracted.where(F.isnotnull("block")).select("block", "tally")


def _aggregate_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each distinct line with its ``copies``, ``length`` and the location of one occurrence.

    The occurrence is arbitrary: all have the same words, and finding the earliest requires a sort.
    """
    return occurrences.groupBy("node").agg(
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in _LINE_KEY],
        F.max("length").alias("length"),
    )


def _cluster_similar_lines(
    steps: IntermediateTables,
    documents: DataFrame,
    distinct_lines: DataFrame,
    word_counts: DataFrame,
    config: FuzzyLineConfig,
) -> DataFrame:
    """Return the connected components of similar lines as ``node`` and ``root`` columns."""
    texts = repartition_small_scan(
        documents.select(sanitise_utf8("text").alias("text"))
    )
    levels, total_words = compute_corpus_frequency_levels(word_counts)
    shared_grams = steps.store(find_shared_grams(texts, total_words, levels, config))
    candidates = steps.store(
        _filter_by_gram_overlap(distinct_lines, shared_grams, config)
    )
    line_features = steps.store(
        _with_signatures(_with_line_text(documents, candidates), levels, config)
    )

    by_gram = candidates.select("node", F.explode("buckets").alias("bucket"))
    by_word = line_features.select("node", F.explode("rarest").alias("bucket"))
    members = filter_shared_buckets(steps, by_gram.unionByName(by_word))

    def verify(pairs: DataFrame) -> DataFrame:
        text_pairs = with_both_ends(
            pairs, prefilter_pair_endpoints(pairs, line_features), "words"
        )
        return text_pairs.mapInArrow(
            partial(_verify_similar_pairs, percent=config.percent),
            "one long, other long",
        )

    member_signatures = steps.store(
        members.join(line_features.select("node", "traits"), "node")
    )
    return link_hot_buckets(
        steps,
        member_signatures,
        partial(_passes_signature_filter, percent=config.percent),
        verify,
    )


def _filter_by_gram_overlap(
    distinct_lines: DataFrame, shared_grams: DataFrame, config: FuzzyLineConfig
) -> DataFrame:
    """Keep the lines that share enough n-grams to have a near duplicate.

    ``is_crowded`` is true if a line's hot n-grams alone reach the threshold. Every other line
    shares a small bucket with each of its near duplicates.
    """
    min_overlap = config.least_evidence(F.col("length"))
    candidates = distinct_lines.join(shared_grams, "node").where(
        F.col("evidence") >= min_overlap
    )
    return candidates.withColumn("is_crowded", F.col("in_crowds") >= min_overlap)


def _with_line_text(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Look up each candidate's text by location. Few lines need it, so it is joined in late."""
    texts = documents.select(
        F.col("doc_id").cast("long"), content_hash().alias("content"), "text"
    )
    numbered_lines = F.posexplode(F.split(sanitise_utf8("text"), "\n")).alias(
        "line", "words"
    )
    prefiltered = prefilter_by_keys(
        texts.select("doc_id", "content", numbered_lines), candidates, *_LINE_KEY
    )
    joined = lookup(
        prefiltered, candidates.select(*_LINE_KEY, "node", "is_crowded"), _LINE_KEY
    )
    return joined.select("node", "is_crowded", "words").distinct()


def _with_signatures(
    candidates: DataFrame, levels: Broadcast, config: FuzzyLineConfig
) -> DataFrame:
    """Add each line's signature as ``traits`` and, if ``is_crowded``, its ``rarest`` word keys.

    Single words separate lines that share a common passage far better than n-grams do. Each
    signature from ``line_text.compute_line_signatures`` is packed into one binary value, which is
    much cheaper to store and shuffle than a column per integer.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "words"):
            lines, hot_flags = (
                normalise_texts(batch["words"]),
                batch["is_crowded"].to_pylist(),
            )
            hot_lines = [
                line if is_hot else b"" for line, is_hot in zip(lines, hot_flags)
            ]
            batch = batch.append_column(
                "rarest", get_rarest_word_keys(hot_lines, levels.value, config)
            )
            packed = [
                row.tobytes()
                for row in compute_line_signatures(lines, _SIGNATURE_WIDTH)
            ]
            yield batch.append_column("outline", pa.array(packed, pa.binary()))

    schema = f"{candidates.schema.toDDL()}, rarest array<long>, outline binary"
    signatures = candidates.mapInArrow(add_signatures, schema)
    return signatures.select(
        "node", "words", "rarest", F.struct("outline").alias("traits")
    )


def _passes_signature_filter(
    one: np.ndarray, other: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask that rejects only pairs whose signatures prove they exceed the edit limit.

    Uses a lower bound on edit distance: every unmatched word must be substituted or deleted, and
    the shorter line also needs one insertion per word of length difference.
    """

    def is_within_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        bit_counts = np.bitwise_count((left & ~right).view(np.uint64))
        unmatched = np.einsum("ij->i", bit_counts[:, 1:], dtype=np.int64)
        max_length = np.maximum(left[:, 0], right[:, 0])
        return 100 * (unmatched + max_length - left[:, 0]) <= max_length * (
            100 - percent
        )

    mask = is_within_bound(one, other)
    mask[mask] = is_within_bound(other[mask], one[mask])
    return mask


def _verify_similar_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def are_similar(*lines: bytes) -> bool:
        left, right = (line.split() for line in lines)
        return is_within_edit_distance(
            left, right, max(len(left), len(right)) * (100 - percent) // 100
        )

    for batch in rebatch_by_bytes(batches, "of_one"):
        mask = map(
            are_similar,
            normalise_texts(batch["of_one"]),
            normalise_texts(batch["of_other"]),
        )
        yield batch.select(["one", "other"]).filter(pa.array(mask, pa.bool_()))


def _find_duplicate_lines(
    steps: IntermediateTables,
    occurrences: DataFrame,
    distinct_lines: DataFrame,
    roots: DataFrame,
) -> DataFrame:
    """Return each document's line numbers to drop as ``lines``: all but the first per component."""
    exact_duplicates = distinct_lines.where("copies > 1").select("node", "copies")
    components = exact_duplicates.join(roots, "node", "full").withColumn(
        "root", F.coalesce("root", "node")
    )
    labelled = lookup(
        occurrences,
        components,
        ["node"],
        hot=find_hot_keys(exact_duplicates, ["node"], "copies"),
    )
    duplicates = steps.store(labelled.select("root", *_LINE_KEY))
    location = F.struct(*_LINE_KEY)
    first_occurrences = steps.store(
        duplicates.groupBy("root").agg(
            F.min(location).alias("keeper"), F.count("*").alias("copies")
        )
    )
    joined = lookup(
        duplicates,
        first_occurrences,
        ["root"],
        hot=find_hot_keys(first_occurrences, ["root"], "copies"),
    )
    return (
        joined.where(location != F.col("keeper"))
        .groupBy("doc_id", "content")
        .agg(F.collect_set("line").alias("lines"))
    )
