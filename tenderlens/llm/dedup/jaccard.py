"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

If two sets are similar, their prefixes share a shingle under *every* total order of the shingles
(Rong et al., 2013). Candidate pairs come from the prefixes of the first global order and must also
overlap in the prefixes of all other orders before their full sets are compared. Chance collisions
grow with corpus size, so a sketch of a few bits per shingle prunes them before any larger data is
shuffled. None of the filters produces false negatives.

Texts are scanned three times, and full sets are stored only for documents that have a candidate:

1. compute the digest of each document's set, and count the frequent shingles;
2. shuffle the prefixes of the first order to find the sets that may have a match;
3. build those sets in full and link the similar ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.dedup.linking import (
    prefilter_pair_endpoints,
    filter_shared_buckets,
    prefilter_by_keys,
    link_buckets,
    with_both_ends,
)
from tenderlens.llm.dedup.shingles import (
    GlobalOrders,
    parity_sketch,
    set_digest,
    build_shingle_sets,
)
from tenderlens.llm.support.batches import (
    PerWorker,
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
)
from tenderlens.llm.support.documents import (
    content_hash,
    join_decisions,
    get_unused_column_name,
)
from tenderlens.llm.support.expressions import coalesce_empty
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.scale.parallel import repartition_small_scan
from tenderlens.workspace import IntermediateTables

_MIN_OVERLAP_DIVISOR = 16
# Hashes are shifted right by this many bits before summing, to avoid overflow.
_CARRY_BITS = 24


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking documents with a Jaccard similarity of at least ``percent``.

    ``words`` is the shingle length. ``orders`` is the number of global orders, and
    ``common_shingles`` caps the broadcast table of frequent shingles that they sort last. These
    last two settings affect only performance, never the result.
    """

    words: int = 5
    percent: int = 75
    orders: int = 3
    common_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 2 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Need words >= 1, orders >= 2 and 0 < percent <= 100, not {self}"
            )

    def evidence(self, size: int) -> int:
        """Return a loose lower bound (at least 1) on a set's overlap with any similar set."""
        return 1 + size * self.percent // (100 * _MIN_OVERLAP_DIVISOR)


def find_near_duplicate_groups(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
    fewer words than a shingle becomes a single shingle. A null or blank text has an empty set and
    matches nothing. Each row is a separate document, even if its id is duplicated. Null ids never
    label a group, so a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(documents, join).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows with the same id and text are deduplicated to one. Documents
    without words belong to no group and are retained.
    """
    representatives = (
        _assign_duplicate_groups(documents, join)
        .filter("is_first")
        .select("doc_id", "content")
        .distinct()
    )
    row_num_col = get_unused_column_name(documents, "copy")
    # Partition by the join keys to avoid shuffling the texts a second time.
    dedup_window = Window.partitionBy(
        F.coalesce("doc_id", F.lit(0)), F.isnull("doc_id"), content_hash()
    ).orderBy(F.xxhash64(F.to_json(F.struct("*"))))
    retained = join_decisions(documents, representatives, "left_semi")
    return (
        retained.withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def _assign_duplicate_groups(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each row's group and ``content`` hash, with ``is_first`` flagging representatives."""
    scan = documents.select(
        F.col("doc_id").cast("long"),
        content_hash().alias("content"),
        coalesce_empty("text").cast("binary").alias("text"),
    )
    texts = repartition_small_scan(scan)
    with IntermediateTables(documents.sparkSession) as tables:
        summaries = tables.store(_summarise_shingle_sets(texts, join))
        orders = _build_global_orders(summaries, join)
        row_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "content")
        distinct_sets = tables.store(
            summaries.filter("n_shingles > 0")
            .groupBy("node")
            .agg(F.min(row_key).alias("first"), F.count("*").alias("copies"))
        )
        candidates = distinct_sets.join(
            _find_prefix_candidates(texts, orders, join),
            F.xxhash64("node") == F.col("key"),
            "left_semi",
        )
        candidate_keys = tables.store(
            candidates.select("first.doc_id", "first.content")
        )
        sets = tables.store(_build_candidate_sets(scan, candidate_keys, orders, join))

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _verified(
                tables.store(_filter_by_sketch_distance(pairs, sets, join)), sets, join
            )

        roots = link_buckets(
            tables,
            _build_postings(tables, sets, join),
            _passes_size_filter,
            verify_pairs,
        )
        representatives = _select_group_representatives(distinct_sets, roots)
        labelled = lookup(
            summaries.filter("n_shingles > 0"),
            representatives,
            ["node"],
            hot=find_hot_keys(distinct_sets, ["node"], "copies"),
        ).unionByName(summaries.filter("n_shingles = 0").withColumn("leader", row_key))
        return tables.keep(
            labelled.select(
                "doc_id",
                "content",
                "n_shingles",
                F.col("leader.doc_id").alias("component_id"),
                (F.col("leader") == row_key).alias("is_first"),
            )
        )


def _summarise_shingle_sets(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Summarise each row's shingle set as ``node`` (its digest) and ``n_shingles``.

    The first row of each batch also lists the shingles ``repeated`` across the batch's distinct
    sets, with their counts in ``repeats``. Summing these partial counts finds the frequent
    shingles without shuffling every shingle.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = list(build_shingle_sets(batch["text"].to_pylist(), join.words))
            digests = list(map(set_digest, sets))
            shingles = np.sort(np.concatenate(list(dict(zip(digests, sets)).values())))
            repeated, repeat_counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            first_row_offsets = pa.array([0, *[len(repeated)] * len(sets)], pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": batch["content"],
                    "node": digests,
                    "n_shingles": list(map(len, sets)),
                    "repeated": pa.ListArray.from_arrays(
                        first_row_offsets, repeated.view(np.int64)
                    ),
                    "repeats": pa.ListArray.from_arrays(
                        first_row_offsets, repeat_counts
                    ),
                }
            )

    return texts.mapInArrow(
        summarise_batches,
        "doc_id long, content long, node binary, n_shingles long, "
        "repeated array<long>, repeats array<long>",
    )


def _build_global_orders(summaries: DataFrame, join: JaccardJoin) -> PerWorker:
    partial_counts = summaries.select(F.inline(F.arrays_zip("repeated", "repeats")))
    counts = partial_counts.groupBy("repeated").agg(F.sum("repeats").alias("count"))
    frequent = counts.filter(
        F.col("count") >= _compute_frequency_threshold(counts, join.common_shingles)
    ).toArrow()
    shingles, repeat_counts = (column.to_numpy() for column in frequent.columns)
    return PerWorker(
        summaries.sparkSession, GlobalOrders, shingles.astype(np.uint64), repeat_counts
    )


def _compute_frequency_threshold(counts: DataFrame, max_shingles: int) -> int:
    """Return the smallest power of two (at least 2) that at most ``max_shingles`` counts reach."""
    histogram = dict(
        counts.groupBy(F.length(F.bin("count")) - 1).agg(F.count("*")).collect()
    )
    min_level = 1
    while (
        sum(size for level, size in histogram.items() if level >= min_level)
        > max_shingles
    ):
        min_level += 1
    return 2**min_level


def _find_prefix_candidates(
    texts: DataFrame, orders: PerWorker, join: JaccardJoin
) -> DataFrame:
    """Return the ``key`` (hashed digest) of sets with enough shared shingles in their first prefix.

    Most long texts share some shingle by chance, so the prefixes are slightly extended, which
    guarantees that similar sets share many prefix shingles (Wang, Li and Feng, 2012). Frequent
    shingles are assumed to be shared. Only rare ones are shuffled, once per distinct set in a
    batch, so no shingle produces a skewed group.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = _get_distinct_shingle_sets(batch, join)
            rare_shingles = []
            min_overlaps = []
            for shingles in sets.values():
                size = len(shingles)
                min_match_size = len(shingles) * join.percent // 100
                prefix = orders.value.prefix(
                    shingles, join.percent, shared=join.evidence(size)
                )
                rare_shingles.append(prefix[orders.value.levels_of(prefix) == 0])
                min_overlaps.append(
                    join.evidence(min_match_size)
                    - (len(prefix) - len(rare_shingles[-1]))
                )
            yield pa.record_batch(
                {
                    "node": list(sets),
                    "rare": to_list_array(rare_shingles),
                    "needed": min_overlaps,
                }
            )

    sets = texts.select("text").mapInArrow(
        extract_prefixes, "node binary, rare array<long>, needed long"
    )
    keyed = sets.withColumn("key", F.xxhash64("node"))
    postings = keyed.select("key", "needed", F.explode_outer("rare").alias("shingle"))
    shingle_window = Window.partitionBy(F.coalesce("shingle", "key"))
    is_shared = F.min("key").over(shingle_window) != F.max("key").over(shingle_window)
    return (
        postings.withColumn("is_shared", is_shared)
        .filter("is_shared OR needed <= 0")
        .groupBy("key", "needed")
        .count()
        .filter("count >= needed")
        .select("key")
    )


def _get_distinct_shingle_sets(
    batch: pa.RecordBatch, join: JaccardJoin
) -> dict[bytes, np.ndarray]:
    sets = build_shingle_sets(batch["text"].to_pylist(), join.words)
    return {set_digest(shingles): shingles for shingles in sets}


def _build_candidate_sets(
    texts: DataFrame, candidate_keys: DataFrame, orders: PerWorker, join: JaccardJoin
) -> DataFrame:
    """Build ``shingles``, ``sketch``, ``prefix`` and ``other_prefixes`` for the candidate rows.

    The other prefixes are only tested for overlap, so their hashes are truncated to 32 bits.
    """

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_digests = set()
        for batch in rebatch_by_bytes(batches):
            sets = _get_distinct_shingle_sets(batch, join)
            sets = {
                digest: shingles
                for digest, shingles in sets.items()
                if digest not in seen_digests
            }
            seen_digests.update(sets)
            get_prefix = partial(orders.value.prefix, percent=join.percent)
            other_prefixes = [
                get_prefix(s, order=n)
                for s in sets.values()
                for n in range(1, join.orders)
            ]
            set_offsets = pa.array(
                lengths_to_offsets([join.orders - 1] * len(sets)), pa.int32()
            )
            sizes = pa.array(map(len, sets.values()), pa.int64())
            parities = to_list_array(list(map(parity_sketch, sets.values())))
            yield pa.record_batch(
                {
                    "node": pa.array(list(sets), pa.binary()),
                    "shingles": to_list_array(list(sets.values())),
                    "sketch": pa.StructArray.from_arrays(
                        [sizes, parities], ["size", "parities"]
                    ),
                    "prefix": to_list_array(list(map(get_prefix, sets.values()))),
                    "other_prefixes": pa.ListArray.from_arrays(
                        set_offsets, to_list_array(other_prefixes, np.int32)
                    ),
                }
            )

    join_keys = ["doc_id", "content"]
    candidate_texts = lookup(
        prefilter_by_keys(texts, candidate_keys, *join_keys),
        candidate_keys,
        join_keys,
        "left_semi",
    )
    return candidate_texts.select("text").mapInArrow(
        build_sets,
        "node binary, shingles array<long>, sketch struct<size: long, parities: array<long>>, "
        "prefix array<long>, other_prefixes array<array<int>>",
    )


def _build_postings(
    tables: IntermediateTables, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Bucket sets by shared first-prefix shingle, merging buckets that have the same members.

    If a shingle is the first that two sets share, any further overlap must come after it, which
    bounds the size of a match (positional filtering). The set with the fewest rarer shingles is
    probed first, as it is the most likely original of the others.
    """
    postings = sets.select(
        "node",
        F.col("sketch.size").alias("shingles"),
        F.posexplode("prefix").alias("rank", "bucket"),
    )
    max_overlap = F.col("shingles") - F.col("rank")
    max_match_size = F.floor(max_overlap * (100 + join.percent) / join.percent) - F.col(
        "shingles"
    )
    size_bounds = F.struct("shingles", max_match_size.alias("largest_partner"))
    members_hash = F.sum(F.shiftright(F.xxhash64("node"), _CARRY_BITS))
    shared_postings = filter_shared_buckets(
        tables, postings, smallest=F.min("shingles"), holders=members_hash
    )
    merged = (
        shared_postings.filter(max_match_size >= F.col("smallest"))
        .groupBy(
            F.xxhash64("holders", "size").alias("bucket"), "size", "node", "shingles"
        )
        .agg(F.min("rank").alias("rank"))
    )
    return tables.store(
        merged.select("bucket", "size", "node", "rank", size_bounds.alias("traits"))
    )


def _passes_size_filter(one: Column, other: Column) -> Column:
    return (one["shingles"] <= other["largest_partner"]) & (
        other["shingles"] <= one["largest_partner"]
    )


def _filter_by_sketch_distance(
    pairs: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Drop pairs whose sketches prove that they cannot reach the similarity threshold."""
    with_sketches = with_both_ends(
        pairs, prefilter_pair_endpoints(pairs, sets), "sketch"
    )
    min_distance = _symmetric_difference_lower_bound(
        F.col("of_one.parities"), F.col("of_other.parities")
    )
    total_size = F.col("of_one.size") + F.col("of_other.size")
    candidates = with_sketches.filter(
        min_distance * (100 + join.percent) <= total_size * (100 - join.percent)
    )
    return candidates.select("one", "other")


def _symmetric_difference_lower_bound(one: Column, other: Column) -> Column:
    """Return a lower bound on the symmetric difference size, given each set's ``parity_sketch``.

    The longer sketch is XOR-folded to the width of the shorter, so shared shingles cancel out.
    """
    width = F.least(F.size(one), F.size(other))
    zero = F.lit(0).cast("long")

    def xor_fold(sketch: Column, start: Column) -> Column:
        indices = F.sequence(start, F.size(sketch) - 1, width)
        return F.aggregate(
            indices, zero, lambda acc, i: acc.bitwiseXOR(F.get(sketch, i))
        )

    def add_differing_bits(acc: Column, i: Column) -> Column:
        return acc + F.bit_count(xor_fold(one, i).bitwiseXOR(xor_fold(other, i)))

    return F.aggregate(F.sequence(F.lit(0), width - 1), zero, add_differing_bits)


def _verified(pairs: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Keep pairs that pass the prefix filters of all other orders, then the exact Jaccard check."""
    endpoints = prefilter_pair_endpoints(pairs, sets).select(
        "node", F.struct("other_prefixes", "shingles").alias("set")
    )
    overlaps = F.zip_with(
        "of_one.other_prefixes", "of_other.other_prefixes", F.arrays_overlap
    )
    candidates = with_both_ends(pairs, endpoints, "set").filter(F.array_min(overlaps))
    intersection_size = F.size(
        F.array_intersect("of_one.shingles", "of_other.shingles")
    ).cast("long")
    total_size = F.size("of_one.shingles").cast("long") + F.size("of_other.shingles")
    return candidates.filter(
        intersection_size * (100 + join.percent) >= total_size * join.percent
    )


def _select_group_representatives(
    distinct_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each distinct set to the first row of its connected component, as ``leader``."""
    linked = distinct_sets.join(roots, "node")
    first_rows = linked.groupBy("root").agg(F.min("first").alias("leader"))
    representatives = lookup(
        roots, first_rows, ["root"], hot=find_hot_keys(roots, ["root"])
    )
    return distinct_sets.join(representatives, "node", "left").select(
        "node", F.coalesce("leader", "first").alias("leader")
    )
