"""Candidate generation for near-duplicate lines, using a lossless prefix filter on word n-grams.

One edit changes at most n of a line's n-grams. With all n-grams in one global order, rarest first,
similar lines must therefore share an n-gram in their prefixes (Xiao, Wang and Lin, 2008). This
holds for any n, including unigrams.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.dedup.line_text import (
    WORD_SLOTS,
    hash_normalised_lines,
    normalise_texts,
    get_rarest_grams,
    word_levels,
)
from tenderlens.llm.support.batches import (
    BATCH_BYTES,
    rebatch_by_bytes,
    lengths_to_offsets,
    find_runs,
    mix_hashes,
)
from tenderlens.llm.support.words import hash_words_by_line, hash_words

# Sentinel bucket for all n-grams that occur in more than ``HOT_GRAM_THRESHOLD`` distinct lines.
HOT_BUCKET_ID = 0

# Tuning constants: these affect only performance, never the result.
HOT_GRAM_THRESHOLD = 64
WORDS_PER_SLICE = 2_000_000
_SLICES_PER_PARTITION = 8
_MAX_GRAM_WIDTH = 3
_MIN_OVERLAP_DIVISOR = 3
_MAX_SCALED_COUNT = 1 << 21
_SLOTS_PER_BLOCK = 1 << 13
_GRAMS_PER_SLOT = 16
# Approximate worker memory overhead per text, even an empty one.
_BYTES_PER_TEXT = 64

_WORD_COUNT_DTYPE = np.dtype([("slot", "<u2"), ("words", "<i8")])
_POSTING_DTYPE = np.dtype([("gram", "<u8"), ("node", "<u8")])
# The high 32 bits of an n-gram's hash select its slice, so only the low 32 bits are shuffled.
_PACKED_POSTING_DTYPE = np.dtype([("gram", "<u4"), ("node", "<u8")])
_COLLISION_DTYPE = np.dtype([("node", "<i8"), ("bucket", "<i8"), ("grams", "<u4")])


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Settings for matching lines whose word edits preserve at least ``percent`` of the longer one."""

    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"Need 0 < percent <= 100, not {self}")

    @property
    def width(self) -> int:
        """Words per n-gram, small enough that the allowed edits cannot change every n-gram."""
        return min(_MAX_GRAM_WIDTH, 100 // max(100 - self.percent, 1))

    def prefix(
        self, lengths: np.ndarray, width: int, shared: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return prefix lengths that guarantee ``shared`` common n-grams with any near duplicate.

        The length is 0 for lines that are too short to have a near duplicate.
        """
        slack = lengths * (100 - self.percent)
        return np.where(slack >= self.percent, width * slack // 100 + shared, 0)

    def evidence(self, lengths: np.ndarray) -> np.ndarray:
        """Return a loose lower bound (at least 1) on the n-gram overlap with any near duplicate."""
        return 1 + lengths * self._intact_percent // (100 * _MIN_OVERLAP_DIVISOR)

    def least_evidence(self, length: Column) -> Column:
        """Return the ``evidence`` bound for a line's shortest possible near duplicate."""
        min_length = F.ceil(length * self.percent / 100)
        return 1 + F.floor(
            min_length * self._intact_percent / (100 * _MIN_OVERLAP_DIVISOR)
        )

    @property
    def _intact_percent(self) -> int:
        return 100 - self.width * (100 - self.percent)


def pack_word_counts(counts: np.ndarray) -> dict[str, Sequence]:
    """Serialise per-slot word counts as a ``block`` index and its non-zero counts in ``tally``."""
    packed = []
    for block in counts.reshape(-1, _SLOTS_PER_BLOCK):
        records = np.empty(np.count_nonzero(block), _WORD_COUNT_DTYPE)
        records["slot"], records["words"] = np.flatnonzero(block), block[block > 0]
        packed.append(records.tobytes())
    return {"block": np.arange(len(packed)), "tally": packed}


def compute_corpus_frequency_levels(tallies: DataFrame) -> tuple[Broadcast, int]:
    """Merge each task's ``pack_word_counts`` into broadcast ``word_levels`` and a total word count.

    Counts are scaled down for a large corpus, so that its frequent words keep distinct levels.
    """
    totals = tallies.groupBy("block").applyInArrow(
        _sum_word_counts, "slot long, words long"
    )
    slots, slot_counts = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.bincount(slots, slot_counts, WORD_SLOTS)
    levels = word_levels(counts / max(counts.max() / _MAX_SCALED_COUNT, 1))
    return tallies.sparkSession.sparkContext.broadcast(levels), int(slot_counts.sum())


def find_shared_grams(
    texts: DataFrame, words: int, levels: Broadcast, config: FuzzyLineConfig
) -> DataFrame:
    """Return each ``node`` that shares prefix n-grams with others, and their count as ``evidence``.

    ``in_crowds`` counts the hot n-grams among them. These may be counted again for a duplicate in
    another batch, which only adds candidates. The remaining n-grams determine ``buckets``, where
    n-grams that occur in the same nodes share one bucket. To avoid one row per n-gram, postings
    are shuffled in packed slices: first by n-gram hash, then the shared ones again by node.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_node_slices = max(num_partitions, math.ceil(words / WORDS_PER_SLICE))
    num_gram_slices = max(_SLICES_PER_PARTITION * num_partitions, num_node_slices)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _rebatch_normalised_texts(batches):
            yield _pack_postings_by_slice(
                build_gram_postings(texts, levels.value, config), num_gram_slices
            )

    def find_collisions(rows: pa.Table) -> pa.Table:
        collisions = _shared(_unpack_records(rows["packed"], _PACKED_POSTING_DTYPE))
        return pa.table(_packed(collisions, collisions["node"] % num_node_slices))

    schema = "slice long, packed binary"
    packed_collisions = (
        texts.mapInArrow(partition_postings, schema)
        .groupBy("slice")
        .applyInArrow(find_collisions, schema)
    )
    return packed_collisions.groupBy("slice").applyInArrow(
        _aggregate_by_node,
        "node long, evidence long, in_crowds long, buckets array<long>",
    )


def build_gram_postings(
    texts: Sequence[bytes], levels: np.ndarray, config: FuzzyLineConfig
) -> np.ndarray:
    """Build a posting per prefix ``gram`` of each distinct line, with the line hash as ``node``."""
    chunks = []
    for words in hash_words_by_line(texts):
        lengths = np.diff(words.offsets)
        prefix_lengths = config.prefix(lengths, config.width, config.evidence(lengths))
        chunks.append(
            (
                hash_normalised_lines(words),
                prefix_lengths,
                get_rarest_grams(words, levels, config.width, prefix_lengths),
            )
        )
    nodes, prefix_lengths, grams = map(np.concatenate, zip(*chunks))
    is_first = np.zeros(len(nodes), bool)
    is_first[np.unique(nodes, return_index=True)[1]] = True
    postings = np.empty(prefix_lengths[is_first].sum(), _POSTING_DTYPE)
    postings["gram"] = grams[np.repeat(is_first, prefix_lengths)]
    postings["node"] = np.repeat(nodes, prefix_lengths * is_first)
    return postings


def get_rarest_word_keys(
    lines: Sequence[bytes], levels: np.ndarray, config: FuzzyLineConfig
) -> pa.ListArray:
    """Return keys for enough of each line's rarest words that any near duplicate shares one."""
    chunks = []
    for words in hash_words(lines):
        prefix_lengths = config.prefix(np.diff(words.offsets), 1)
        chunks.append(
            (prefix_lengths, get_rarest_grams(words, levels, 1, prefix_lengths))
        )
    prefix_lengths, keys = map(np.concatenate, zip(*chunks))
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(prefix_lengths), pa.int32()), keys.view(np.int64)
    )


def _rebatch_normalised_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[bytes]]:
    """Yield normalised texts in lists of about ``BATCH_BYTES``, even if input batches are smaller.

    Duplicate lines within one list emit their n-grams only once.
    """
    texts, buffered_bytes = [], 0
    for batch in rebatch_by_bytes(batches):
        for text in normalise_texts(batch["text"]):
            texts.append(text)
            buffered_bytes += len(text) + _BYTES_PER_TEXT
            if buffered_bytes >= BATCH_BYTES:
                yield texts
                texts, buffered_bytes = [], 0
    if texts:
        yield texts


def _sum_word_counts(tallies: pa.Table) -> pa.Table:
    """Sum ``words`` for each non-empty ``slot`` in one block."""
    records = _unpack_records(tallies["tally"], _WORD_COUNT_DTYPE)
    counts = np.bincount(records["slot"], records["words"], _SLOTS_PER_BLOCK).astype(
        np.int64
    )
    slots = np.flatnonzero(counts)
    block_offset = tallies["block"][0].as_py() * _SLOTS_PER_BLOCK
    return pa.table({"slot": block_offset + slots, "words": counts[slots]})


def _packed(records: np.ndarray, slice_ids: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct ``slice``, with its records serialised in ``packed``."""
    # Downcast so that NumPy can use a linear-time radix sort.
    slice_ids = slice_ids.astype(np.min_scalar_type(slice_ids.max(initial=0)))
    order = np.argsort(slice_ids, kind="stable")
    records = records.take(order)
    slice_ids = slice_ids.take(order)
    starts, sizes = find_runs(slice_ids)
    offsets = pa.array(lengths_to_offsets(sizes) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.view(np.uint8))]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        {"slice": slice_ids[starts].astype(np.int64), "packed": packed}
    )


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _pack_postings_by_slice(postings: np.ndarray, num_slices: int) -> pa.RecordBatch:
    """Pack postings by slice, sending only enough for a hot n-gram to be detected as hot.

    Its excess postings are marked as hot here, and their slice is salted per batch to avoid skew.
    """
    slice_ids = (postings["gram"] >> 32) * np.uint64(num_slices) >> 32
    excess_indices = _find_excess_gram_indices(HOT_GRAM_THRESHOLD + 1, postings["gram"])
    slice_ids[excess_indices] = (
        slice_ids[excess_indices] + postings["node"].sum()
    ) % np.uint64(num_slices)
    postings = postings.astype(_PACKED_POSTING_DTYPE)
    postings["gram"][excess_indices] = HOT_BUCKET_ID
    return _packed(postings, slice_ids)


def _find_excess_gram_indices(count: int, grams: np.ndarray) -> np.ndarray:
    """Return indices of all but ``count`` occurrences per n-gram, sorting only overfull slots."""
    slots = grams.view(np.int64) & (
        (1 << (len(grams) // _GRAMS_PER_SLOT).bit_length()) - 1
    )
    indices = np.flatnonzero((np.bincount(slots) > count).take(slots))
    indices = indices[np.argsort(grams[indices])]
    sorted_grams = grams[indices]
    return indices[count:][sorted_grams[count:] == sorted_grams[:-count]]


def _shared(postings: np.ndarray) -> np.ndarray:
    """Return postings of n-grams shared by several nodes, with a hash of those nodes as ``bucket``.

    A node's hot n-grams are aggregated into one record, with their count in ``grams``.
    """
    marked_hot_nodes = postings["node"][postings["gram"] == HOT_BUCKET_ID]
    # Sorting keys that combine the n-gram and its index is much faster than an argsort.
    indices = np.arange(len(postings), dtype=np.uint64)
    indexed_grams = np.sort(postings["gram"].astype(np.uint64) << 32 | indices)
    grams = indexed_grams >> 32
    is_repeat = (grams[1:] == grams[:-1]) & (grams[1:] != HOT_BUCKET_ID)
    indexed_grams = indexed_grams[
        np.append(is_repeat, False) | np.append(False, is_repeat)
    ]
    grams = indexed_grams >> 32
    nodes = postings["node"][indexed_grams.astype(np.uint32)]
    # Deduplicate postings, as the same line can arrive from several batches.
    order = np.argsort(grams << 32 | nodes >> 32, kind="stable")
    order = order[find_runs(np.rec.fromarrays([grams, nodes[order]]))[0]]
    grams, nodes = grams[order], nodes[order]
    starts, sizes = find_runs(grams)
    buckets = np.repeat(np.add.reduceat(mix_hashes(nodes, 0), starts), sizes)
    bucket_sizes = np.repeat(sizes, sizes)
    is_small = (bucket_sizes > 1) & (bucket_sizes <= HOT_GRAM_THRESHOLD)
    hot_nodes = np.sort(
        np.append(nodes[bucket_sizes > HOT_GRAM_THRESHOLD], marked_hot_nodes)
    )
    hot_starts, hot_counts = find_runs(hot_nodes)
    hot_records = np.empty(len(hot_starts), _COLLISION_DTYPE)
    bucket_records = np.ones(is_small.sum(), _COLLISION_DTYPE)
    hot_records["node"], hot_records["bucket"], hot_records["grams"] = (
        hot_nodes[hot_starts],
        HOT_BUCKET_ID,
        hot_counts,
    )
    bucket_records["node"], bucket_records["bucket"] = (
        nodes[is_small],
        buckets[is_small],
    )
    return np.append(hot_records, bucket_records)


def _aggregate_by_node(rows: pa.Table) -> pa.Table:
    """Aggregate one node slice's collisions into the output rows of ``find_shared_grams``."""
    collisions = _unpack_records(rows["packed"], _COLLISION_DTYPE)
    collisions = collisions.take(np.argsort(collisions["node"]))
    nodes, buckets, gram_counts = (
        collisions[name].astype(np.int64) for name in _COLLISION_DTYPE.names
    )
    starts, sizes = find_runs(nodes)
    is_small = buckets != HOT_BUCKET_ID
    node_indices = np.repeat(np.arange(len(starts)), sizes)[is_small]
    buckets = buckets[is_small]
    buckets = buckets[
        np.argsort(node_indices << 32 | buckets.astype(np.uint32), kind="stable")
    ]
    unique_indices, _ = find_runs(np.rec.fromarrays([node_indices, buckets]))
    offsets = lengths_to_offsets(
        np.bincount(node_indices[unique_indices], minlength=len(starts))
    )
    return pa.table(
        {
            "node": nodes[starts],
            "evidence": np.add.reduceat(gram_counts, starts),
            "in_crowds": np.add.reduceat(gram_counts * ~is_small, starts),
            "buckets": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), buckets[unique_indices]
            ),
        }
    )
