"""Filter each bucket's candidate pairs within tasks, emitting only a few pairs per member."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.support.batches import find_runs
from tenderlens.scale.groups import MAX_TILES

MEMBERS_PER_TILE = 2048
MEMBERS_PER_SLICE = 20_000
# Number of members filtered at once, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 8192

# Takes two ``traits`` matrices with one member per row and returns a boolean per pair of rows.
ArrayPairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def propose_candidate_pairs(
    members: DataFrame, count: int, screen: ArrayPairFilter, max_partners: int
) -> DataFrame:
    """Pair each member with its first ``max_partners`` matching probes from other components.

    Pairs that pass ``screen`` are returned as ``one`` and ``other``, with their roots as ``of_one``
    and ``of_other``. If a member exceeds the limit, a separate row reports its bucket in
    ``unfinished``. ``count`` is the number of members. Large buckets are split into tiles by hash,
    and their probes are replicated to every tile.
    """
    num_tiles = F.least(F.ceil(F.col("size") / MEMBERS_PER_TILE), F.lit(MAX_TILES))
    primary_tile = F.pmod(F.xxhash64("node"), num_tiles)
    target_tiles = F.when(
        F.col("is_probe"), F.sequence(F.lit(0), num_tiles - 1)
    ).otherwise(F.array(primary_tile))
    is_replica = (F.col("tile") != primary_tile).alias("is_visitor")
    tiled = members.withColumn("tile", F.explode(target_tiles)).select(
        "bucket", "tile", "is_probe", is_replica, "node", "root", "traits"
    )
    num_slices = max(
        count // MEMBERS_PER_SLICE, members.sparkSession.sparkContext.defaultParallelism
    )
    return (
        tiled.withColumn(
            "slice", F.pmod(F.xxhash64("bucket", "tile"), F.lit(num_slices))
        )
        .groupBy("slice")
        .applyInArrow(
            lambda rows: _propose_slice_pairs(rows, screen, max_partners),
            "one long, other long, of_one long, of_other long, unfinished long",
        )
    )


def _propose_slice_pairs(
    rows: pa.Table, screen: ArrayPairFilter, max_partners: int
) -> pa.Table:
    """Compare each member with the probes that sort after it in its primary tile.

    The sort order is global, so buckets with the same members propose the same pairs.
    """
    sort_keys = ["bucket", "tile", "is_probe", "root", "node"]
    rows = rows.sort_by([(key, "ascending") for key in sort_keys])
    buckets, tiles, is_probe, roots, nodes = (rows[key].to_numpy() for key in sort_keys)
    features = np.column_stack(
        [_unpack_integers(column) for column in rows["traits"].flatten()]
    )
    tile_starts, tile_sizes = find_runs(np.rec.fromarrays([buckets, tiles]))
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    probe_counts = np.repeat(
        np.add.reduceat(is_probe.astype(np.int64), tile_starts), tile_sizes
    )
    group_starts, group_sizes = find_runs(
        np.rec.fromarrays([tile_ends, is_probe, roots])
    )
    scan_starts = np.maximum(
        tile_ends - probe_counts, np.repeat(group_starts + group_sizes, group_sizes)
    )
    scan_starts = np.where(rows["is_visitor"].to_numpy(), tile_ends, scan_starts)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (roots[left] != roots[right]) & screen(
            features.take(left, 0), features.take(right, 0)
        )

    matches = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *_find_matching_partners(scan_starts, tile_ends, is_match, max_partners),
        ]
    )
    truncated_buckets = np.unique(buckets[matches[0, matches[2] > max_partners]])
    pairs = matches[:2, matches[2] <= max_partners]
    left, right = np.where(nodes[pairs[0]] < nodes[pairs[1]], pairs, pairs[::-1])
    candidates = pa.table(
        {
            "one": nodes[left],
            "other": nodes[right],
            "of_one": roots[left],
            "of_other": roots[right],
        }
    )
    tables = [candidates, pa.table({"unfinished": truncated_buckets})]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _unpack_integers(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an integer column to a vector, or a binary column of packed int64s to a matrix."""
    if pa.types.is_integer(column.type):
        return column.to_numpy()
    return np.frombuffer(b"".join(column.to_numpy()), np.int64).reshape(len(column), -1)


def _find_matching_partners(
    starts: np.ndarray, ends: np.ndarray, is_match: Callable, max_partners: int
) -> Iterator[np.ndarray]:
    """Scan each row's range from ``starts`` to ``ends``, yielding (row, partner, match rank) arrays.

    A row's scan stops after its first match beyond ``max_partners``.
    """
    match_counts = np.zeros(len(ends), np.int64)
    pending = np.flatnonzero(starts < ends)
    pending = pending[np.argsort((ends - starts)[pending], kind="stable")]
    for offset in range(0, len(pending), _CHUNK_SIZE):
        left = pending[offset : offset + _CHUNK_SIZE]
        right = starts[left]
        while len(left):
            (hits,) = is_match(left, right).nonzero()
            match_counts[left[hits]] += 1
            yield np.array([left[hits], right[hits], match_counts[left[hits]]])
            is_active = (right + 1 < ends[left]) & (match_counts[left] <= max_partners)
            left = left[is_active]
            right = right[is_active] + 1
