"""Approximate maximum inner product search using multiprobe p-stable LSH.

Buckets are grouped into *cells* of about ``CELL_ROWS`` entries. Each row is routed to its bucket's
cell in every hash table, and each query is routed once to every cell containing a bucket it probes.
Within a cell, candidates from all tables are merged and scored exactly. Skewed cells are salted
into row tiles and query blocks, and every block is paired with every tile, so no bucket is capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.search.hashing import (
    HashTables,
    as_matrix,
    lift_queries,
    lift_rows,
    estimate_slot_width,
    tune_hash_tables,
)
from tenderlens.llm.search.ranking import (
    SHORTLIST_SCHEMA,
    find_exact_neighbours,
    merge_shortlists,
    build_shortlist,
    build_shortlist_batch,
    filter_valid_vectors,
)
from tenderlens.llm.support.batches import lengths_to_offsets, sorted_distinct
from tenderlens.scale.groups import lookup, top_per_key
from tenderlens.scale.parallel import repartition_small_scan
from tenderlens.workspace import materialize_as_table

CELL_ROWS = 16_384

# Every query probes this bucket. It holds enough of the largest-norm vectors to fill a result.
_FALLBACK_BUCKET = 0
_HASHES_PER_DOUBLING = 1.5
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchOptions:
    """Options for building and searching the index.

    The index has ``tables`` hash tables, and a query probes at most ``max_probes`` buckets. It is
    tuned on ``sample_rows`` rows to reach the target ``recall`` of their top ``neighbours``. The
    sample only determines the slot width, hash count and probe count; every row is indexed.
    """

    neighbours: int = 20
    recall: float = 0.96
    tables: int = 8
    max_probes: int = 1024
    sample_rows: int = 128
    cell_rows: int = CELL_ROWS
    seed: int = 0


@dataclass(frozen=True)
class IndexLayout:
    """Parameters that map vectors to buckets and cells, and the recall measured on the sample."""

    tables: HashTables
    probes: int
    sample_recall: float
    dimension: int
    largest_norm: float
    reserve_ids: np.ndarray
    cells: int


@dataclass(frozen=True)
class NeighbourIndex:
    """A reusable search index of materialized ``rows`` and their ``buckets``."""

    rows: DataFrame
    layout: IndexLayout
    options: SearchOptions

    @classmethod
    def build(
        cls, embeddings: DataFrame, options: SearchOptions = SearchOptions()
    ) -> "NeighbourIndex":
        """Index the ``embedding`` of every ``vec_id``.

        Rows are dropped if their id or vector is null, or the vector is zero or has a null or
        non-finite component. Shorter vectors are treated as zero-padded. Duplicate rows are
        removed, and other columns are ignored. Among rows with identical vectors, only the few
        with the smallest ids can appear in a result, so only those are indexed.
        """
        deduplicated = filter_valid_vectors(embeddings).distinct()
        representatives = top_per_key(
            deduplicated, ["embedding"], ["vec_id"], options.neighbours + 1
        )
        vectors = materialize_as_table(representatives.drop("place"))
        layout = _fit_layout(vectors, options)
        return cls(
            materialize_as_table(_with_buckets(vectors, layout)), layout, options
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries follow the same schema and validity rules as indexed rows, and never match the row
        with their own id. Scores are exact inner products in double precision; ties go to the
        smaller id. A query returns fewer results than requested only if there are no more rows.
        """
        layout = self.layout
        top_k = self.options.neighbours
        entries = self.rows.select(
            "vec_id", "embedding", F.explode("buckets").alias("bucket")
        )
        entries = entries.withColumn("cell", F.pmod("bucket", F.lit(layout.cells)))
        routed_queries = materialize_as_table(
            _route_queries_to_cells(
                repartition_small_scan(filter_valid_vectors(queries)), layout
            )
        )
        # A cell without skew has a single tile and a single block.
        num_salts = F.ceil(F.count("*") / (2 * self.options.cell_rows))
        salt_counts = materialize_as_table(
            entries.groupBy("cell")
            .agg(num_salts.alias("tiles"))
            .join(routed_queries.groupBy("cell").agg(num_salts.alias("blocks")), "cell")
        )
        group_keys = ["cell", "tile", "block"]
        salted_entries = lookup(entries, salt_counts, ["cell"]).select(
            *entries.columns,
            _assign_salt("tiles", "vec_id").alias("tile"),
            _explode_salts("blocks").alias("block"),
        )
        salted_queries = lookup(routed_queries, salt_counts, ["cell"]).select(
            *routed_queries.columns,
            _explode_salts("tiles").alias("tile"),
            _assign_salt("blocks", "query_id").alias("block"),
        )
        cogrouped = salted_entries.groupBy(*group_keys).cogroup(
            salted_queries.groupBy(*group_keys)
        )
        shortlists = cogrouped.applyInArrow(
            lambda tile, block: _search_cell(tile, block, layout.dimension, top_k),
            SHORTLIST_SCHEMA,
        )
        return merge_shortlists(shortlists, top_k)


def _assign_salt(num_salts_col: str, id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.col(num_salts_col))


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))


def _fit_layout(vectors: DataFrame, options: SearchOptions) -> IndexLayout:
    """Tune the hash tables on a sample of rows, using brute-force neighbours as ground truth."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    norms = vectors.select("vec_id", norm.alias("norm"))
    top_norm_rows = norms.orderBy(F.desc("norm"), "vec_id").take(options.neighbours + 1)
    largest_norm = top_norm_rows[0].norm if top_norm_rows else 1.0
    num_rows, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimension = dimension or 1

    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(options.seed))).limit(
        options.sample_rows
    )
    sample = sample.toArrow().sort_by("vec_id")
    query_ids = sample["vec_id"].to_numpy()
    queries = _to_embedding_matrix(sample, dimension)
    ground_truth = find_exact_neighbours(
        vectors, query_ids, queries, options.neighbours
    )
    neighbour_rows = vectors.join(F.broadcast(ground_truth), "vec_id").toArrow()
    query_indices = np.searchsorted(query_ids, neighbour_rows["query_id"].to_numpy())
    queries = lift_queries(queries)
    neighbours = lift_rows(
        _to_embedding_matrix(neighbour_rows, dimension), largest_norm
    )

    num_hashes = int(
        _HASHES_PER_DOUBLING * math.log2(max(num_rows / (2 * options.neighbours), 1))
    )
    slot_width = estimate_slot_width(queries[query_indices], neighbours)
    initial_tables = HashTables.draw(
        options.tables,
        num_hashes,
        dimension + 1,
        slot_width,
        options.max_probes,
        options.seed,
    )
    return IndexLayout(
        *tune_hash_tables(
            initial_tables, queries, query_indices, neighbours, options.recall
        ),
        dimension=dimension,
        largest_norm=largest_norm,
        reserve_ids=np.array([row.vec_id for row in top_norm_rows], np.int64),
        cells=max(math.ceil(num_rows * options.tables / options.cell_rows), 1),
    )


def _to_embedding_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return as_matrix(table["embedding"].combine_chunks(), dimension)


def _get_vector_type(vectors: DataFrame) -> str:
    return vectors.schema["embedding"].dataType.simpleString()


def _with_buckets(vectors: DataFrame, layout: IndexLayout) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = lift_rows(
                as_matrix(batch["embedding"], layout.dimension), layout.largest_norm
            )
            keys = layout.tables.buckets(points)
            offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, keys.ravel())
            )

    schema = f"vec_id long, embedding {_get_vector_type(vectors)}, buckets array<long>"
    is_fallback = F.col("vec_id").isin(layout.reserve_ids.tolist())
    buckets = F.when(
        is_fallback, F.array_append("buckets", F.lit(_FALLBACK_BUCKET).cast("long"))
    )
    indexed = vectors.mapInArrow(assign_buckets, schema)
    return indexed.withColumn("buckets", buckets.otherwise(F.col("buckets")))


def _route_queries_to_cells(queries: DataFrame, layout: IndexLayout) -> DataFrame:
    """Return one row per query and ``cell``, with the bucket keys to look up in ``probes``."""

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = lift_queries(as_matrix(batch["embedding"], layout.dimension))
        keys = np.insert(
            layout.tables.probes(points, layout.probes), 0, _FALLBACK_BUCKET, axis=1
        )
        keys = np.take_along_axis(
            keys, np.argsort(keys % layout.cells, kind="stable"), 1
        )
        cells = keys % layout.cells
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        offsets = np.append(starts, keys.size).astype(np.int32)
        columns = [
            *batch.take(starts // keys.shape[1]).columns,
            cells.ravel()[starts],
            pa.ListArray.from_arrays(offsets, keys.ravel()),
        ]
        return pa.record_batch(columns, ["query_id", "embedding", "cell", "probes"])

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                yield route_batch(batch.slice(start, _QUERY_BATCH_SIZE))

    schema = f"query_id long, embedding {_get_vector_type(queries)}, cell long, probes array<long>"
    return queries.mapInArrow(route_batches, schema)


def _search_cell(
    entries: pa.Table, queries: pa.Table, dimension: int, top_k: int
) -> pa.Table:
    """For each query, deduplicate the candidates in its probed buckets and rank them exactly."""
    entries = entries.sort_by("bucket")
    buckets = entries["bucket"].to_numpy()
    ids, first_indices, entry_to_row = np.unique(
        entries["vec_id"], return_index=True, return_inverse=True
    )
    vectors = _to_embedding_matrix(entries.take(first_indices), dimension)
    query_ids = queries["query_id"].to_numpy()
    shortlists = []
    for query_id, query, probes in zip(
        query_ids, _to_embedding_matrix(queries, dimension), queries["probes"]
    ):
        keys = probes.values.to_numpy()
        starts = np.searchsorted(buckets, keys)
        sizes = np.searchsorted(buckets, keys, "right") - starts
        indices = np.arange(sizes.sum()) + np.repeat(
            starts - lengths_to_offsets(sizes)[:-1], sizes
        )
        rows = sorted_distinct(entry_to_row[indices])
        shortlists.append(
            build_shortlist(query_id, query, ids[rows], vectors[rows], top_k)
        )
    return pa.Table.from_batches([build_shortlist_batch(query_ids, shortlists)])
