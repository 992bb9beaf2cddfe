"""Exact top-k ranking by inner product, within a task and merged across tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.search.hashing import as_matrix
from tenderlens.llm.support.batches import to_list_array
from tenderlens.llm.support.expressions import bind_once
from tenderlens.scale.groups import top_per_key

SHORTLIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

Shortlist = tuple[np.ndarray, np.ndarray]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = embeddings.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_rows.select(F.col("vec_id").cast("long"), "embedding")


def build_shortlist(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top_k: int
) -> Shortlist:
    """Return the ids and scores of the ``top_k`` vectors, excluding the query's own row.

    ``einsum`` sums every row in the same order, so identical vectors get identical scores.
    """
    scores = np.einsum("nd,d->n", vectors, query)
    indices = np.flatnonzero(ids != query_id)
    if len(indices) > top_k:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -top_k)[-top_k]
        ]
    top_indices = indices[np.lexsort((ids[indices], -scores[indices]))[:top_k]]
    return ids[top_indices], scores[top_indices]


def build_shortlist_batch(
    query_ids: np.ndarray, shortlists: Sequence[Shortlist]
) -> pa.RecordBatch:
    """Build a ``SHORTLIST_SCHEMA`` record batch with one row per query."""
    return pa.record_batch(
        {
            "query_id": query_ids,
            "vec_ids": to_list_array([ids for ids, _ in shortlists]),
            "scores": to_list_array([scores for _, scores in shortlists], np.float64),
        }
    )


def merge_shortlists(shortlists: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` unique rows per query: ``query_id``, ``rank``, ``vec_id``, ``score``."""

    def to_entry(score: Column, vec_id: Column) -> Column:
        return F.struct(
            (-score).alias("order"), vec_id.alias("vec_id"), score.alias("score")
        )

    def take_top_k(entries: Column) -> Column:
        deduplicated = F.filter(
            entries, lambda entry, i: ~entry.eqNullSafe(F.get(entries, i - 1))
        )
        return F.slice(deduplicated, 1, top_k)

    entries = shortlists.select(
        "query_id", F.zip_with("scores", "vec_ids", to_entry).alias("entries")
    )
    merged = entries.groupBy("query_id").agg(
        F.flatten(F.collect_list("entries")).alias("entries")
    )
    ranked = merged.select(
        "query_id", F.posexplode(bind_once(F.sort_array("entries"), take_top_k))
    )
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def find_exact_neighbours(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, top_k: int
) -> DataFrame:
    """Find the exact neighbours (``query_id``, ``vec_id``) of a few queries in one full scan."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(), as_matrix(
                batch["embedding"], queries.shape[1]
            )
            shortlists = [
                build_shortlist(*query, ids, rows, top_k)
                for query in zip(query_ids, queries)
            ]
            yield build_shortlist_batch(query_ids, shortlists)

    scored = vectors.mapInArrow(score_batches, SHORTLIST_SCHEMA).select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    )
    neighbours = top_per_key(scored, ["query_id"], [F.desc("score"), "vec_id"], top_k)
    return neighbours.select("query_id", "vec_id")
