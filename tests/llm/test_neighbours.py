"""Tests for approximate nearest neighbour search against a brute-force reference."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from tenderlens.llm import queries
from tenderlens.llm.search.hashing import HashTables, lift_queries, lift_rows
from tenderlens.llm.search.neighbours import NeighbourIndex, SearchOptions
from tests.llm.corpus import sample_rows, with_clashing_columns
from tests.support import create_df, to_sorted_tuples


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def recall(neighbours_df, vectors, query_ids):
    """Return recall@20, asserting that result ranks, scores and ordering are correct."""
    results, hits = defaultdict(list), 0
    for query_id, *result in to_sorted_tuples(neighbours_df):
        results[query_id].append(result)
    assert sorted(results) == list(query_ids)
    for query_id, result in results.items():
        ranks, ids, scores = zip(*result)
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        assert ranks == tuple(range(1, 21)) and len(set(ids) - {query_id}) == 20
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert result == sorted(result, key=lambda row: (-row[2], row[1]))
        exact_scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:20]))
    return hits / (20 * len(results))


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    neighbours_df = queries.nearest_embeddings(spark, sample_dir)
    assert recall(neighbours_df, vectors, range(0, len(rows), 20)) >= 0.9


def test_recall_with_varying_norms_and_skewed_buckets(skew_spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 24))[rng.integers(0, 60, 6000)]
    vectors = centres + 0.15 * rng.standard_normal((6000, 24))
    vectors *= rng.uniform(0.8, 1, (6000, 1))
    vectors[::3] = vectors[0] + 1e-3 * rng.standard_normal((2000, 24))
    vectors[1::9] = vectors[1]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = create_embeddings_df(skew_spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(embeddings_df, SearchOptions(cell_rows=500))
    assert (
        recall(
            index.search(embeddings_df.filter("vec_id % 50 = 0")),
            vectors,
            range(0, 6000, 50),
        )
        >= 0.9
    )

    layout = index.layout
    buckets = layout.tables.buckets(lift_rows(vectors, layout.largest_norm))
    probes = layout.tables.probes(lift_queries(vectors[2::90]), layout.probes)
    assert np.mean([np.isin(buckets, keys).any(axis=1).mean() for keys in probes]) < 0.5


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (1, [-2.0]),
        (None, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)]
    )
    assert to_sorted_tuples(
        NeighbourIndex.build(embeddings_df).search(embeddings_df)
    ) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert NeighbourIndex.build(embeddings_df).search(embeddings_df).isEmpty()


def test_probes_are_ordered_by_bucket_distance():
    tables = HashTables.draw(
        tables=1, hashes=5, dimension=4, width=1.0, probes=40, seed=1
    )
    point = np.array([0.3, -0.2, 0.9, 0.1])
    projection = tables.directions[0] @ point + tables.shifts[0]
    nearby_buckets = [
        np.floor(projection) + offset
        for offset in itertools.product((0, -1, 1), repeat=5)
    ]
    nearby_buckets.sort(
        key=lambda slots: np.square(
            projection - projection.clip(slots, slots + 1)
        ).sum()
    )
    keys = (np.array(nearby_buckets[:40], np.int64) * tables.factors).sum(
        axis=1
    ) + tables.salts
    assert tables.probes(point[None]).tolist() == [keys.tolist()]
    assert tables.buckets(point[None])[0, 0] == keys[0]
