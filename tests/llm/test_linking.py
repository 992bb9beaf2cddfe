"""Tests that linking large buckets takes few comparisons and misses no matches."""

import random

from pyspark.sql import functions as F

from tenderlens.llm.dedup import line_text, linking
from tenderlens.workspace import IntermediateTables
from tests.llm.corpus import reference_connected_components
from tests.llm.test_lines import edit_distance
from tests.support import create_df, to_sorted_tuples

MEMBER_SCHEMA = "bucket long, size long, node long, rank long, traits long"


def test_large_cluster_needs_few_comparisons_when_first_probe_misses(spark):
    size, pair_counts = 1000, []
    rows = [
        (bucket, size, node, node, int(node > 0))
        for bucket in range(6)
        for node in range(size - 7 * bucket)
    ]

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs

    with IntermediateTables(spark) as tables:
        members_df = create_df(spark, MEMBER_SCHEMA, rows)
        roots_df = linking.link_buckets(
            tables, members_df, lambda left, right: left == right, verify
        )
        assert to_sorted_tuples(roots_df.groupBy("root").count()) == [(1, size - 1)]
    assert sum(pair_counts) < 4 * size


def test_verifies_all_pairs_unresolved_after_probing(spark, monkeypatch):
    monkeypatch.setattr(linking, "FEW_PAIRS", 0)
    rng, nodes = random.Random(1), range(60)
    edges = [tuple(sorted(rng.sample(nodes, 2))) for _ in range(45)]

    def verify(pairs):
        return pairs.filter(
            F.expr("100 * one + other").isin([100 * a + b for a, b in edges])
        )

    with IntermediateTables(spark) as tables:
        members_df = create_df(
            spark, MEMBER_SCHEMA, [(1, len(nodes), node, node, 0) for node in nodes]
        )
        roots = dict(
            to_sorted_tuples(
                linking.link_buckets(tables, members_df, lambda *_: F.lit(True), verify)
            )
        )
    assert {
        node: roots.get(node, node) for node in nodes
    } == reference_connected_components(nodes, edges)


def test_edit_distance_across_several_bands(monkeypatch):
    monkeypatch.setattr(line_text, "_BAND_ROWS", 7)
    rng = random.Random(2)
    for _ in range(1000):
        left, right = (rng.choices("abc", k=rng.randint(0, 40)) for _ in range(2))
        distance = edit_distance(left, right)
        assert line_text.is_within_edit_distance(left, right, distance)
        assert not line_text.is_within_edit_distance(left, right, distance - 1)
