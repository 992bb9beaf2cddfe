"""Tests that in-task prefiltering limits candidate pairs in hot buckets without missing matches."""

import itertools
import random

import numpy as np
import pytest

from tenderlens.llm.dedup import linking, proposals
from tenderlens.llm.dedup.line_text import compute_line_signatures
from tenderlens.llm.dedup.lines import _passes_signature_filter, drop_repeated_lines
from tenderlens.workspace import IntermediateTables
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    generate_text,
    reference_connected_components,
)
from tests.support import create_df, to_sorted_tuples

MEMBERS_SCHEMA = "bucket long, size long, node long, traits struct<kind: long>"


def test_candidate_pair_count_is_linear_for_near_duplicate_lines(spark, monkeypatch):
    num_lines = 1500
    base_line = generate_text("crowd", 100)
    pair_counts = []
    original_store = IntermediateTables.store

    def store_and_count_pairs(tables, df):
        stored_df = original_store(tables, df)
        if "other" in stored_df.columns:
            pair_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(IntermediateTables, "store", store_and_count_pairs)
    rows = [
        (i, replace_random_words(base_line, i, 1 + i % 20)) for i in range(num_lines)
    ]
    drop_repeated_lines(make_documents(spark, rows))
    assert 0 < max(pair_counts) < 20 * num_lines


@pytest.mark.parametrize("probes", [3, 512])
def test_tiling_and_rejected_pairs_preserve_connected_components(
    spark, monkeypatch, probes
):
    monkeypatch.setattr(linking, "FIRST_PROBES", probes)
    monkeypatch.setattr(proposals, "MEMBERS_PER_TILE", 16)
    nodes = range(-20, 25)
    candidate_pairs = [
        (a, b) for a, b in itertools.combinations(nodes, 2) if (a - b) % 3 == 0
    ]
    edges = random.Random(probes).sample(candidate_pairs, 25)
    accepted_pairs = create_df(spark, "one long, other long", [*edges, (0, 1)])
    members = create_df(
        spark, MEMBERS_SCHEMA, [(1, len(nodes), node, (node % 3,)) for node in nodes]
    )

    def verify_pairs(pairs):
        return pairs.join(accepted_pairs, ["one", "other"])

    with IntermediateTables(spark) as tables:
        components = linking.link_hot_buckets(
            tables, members, lambda a, b: a[:, 0] == b[:, 0], verify_pairs
        )
        roots = dict(to_sorted_tuples(components))
    assert {
        node: roots.get(node, node) for node in nodes
    } == reference_connected_components(nodes, edges)


def test_signature_filter_accepts_lines_at_threshold_and_rejects_unrelated_lines():
    lines = [generate_text(seed, 50) for seed in range(500)]
    signatures = compute_line_signatures([line.encode() for line in lines], 8)
    edited_signatures = compute_line_signatures(
        [replace_random_words(line, line, 10).encode() for line in lines], 8
    )
    assert _passes_signature_filter(signatures, edited_signatures, 80).all()
    assert not _passes_signature_filter(
        signatures, np.roll(edited_signatures, 1, axis=0), 80
    ).any()
