"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlens.llm import queries
from tenderlens.llm.dedup.jaccard import JaccardJoin, find_near_duplicate_groups
from tenderlens.llm.dedup.linking import link_buckets
from tenderlens.llm.dedup.shingles import GlobalOrders
from tenderlens.llm.support.batches import mix_hashes
from tenderlens.workspace import IntermediateTables
from tests.llm.corpus import (
    WORD,
    make_documents,
    replace_random_words,
    generate_text,
    sample_rows,
    reference_connected_components,
    words,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    tokens = WORD.findall((text or "").translate(ASCII_LOWER))
    starts = range(max(len(tokens) - 4, 1)) if tokens else ()
    return {hash(tuple(tokens[start : start + 5])) for start in starts}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = (
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 175 * len(left & right) >= 75 * (len(left) + len(right))
    )
    components = reference_connected_components(range(len(rows)), edges)
    doc_components = sorted(
        ((row[0], components[i]) for i, row in enumerate(rows) if row[0] is not None)
    )
    min_doc_ids = {component: doc_id for doc_id, component in reversed(doc_components)}
    return [
        (row[0], len(shingle_sets[i]), min_doc_ids.get(components[i]))
        for i, row in enumerate(rows)
    ]


def make_edge_case_corpus():
    chain_words = words("chain", 400)
    boundary_words = words("border", 104)
    long_text = generate_text("long", 60_000)
    cluster_text = generate_text("crowd", 150)
    passage = generate_text("passage", 90)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "one\x0b two\r\n",
            "two one",
        ),
        *("É a b c d", "é a b c d", "a\xa0b", "a b", "x " * 50, "x " * 5),
        *(" ".join(boundary_words[:count]) for count in (104, 79, 59)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            long_text,
            replace_random_words(long_text, 1, 1500),
            long_text[: len(long_text) // 2] + generate_text("tail", 30_000),
        ),
        *(
            replace_random_words(cluster_text, seed, 1 + seed % 7)
            for seed in range(250)
        ),
        *(f"{passage} {generate_text(seed, 5 + seed)}" for seed in range(60)),
        *[generate_text("copied", 40)] * 150,
    ]
    ids = random.Random(1).sample(range(-100, 5000), len(texts))
    edge_case_id_rows = [
        (None, generate_text("copied", 40)),
        (None, "alone"),
        (7000, "a b"),
        (7000, "one"),
    ]
    return [*zip(ids, texts), *edge_case_id_rows, (7001, "twice"), (7001, "twice")]


def test_groups_match_brute_force_on_edge_cases_and_skewed_data(skew_spark):
    rows = make_edge_case_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents(skew_spark, rows), JaccardJoin(common_shingles=200)
    )
    assert_same_rows(to_sorted_tuples(groups_df), brute_force(rows))


def test_groups_match_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force(sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        to_sorted_tuples(queries.near_duplicates(spark, sample_dir)), expected
    )
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50


@given(
    st.integers(1, 60),
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(0, 4),
    st.randoms(),
)
def test_prefixes_of_similar_sets_overlap_under_every_order(
    n_shared, n_left_only, n_right_only, order, rng
):
    universe = mix_hashes(
        np.arange(n_shared + n_left_only + n_right_only, dtype=np.uint64), 9
    )
    left = np.sort(universe[: n_left_only + n_shared])
    right = np.sort(universe[n_left_only:])
    common_shingles = np.array(
        [shingle for shingle in universe if rng.random() < 0.5], np.uint64
    )
    orders = GlobalOrders(
        common_shingles, np.array([rng.randint(2, 99) for _ in common_shingles])
    )
    if 100 * n_shared >= 75 * len(universe):
        min_overlap = rng.randint(1, n_shared)
        left_prefix, right_prefix = (
            set(orders.prefix(hashes, 75, order, min_overlap))
            for hashes in (left, right)
        )
        assert len(left_prefix & right_prefix) >= min_overlap


def test_links_two_clusters_in_one_bucket_without_comparing_all_pairs(spark):
    size, pair_counts = 4000, []
    members_df = create_df(
        spark,
        "bucket long, size long, node long, rank long, traits long",
        [(1, size, node, node, node % 2 if node else 7) for node in range(size)],
    )

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs

    with IntermediateTables(spark) as tables:
        roots_df = link_buckets(
            tables, members_df, lambda left, right: left == right, verify
        )
        assert to_sorted_tuples(roots_df.groupBy("root").agg(F.count("*"))) == [
            (1, 2000),
            (2, 1999),
        ]
    assert sum(pair_counts) < 64 * size


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        JaccardJoin(orders=1)
