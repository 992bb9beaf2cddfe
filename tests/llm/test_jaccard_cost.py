"""Tests that the Jaccard join shuffles only the shingle sets needed to verify candidate pairs."""

import itertools

import numpy as np

from tenderlens.llm.dedup import jaccard, shingles
from tenderlens.llm.support.batches import mix_hashes
from tests.llm.corpus import make_documents, replace_random_words, generate_text
from tests.support import create_df, to_sorted_tuples

SETS_SCHEMA = "node binary, shingles array<long>, other_prefixes array<array<int>>"


def test_prunes_sets_before_joining_to_candidate_pairs(spark, monkeypatch):
    item_counts = []
    original_with_both_ends = jaccard.with_both_ends

    def count_items(pairs, items, value):
        item_counts.append(items.count())
        return original_with_both_ends(pairs, items, value)

    monkeypatch.setattr(jaccard, "with_both_ends", count_items)
    sets_df = create_df(
        spark, SETS_SCHEMA, [(b"%d" % i, [i // 2], [[1]]) for i in range(1000)]
    )
    pairs_df = create_df(
        spark, "one binary, other binary", [(b"0", b"1"), (b"1", b"2"), (b"8", b"9")]
    )
    verified_df = jaccard._verified(pairs_df, sets_df, jaccard.JaccardJoin())
    assert to_sorted_tuples(verified_df, "one", "other") == [(b"0", b"1"), (b"8", b"9")]
    assert max(item_counts) < 250


def test_skips_verification_for_documents_sharing_only_a_passage(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._verified

    def count_pairs(pairs, sets, join):
        pair_counts.append(pairs.count())
        return original_verified(pairs, sets, join)

    monkeypatch.setattr(jaccard, "_verified", count_pairs)
    rows = [
        (i, f"{generate_text(f'passage {i // 2}', 300)} {generate_text(i, 200)}")
        for i in range(40)
    ]
    rows.append((40, replace_random_words(rows[0][1], 0, 3)))
    groups_df = jaccard.find_near_duplicate_groups(make_documents(spark, rows))
    assert to_sorted_tuples(
        groups_df.filter("doc_id != component_id"), "doc_id", "component_id"
    ) == [(40, 0)]
    assert sum(pair_counts) == 1


def test_deduplicates_buckets_with_identical_members(spark, monkeypatch):
    member_counts = []
    original_link_buckets = jaccard.link_buckets

    def count_members(tables, members, screen, verify):
        member_counts.append(members.count())
        return original_link_buckets(tables, members, screen, verify)

    monkeypatch.setattr(jaccard, "link_buckets", count_members)
    text = generate_text("original", 2000)
    groups_df = jaccard.find_near_duplicate_groups(
        make_documents(spark, [(1, text), (2, replace_random_words(text, 0, 5))])
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == [(1, 1), (2, 1)]
    assert member_counts == [2]


def test_parity_sketches_give_lower_bound_on_symmetric_difference(spark):
    rows = []
    for n_shared, n_left_only, n_right_only in itertools.product(
        [0, 1, 2, 31, 32, 63, 500], repeat=3
    ):
        universe = mix_hashes(
            np.arange(n_shared + n_left_only + n_right_only, dtype=np.uint64), n_shared
        )
        shingle_sets = universe[: n_left_only + n_shared], universe[n_left_only:]
        rows.append(
            (
                n_left_only + n_right_only,
                *(shingles.parity_sketch(hashes).tolist() for hashes in shingle_sets),
            )
        )
    pairs_df = create_df(spark, "apart long, one array<long>, other array<long>", rows)
    bounds_df = pairs_df.select(
        "apart", jaccard._symmetric_difference_lower_bound(pairs_df.one, pairs_df.other)
    )
    for difference_size, lower_bound in to_sorted_tuples(bounds_df):
        assert difference_size % 2 <= lower_bound <= difference_size
