"""Tests that line deduplication keeps n-grams in a packed representation without losing any."""

from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tenderlens.llm.dedup import line_candidates
from tenderlens.llm.dedup.line_candidates import (
    HOT_GRAM_THRESHOLD,
    FuzzyLineConfig,
    find_shared_grams,
)
from tenderlens.llm.support import words
from tenderlens.workspace import IntermediateTables
from tests.llm.corpus import replace_random_words, generate_text
from tests.llm.test_lines import LEVELS, extract_ngrams
from tests.support import create_df


def test_shared_grams_have_one_row_per_distinct_line_with_exact_counts(spark):
    cluster_lines = [
        replace_random_words(generate_text("crowd", 40), seed, 2)
        for seed in range(5 * HOT_GRAM_THRESHOLD)
    ]
    lines = [
        *cluster_lines,
        *(
            replace_random_words(generate_text(seed % 20, 60), seed, 4)
            for seed in range(100)
        ),
        generate_text("alone", 30),
    ]
    prefixes = [extract_ngrams(line) for line in lines]
    gram_counts = Counter(gram for prefix in prefixes for gram in prefix)

    def compute_expected_counts(prefix):
        rare_shared_grams = [
            gram for gram in prefix if 1 < gram_counts[gram] <= HOT_GRAM_THRESHOLD
        ]
        n_hot_grams = sum(gram_counts[gram] > HOT_GRAM_THRESHOLD for gram in prefix)
        buckets = {
            tuple(gram in other_prefix for other_prefix in prefixes)
            for gram in rare_shared_grams
        }
        return len(rare_shared_grams) + n_hot_grams, n_hot_grams, len(buckets)

    lines_with_duplicates = [*lines, *lines[len(cluster_lines) :]]
    texts_df = create_df(
        spark, "text string", [(line,) for line in lines_with_duplicates]
    ).repartition(3)
    actual = find_shared_grams(
        texts_df, 0, spark.sparkContext.broadcast(LEVELS), FuzzyLineConfig()
    ).collect()
    assert len(actual) == len(lines) - 1
    expected = sorted(map(compute_expected_counts, prefixes[:-1]))
    assert (
        sorted((row.evidence, row.in_crowds, len(row.buckets)) for row in actual)
        == expected
    )


@given(st.lists(st.integers(0, 12), max_size=200), st.integers(1, 9))
def test_caps_occurrences_per_gram(values, max_occurrences):
    hashes = np.array(values, np.uint64)
    retained = np.delete(
        hashes, line_candidates._find_excess_gram_indices(max_occurrences, hashes)
    )
    assert Counter(retained.tolist()) == {
        gram: min(n, max_occurrences) for gram, n in Counter(values).items()
    }


def test_hash_words_by_line_matches_hashing_split_lines():
    def split_hashes_by_line(batches):
        return [
            hashes[start:end].tolist()
            for hashes, offsets in batches
            for start, end in pairwise(offsets)
        ]

    long_text = generate_text("long", 60_000).encode()
    texts = [
        b"",
        b"\n",
        b"a\r\n\nb c",
        long_text,
        long_text.replace(b" a", b"\n"),
        b"x" * 99 + b"\n",
    ]
    lines = [line for text in texts for line in text.split(b"\n")]
    assert split_hashes_by_line(
        words.hash_words_by_line(texts)
    ) == split_hashes_by_line(words.hash_words(lines))


def test_restores_hash_join_config_after_store(spark):
    config_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    original_value = spark.conf.get(config_key)
    with IntermediateTables(spark, hash_joins=True) as tables:
        assert tables.store(spark.range(9).join(spark.range(4), "id")).count() == 4
        assert spark.conf.get(config_key) == original_value
