"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderlens.llm.dedup.line_candidates import (
    HOT_GRAM_THRESHOLD,
    FuzzyLineConfig,
    build_gram_postings,
    get_rarest_word_keys,
)
from tenderlens.llm.dedup.line_text import (
    WORD_SLOTS,
    normalise_texts,
    compute_line_signatures,
    is_within_edit_distance,
    word_levels,
)
from tenderlens.llm.dedup.lines import drop_repeated_lines
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    generate_text,
    reference_connected_components,
    words,
)
from tests.support import assert_same_rows, to_sorted_tuples

PARAGRAPH = generate_text("paragraph", 300)
LONG_LINE = generate_text("long", 40_000)
LEVELS = word_levels(2 ** np.random.default_rng(0).integers(0, 30, WORD_SLOTS))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def normalize_lines(text):
    (normalized,) = normalise_texts(pa.array([text]))
    return [b" ".join(line.split()) for line in normalized.split(b"\n")]


def extract_ngrams(line, config=FuzzyLineConfig()):
    return set(build_gram_postings([line.encode()], LEVELS, config)["gram"].tolist())


def apply_random_edits(line, seed, n_edits, vocabulary):
    """Apply `n_edits` random word insertions, deletions or substitutions to the line."""
    rng, tokens = random.Random(seed), line.split()
    for _ in range(n_edits):
        position = rng.randint(0, len(tokens))
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[position : position + n_removed] = rng.choices(vocabulary, k=n_added)
    return " ".join(tokens)


def brute_force_deduplicate_lines(rows):
    occurrences = {}
    for doc_id, text in sorted(rows):
        for line_number, normalized_line in enumerate(normalize_lines(text)):
            occurrences.setdefault(normalized_line, []).append((doc_id, line_number))
    occurrences.pop(b"", None)
    edges = [
        (occurrences[a][0], occurrences[b][0])
        for a, b in itertools.combinations(occurrences, 2)
        if 5 * edit_distance(a.split(), b.split())
        <= max(len(a.split()), len(b.split()))
    ]
    retained = set(
        reference_connected_components(
            [positions[0] for positions in occurrences.values()], edges
        ).values()
    )
    duplicates = {
        position for positions in occurrences.values() for position in positions
    } - retained
    return [
        (
            doc_id,
            [
                line
                for i, line in enumerate(text.split("\n"))
                if (doc_id, i) not in duplicates
            ],
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        (None, "No id here"),
        (1, f"Posted on 2021-03-04\n\n{PARAGRAPH}\n---\nÉté"),
        (
            2,
            f"posted  ON 1999/12/31!\r\n\n---\nown line\n{replace_random_words(PARAGRAPH, 1, 1)}\n“éTÉ”",
        ),
        (3, "twice\nbetween\ntwice\nno id, here"),
        (4, " ".join(reversed(words("paragraph", 300)))),
        (5, None),
        (6, ""),
        (7, PARAGRAPH),
        (8, LONG_LINE),
        (9, f"{replace_random_words(LONG_LINE, 2, 30)}\nlast"),
        (10, "same row\nown line"),
        (10, "same row\nown line"),
        (11, "between\nfirst of two"),
        (11, "second of two\nbetween"),
    ]
    return drop_repeated_lines(make_documents(spark, rows)).cache()


def test_keeps_first_occurrence_of_each_duplicate_group(cases):
    assert to_sorted_tuples(cases, "doc_id", "text", "n_lines_dropped") == [
        (None, "No id here", 0),
        (1, f"Posted on 2021-03-04\n\n{PARAGRAPH}\n---\nÉté", 0),
        (2, "\n---\nown line", 3),
        (3, "twice\nbetween", 2),
        (4, " ".join(reversed(words("paragraph", 300))), 0),
        (5, None, 0),
        (6, "", 0),
        (7, "", 1),
        (8, LONG_LINE, 0),
        (9, "last", 1),
        (10, "same row", 1),
        (10, "same row", 1),
        (11, "first of two", 1),
        (11, "second of two", 1),
    ]


def test_preserves_other_columns(spark, cases):
    assert cases.columns == make_documents(spark, []).columns
    assert to_sorted_tuples(cases.select("dropped", "content", "node").distinct()) == [
        ("extra",) * 3
    ]


def test_matches_brute_force_on_large_near_duplicate_clusters(skew_spark):
    def make_line(seed):
        return replace_random_words(generate_text(seed % 3, 40), seed, seed % 11)

    rows = [
        (i, f"Hot line\n{make_line(i)}\n{generate_text(-i, 9)}\n{make_line(i * 7)}")
        for i in range(300)
    ]
    actual = to_sorted_tuples(
        drop_repeated_lines(make_documents(skew_spark, rows)), "doc_id", "text"
    )
    expected = brute_force_deduplicate_lines(rows)
    assert_same_rows(actual, [(doc_id, "\n".join(lines)) for doc_id, lines in expected])
    distinct_lines = {line for _, text in rows for line in text.split("\n")}
    assert sum(len(lines) for _, lines in expected) < len(distinct_lines) - 30


def test_matches_brute_force_on_lines_sharing_a_passage(spark):
    passage = " the ".join(words("passage", 20))
    rows = [
        (i, f"{generate_text(i, i % 13)} {passage} {generate_text(-i, i % 11)}")
        for i in range(1, 70)
    ]
    actual = to_sorted_tuples(
        drop_repeated_lines(make_documents(spark, rows)), "doc_id", "text"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, "\n".join(lines))
            for doc_id, lines in brute_force_deduplicate_lines(rows)
        ],
    )
    assert 5 < sum(bool(text) for _, text in actual) < len(rows) - 5


@given(
    st.text("abcdef", min_size=1, max_size=90),
    st.text("abcdef", min_size=1, max_size=90),
)
def test_signatures_give_lower_bound_on_unmatched_words(left, right):
    left_signature, right_signature = compute_line_signatures(
        [" ".join(line).encode() for line in (left, right)], 1
    )
    n_unmatched = np.unpackbits(
        (left_signature[1:] & ~right_signature[1:]).view(np.uint8)
    ).sum()
    assert (left_signature[0], right_signature[0]) == (len(left), len(right))
    assert n_unmatched <= (Counter(left) - Counter(right)).total()
    assert n_unmatched + max(len(right) - len(left), 0) <= edit_distance(left, right)


@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(0, 9))
def test_bounded_edit_distance(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_drops_lines_at_edit_threshold_and_keeps_lines_beyond_it(spark):
    rows, expected = [], []
    for length in [*range(1, 41), 100, 333]:
        line = generate_text(length, length)
        max_edits = length // 5
        extended_line = f"{line} {generate_text(-length, length // 4)}"
        near_duplicates = [
            replace_random_words(line, length, max_edits),
            " ".join(line.split()[max_edits:]),
            extended_line,
        ]
        other_line = generate_text(f"other {length}", length)
        dissimilar_lines = f"{other_line}\n{replace_random_words(other_line, other_line, max_edits + 1)}"
        rows.append((length, "\n".join([line, *near_duplicates, dissimilar_lines])))
        expected.append((length, f"{line}\n{dissimilar_lines}"))
    assert (
        to_sorted_tuples(
            drop_repeated_lines(make_documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_matches_brute_force_on_short_lines_with_hot_grams(spark):
    rng = random.Random(3)
    lines = [
        " ".join(rng.choices("abc", k=rng.randint(3, 12)))
        for _ in range(9 * HOT_GRAM_THRESHOLD)
    ]
    rows = list(
        enumerate(["\n".join(lines[HOT_GRAM_THRESHOLD:]), *lines[:HOT_GRAM_THRESHOLD]])
    )
    actual = to_sorted_tuples(
        drop_repeated_lines(make_documents(spark, rows)), "doc_id", "text"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, "\n".join(retained))
            for doc_id, retained in brute_force_deduplicate_lines(rows)
        ],
    )


def test_prefix_depends_only_on_the_line():
    lines = [generate_text(seed, 37 * seed % 700).encode() for seed in range(1100)]
    per_line_postings = [
        build_gram_postings([line], LEVELS, FuzzyLineConfig()) for line in lines
    ]
    assert (
        build_gram_postings(lines * 2, LEVELS, FuzzyLineConfig())
        == np.concatenate(per_line_postings)
    ).all()


@pytest.mark.parametrize(
    ("length", "edits"),
    [
        (5, 1),
        (9, 1),
        (15, 1),
        (25, 1),
        (25, 5),
        (200, 1),
        (100, 5),
        (100, 10),
        (100, 20),
    ],
)
def test_prefixes_overlap_for_near_duplicates_but_not_unrelated_lines(length, edits):
    originals = [generate_text(seed, length) for seed in range(300)]
    assert all(
        extract_ngrams(line) & extract_ngrams(replace_random_words(line, line, edits))
        for line in originals
    )
    assert not any(
        extract_ngrams(left) & extract_ngrams(right)
        for left, right in itertools.pairwise(originals)
    )


@pytest.mark.parametrize("percent", [10, 49, 50, 66, 67, 80, 95])
def test_near_duplicates_meet_min_gram_overlap_and_share_a_rare_word(percent):
    config = FuzzyLineConfig(percent)
    rng = random.Random(percent)
    for seed in range(400):
        vocabulary = words(seed, rng.choice([1, 3, 200]))
        length = rng.randint(1, 45)
        original = " ".join(rng.choices(vocabulary, k=length))
        edited = apply_random_edits(
            original, seed, length * (100 - percent) // 100 + seed % 2, vocabulary
        )
        lengths = np.array([length, len(edited.split())])
        if (
            0
            < 100 * edit_distance(original.split(), edited.split())
            <= lengths.max() * (100 - percent)
        ):
            assert (
                len(extract_ngrams(original, config) & extract_ngrams(edited, config))
                >= config.evidence(lengths).min()
            )
            original_keys, edited_keys = get_rarest_word_keys(
                [original.encode(), edited.encode()], LEVELS, config
            ).to_pylist()
            assert set(original_keys) & set(edited_keys)


def test_drops_near_duplicates_in_cjk_text(spark):
    line, other_line = (
        "".join(map(chr, range(start, start + 60))) for start in (0x4E00, 0x5E00)
    )
    rows = [(1, line), (2, f"{line[:30]}の{line[31:]}。\n{other_line}")]
    deduplicated_df = drop_repeated_lines(make_documents(spark, rows))
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, line),
        (2, other_line),
    ]
