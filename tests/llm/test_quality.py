"""Tests for document quality rules, the empirical prior and host-level blocking."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderlens.llm import queries
from tenderlens.llm.quality import fit_prior, evaluate_document_quality, measure
from tests.llm.corpus import WORD, generate_text, sample_rows, with_clashing_columns
from tests.support import create_df, to_sorted_tuples

SCHEMA = "doc_id long, source string, text string"


def reference_quality_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        sum(
            any(counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
            for i in range(len(words))
        ),
        len(lines),
    )


@given(st.lists(st.sampled_from([*"ab#|é😀\n\r\x0b\x1c\xa0\x85", "a ", "b ", "a b\n"])))
def test_metrics_match_reference_implementation(fragments):
    text = "".join(fragments)
    assert measure(text.encode()) == reference_quality_metrics(text)


@pytest.fixture(scope="module")
def verdicts(spark):
    good_text = generate_text("good", 50)
    repeated_text = generate_text("chorus", 25)
    texts = [
        good_text,
        generate_text("short", 49),
        None,
        "",
        f"{repeated_text} {good_text} {repeated_text}",
        f"{repeated_text} {generate_text('good', 49)} {repeated_text}",
        f"{good_text}#####",
        f"{good_text}######",
        generate_text("long", 200_000),
    ]
    rows = [(i, None, text) for i, text in enumerate(texts)]
    rows += [(100 + i, "https://WWW.Spam.example:8080/a", "buy") for i in range(60)]
    rows += [(20, "spam.example", good_text), (21, "tiny.example", good_text)]
    rows += [
        (22, "tiny.example", "x"),
        (22, "tiny.example", "x"),
        (None, "fine0.example", good_text),
    ]
    rows += [
        (200 + i, f"fine{i % 8}.example", good_text if i % 9 else "x")
        for i in range(400)
    ]
    results = evaluate_document_quality(
        with_clashing_columns(create_df(spark, SCHEMA, rows))
    ).collect()
    assert len(results) == len(rows)
    return {row.doc_id: row for row in results}


def test_quality_rule_thresholds(verdicts):
    assert [
        (verdicts[doc_id].failed_rules, verdicts[doc_id].base_failed)
        for doc_id in range(9)
    ] == [
        ("", False),
        *[("too_short", True)] * 3,
        ("", False),
        ("repetitive", True),
        ("", False),
        ("symbols", False),
        ("", False),
    ]
    assert verdicts[8].n_words == 200_000 and verdicts[2].n_words == 0


def test_documents_without_host_use_document_rules_only(verdicts):
    assert [doc_id for doc_id in range(9) if verdicts[doc_id].kept] == [0, 4, 6, 8]
    assert verdicts[0].host_failure_rate is None and verdicts[None].kept


def test_drops_passing_document_from_blocked_host(verdicts):
    assert (
        verdicts[20].failed_rules == ""
        and verdicts[20].host_blocked
        and not verdicts[20].kept
    )


def test_small_host_failure_rate_shrinks_towards_prior(verdicts):
    assert verdicts[21].kept and 0.25 < verdicts[21].host_failure_rate < 0.5


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 400, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(8, 32, len(doc_counts)))
    prior = fit_prior(
        create_df(spark, "documents long, failed long", zip(doc_counts, failure_counts))
    )
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(40, 0.15)


@pytest.mark.parametrize("hosts", [[], [(5, 2)], [(1, 0), (1, 1)], [(9, 0), (7, 0)]])
def test_prior_is_weak_for_uninformative_host_counts(spark, hosts):
    assert (
        fit_prior(create_df(spark, "documents long, failed long", hosts)).strength == 10
    )


def test_sample_verdicts_match_labels(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    matches = [
        kept == labels[doc_id]
        for doc_id, kept in to_sorted_tuples(verdicts_df, "doc_id", "kept")
        if doc_id in labels
    ]
    assert np.mean(matches) > 0.99
