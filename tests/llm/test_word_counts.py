"""Tests that line deduplication orders n-grams by word counts from the full corpus."""

import pytest

from corpus_pipeline import remove_repeated_lines
from tenderlens.llm.dedup import line_candidates
from tenderlens.llm.dedup.lines import drop_repeated_lines
from tests.llm.corpus import make_documents, generate_text


@pytest.fixture
def counted(monkeypatch):
    totals = []
    word_levels = line_candidates.word_levels

    def spy_word_levels(counts):
        totals.append(counts.sum())
        return word_levels(counts)

    monkeypatch.setattr(line_candidates, "word_levels", spy_word_levels)
    return totals


@pytest.fixture
def five_million_words(spark):
    text = "\n".join([generate_text("line", 100)] * 500)
    return make_documents(spark, [(doc_id, text) for doc_id in range(100)])


def test_counts_every_word_in_large_corpus(five_million_words, counted):
    drop_repeated_lines(five_million_words)
    assert counted == [5_000_000]


def test_pipeline_counts_every_word(spark, five_million_words, counted):
    deduplicated_df = remove_repeated_lines(spark, five_million_words, "")
    assert counted == [5_000_000]
    assert [(row.doc_id, row.text) for row in deduplicated_df.collect()] == [
        (0, generate_text("line", 100))
    ]
