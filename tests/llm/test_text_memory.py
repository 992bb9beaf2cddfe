"""Tests that tasks process text in small batches to limit memory use. All texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import filter_by_quality, remove_repeated_lines
from tenderlens.llm.dedup import line_candidates
from tenderlens.llm.dedup.lines import drop_repeated_lines
from tenderlens.llm.support import batches
from tests.llm.corpus import generate_text
from tests.support import create_df, to_sorted_tuples

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
TEXT = generate_text("text", 1500)


@pytest.fixture
def copies(spark):
    """Return 10 MB of duplicate texts in one partition, in a session with no batch size set."""
    rows = [(doc_id, TEXT) for doc_id in range(1000)]
    session = spark.newSession()
    return create_df(session, "doc_id long, text string", rows).coalesce(1)


@pytest.fixture
def sent(spark, monkeypatch):
    """Return accumulators of bytes sent to Python workers, in total and in batches over 2 MB."""
    total_bytes, oversized_bytes = (spark.sparkContext.accumulator(0) for _ in range(2))
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_bytes.add(batch.nbytes * (batch.nbytes > 2e6))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batch_iter: func(map(record_batch_size, batch_iter)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return total_bytes, oversized_bytes


def test_line_deduplication_limits_arrow_batch_size(copies, sent):
    deduplicated_df = drop_repeated_lines(copies)
    total_bytes, oversized_bytes = sent
    assert total_bytes.value > 20e6
    assert oversized_bytes.value == 0
    assert to_sorted_tuples(deduplicated_df.filter("text != ''")) == [(0, TEXT, 0)]
    assert deduplicated_df.count() == 1000


def test_first_two_cleaning_stages_limit_arrow_batch_size(copies, sent):
    session = copies.sparkSession
    filtered_df = filter_by_quality(
        session, copies.withColumn("source", F.lit("site")), ""
    )
    total_bytes, oversized_bytes = sent
    assert total_bytes.value > 10e6
    assert oversized_bytes.value == 0
    deduplicated_df = remove_repeated_lines(session, filtered_df, "")
    assert total_bytes.value > 30e6
    assert oversized_bytes.value == 0
    assert to_sorted_tuples(deduplicated_df) == [(0, TEXT, "site")]


def test_small_batches_are_merged_before_ngram_partitioning(monkeypatch):
    monkeypatch.setattr(line_candidates, "BATCH_BYTES", 10_000)
    texts = [letter * 1000 for letter in "abcdefghijklmnopqrstuvwxy"]
    merged_batches = list(
        line_candidates._rebatch_normalised_texts(
            pa.record_batch({"text": [text]}) for text in texts
        )
    )
    assert list(map(len, merged_batches)) == [10, 10, 5]
    assert [text.decode() for batch in merged_batches for text in batch] == texts


def test_small_batches_preserves_explicit_size_and_restores_config(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")

    def get_batch_sizes():
        return [
            session.conf.get(key, None)
            for key in (ARROW_BATCH_BYTES_KEY, READER_BATCH_SIZE_KEY)
        ]

    with pytest.raises(KeyError), batches.small_batches(session):
        assert get_batch_sizes() == ["32m", "256"]
        raise KeyError
    assert get_batch_sizes() == ["32m", None]
