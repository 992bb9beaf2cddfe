"""Tests for the corpus pipeline stages. The documents and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenderlens.llm.tokens.bpe import read_ranks
from tenderlens.llm.tokens.ids import unpack_ids, resolve_vocabulary_path
from tests.llm.corpus import make_documents, generate_text, words
from tests.support import to_sorted_tuples


def create_corpus_df(spark, rows):
    return make_documents(spark, rows).withColumns(
        {
            "source": F.when(F.col("doc_id") > 2, "site"),
            "n_chars": F.length("text").cast("long"),
        }
    )


def make_wrapped_text(seed, n_words, words_per_line):
    tokens = words(seed, n_words)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {
        doc_id: generate_text(doc_id, 60 + 40 * doc_id) for doc_id in range(10, 20)
    }
    input_docs = clean_docs | {
        1: f"Accept all cookies\n{generate_text(1, 80)}",
        2: f"ACCEPT all cookies!\n{generate_text(2, 80)} jo@mail.example",
        3: "too short",
        4: make_wrapped_text("twin", 200, 10),
        5: make_wrapped_text("twin", 190, 19),
        6: clean_docs[10],
        7: None,
    }
    expected = clean_docs | {
        1: input_docs[1],
        2: f"{generate_text(2, 80)} [EMAIL]",
        4: input_docs[4],
        6: input_docs[6],
    }
    del expected[10]
    create_corpus_df(spark, input_docs.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokens_by_id = {
        rank: token
        for token, rank in read_ranks(
            resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        ).items()
    }
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    ids_by_doc = {}
    for doc_id, _, packed_ids in to_sorted_tuples(pieces_df, "doc_id", "piece", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(unpack_ids(packed_ids))
    assert {
        doc_id: b"".join(map(tokens_by_id.get, ids[:-1])).decode()
        for doc_id, ids in ids_by_doc.items()
    } == expected


GOOD = generate_text("good", 60)
OTHER = generate_text("other", 60)
EDGE_CASE_ROWS = [
    (None, None),
    (None, OTHER),
    (1, None),
    (2, ""),
    *[(3, GOOD)] * 2,
    (3, "x"),
    (4, GOOD),
]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 4, 5, 7]),
        ("line_dedup", [0, 1, 2, 3, 4, 5, 6]),
        ("jaccard_join", [0, 1, 2, 3, 4, 6]),
        ("pii", range(8)),
    ],
)
def test_stages_handle_edge_case_rows(spark, name, kept):
    input_df = create_corpus_df(spark, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, "")
    assert result_df.dtypes == input_df.dtypes
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        create_corpus_df(spark, [EDGE_CASE_ROWS[i] for i in kept])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, name, stage):
    assert stage(spark, create_corpus_df(spark, []), "").isEmpty()
