"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including any extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.dedup.jaccard import drop_near_duplicates
from tenderlens.llm.dedup.lines import drop_repeated_lines
from tenderlens.llm.pii.spans import redact_pii
from tenderlens.llm.quality import filter_quality_documents
from tenderlens.llm.queries import PACKING_TOKENIZER, read_corpus_table
from tenderlens.llm.support.documents import get_unused_column_name
from tenderlens.llm.tokens.ids import resolve_vocabulary_path
from tenderlens.llm.tokens.packing import pack_documents
from tenderlens.workspace import IntermediateTables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a document or source quality rule, or have null or empty text."""
    return filter_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left blank as a result.

    Documents whose text was already null or blank are retained, as are duplicate rows.
    """
    dropped_count_col = get_unused_column_name(docs, "n_lines_dropped")
    deduplicated = drop_repeated_lines(docs, count_as=dropped_count_col)
    return deduplicated.filter(
        (F.col(dropped_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(dropped_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Documents with null text or no words are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every row's chunks with their ids and sequence positions. Null text counts as empty."""
    return pack_documents(docs, resolve_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with IntermediateTables(spark) as tables:
        for _, stage in cleaning_stages:
            docs = tables.store(stage(spark, docs, sf_dir))
        return tables.keep(final_stage(spark, docs, sf_dir))
