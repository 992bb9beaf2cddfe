"""Queries that run each operator on its full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.chat.formatting import format_conversations, extract_loss_text
from tenderlens.llm.chat.parts import with_text_parts
from tenderlens.llm.chat.template import ChatTemplate
from tenderlens.llm.dedup.jaccard import find_near_duplicate_groups
from tenderlens.llm.dedup.lines import drop_repeated_lines
from tenderlens.llm.html.extraction import extract_main_text
from tenderlens.llm.pii.spans import PiiPolicy, find_pii
from tenderlens.llm.quality import evaluate_document_quality
from tenderlens.llm.search.neighbours import NeighbourIndex
from tenderlens.llm.tokens.bpe import encode_documents, read_ranks
from tenderlens.llm.tokens.ids import ID_BYTES, resolve_vocabulary_path
from tenderlens.llm.tokens.packing import pack_documents
from tenderlens.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, create_rule_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
QUERY_ID_STRIDE = 20

URL_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)

# DuckDB SQL equivalent of ``url_verdicts`` that compares every URL against every rule.
URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def chat_digests(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format plain-text messages, parse the turns and loss text back out, and return their digests.

    Each digest covers a whole conversation, so its sections are concatenated in the final step.
    """
    formatted = format_conversations(with_text_parts(messages), template)
    parsed = formatted.withColumn("turns", template.read_turns("text"))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    section = F.struct(
        F.isnull("section"),
        "section",
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(template).alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(section)).alias("sections"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    loss_text = F.array_join("sections.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("sections.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and source host verdict."""
    return evaluate_document_quality(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule from ``URL_RULES``."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents, resolve_vocabulary_path(PACKING_TOKENIZER), with_ids=False
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    policy = PiiPolicy()

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_pii(read_corpus_table(spark, data_dir, "documents"), policy).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in policy.base_kinds
        ],
        F.sha2(format_spans(filter_spans(*policy.base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ranks = read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))
    return encode_documents(documents, ranks, round_trip=True).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings for every twentieth id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return NeighbourIndex.build(embeddings).search(queries)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard similarity >= 0.75)."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
