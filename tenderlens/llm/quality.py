"""Rule-based quality filtering for documents and their source hosts.

A host is blocked entirely if most of its documents fail. Raw failure rates are noisy for hosts
with few documents, so rates are shrunk towards a beta prior fitted across all hosts.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.support.batches import rebatch_by_bytes, small_batches
from tenderlens.llm.support.documents import content_hash, join_decisions
from tenderlens.llm.support.expressions import coalesce_empty
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.scale.parallel import repartition_small_scan
from tenderlens.workspace import materialize_as_table

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_WINDOW_WORDS = 3
_HOST = r"^(?:[^/]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (10.0, 1000.0)


class QualityMetrics(NamedTuple):
    """Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document rules and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Map the two base rule names to failure conditions on the ``QualityMetrics`` columns."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Map every rule name to its failure condition."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterised by mean and strength (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_document_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``QualityMetrics``, failed rules and the host verdict for each input row.

    A document is ``kept`` if it passes every rule and its host is not blocked. ``host_col`` names
    a column of URLs or host names; case, port and a leading ``www.`` are ignored. A document with
    no host is evaluated on its text alone and has a null ``host_failure_rate``. Null text is
    treated as empty and fails as too short; long texts are not truncated. Duplicate rows are
    counted separately, values equal to a threshold pass, null ids are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(documents, host_col, rules).drop("content")


def filter_quality_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` keeps, with all columns unchanged."""
    rejected = (
        _apply_quality_rules(documents, host_col, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "content")
    )
    return join_decisions(documents, rejected, "left_anti", host_col)


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failed`` counts by the method of moments.

    The overdispersion of the failure rates gives the within-host correlation (Kleinman, 1973),
    which determines the strength. Falls back to the minimum strength if there are too few hosts.
    """
    n_documents = F.col("documents").cast("double")
    n_failed = F.col("failed").cast("double")
    n_hosts, total_documents, total_failed, sum_sq_documents, weighted_sum_sq_rates = (
        host_stats.agg(
            F.count("*"),
            F.sum(n_documents),
            F.sum(n_failed),
            F.sum(n_documents * n_documents),
            F.sum(n_failed * n_failed / n_documents),
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean = total_failed / total_documents if n_hosts else 0.0
    denominator = (
        total_documents - sum_sq_documents / total_documents - (n_hosts - 1)
        if n_hosts
        else 0.0
    )
    if denominator <= 0 or mean in (0.0, 1.0):
        return BetaPrior(mean, min_strength)
    chi_squared = (weighted_sum_sq_rates - total_documents * mean**2) / (
        mean * (1 - mean)
    )
    correlation = (chi_squared - (n_hosts - 1)) / denominator
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def measure(text: bytes) -> QualityMetrics:
    """Compute the quality metrics of a UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(b"".join(words).decode(errors="replace")),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len({start + offset for start in starts for offset in range(_WINDOW_WORDS)})


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        keys = batch.drop_columns("text")
        metric_arrays = map(pa.array, zip(*map(measure, batch["text"].to_pylist())))
        yield pa.record_batch(
            [*keys.columns, *metric_arrays],
            [*keys.column_names, *QualityMetrics._fields],
        )


def _apply_quality_rules(
    documents: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    domain = F.nullif(F.regexp_extract(F.lower(F.trim(host_col)), _HOST, 1), F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"),
        content_hash(host_col).alias("content"),
        domain.alias("host"),
        coalesce_empty("text").cast("binary").alias("text"),
    )
    metrics_ddl = ", ".join(f"{name} long" for name in QualityMetrics._fields)
    schema = f"doc_id long, content long, host string, {metrics_ddl}"
    failure_labels = [
        F.when(condition, name) for name, condition in rules.failures().items()
    ]
    with small_batches(documents.sparkSession):
        document_metrics = materialize_as_table(
            repartition_small_scan(texts)
            .mapInArrow(_measure_batches, schema)
            .withColumn("failed_rules", F.concat_ws(",", *failure_labels))
        )
    passes_rules = F.col("failed_rules") == ""
    host_stats = materialize_as_table(
        document_metrics.groupBy("host").agg(
            F.count("*").alias("documents"), F.count_if(~passes_rules).alias("failed")
        )
    )
    has_host = F.isnotnull("host")
    smoothed_rate = fit_prior(host_stats.filter(has_host)).shrink(
        F.col("failed"), F.col("documents")
    )
    host_verdicts = host_stats.select(
        "host",
        F.when(has_host, smoothed_rate).alias("host_failure_rate"),
        (has_host & (smoothed_rate > rules.max_host_failure_rate)).alias(
            "host_blocked"
        ),
    )
    joined = lookup(
        document_metrics,
        host_verdicts,
        ["host"],
        hot=find_hot_keys(host_stats, ["host"], "documents"),
    )
    *base_metric_cols, n_lines_col = QualityMetrics._fields
    return joined.select(
        "doc_id",
        *base_metric_cols,
        F.greatest(*rules.base_failures().values()).alias("base_failed"),
        (passes_rules & ~F.col("host_blocked")).alias("kept"),
        n_lines_col,
        "failed_rules",
        *host_verdicts.columns,
        "content",
    )
