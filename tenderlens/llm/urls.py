"""URL allowlists and blocklists, matched by hashes of host-suffix and path-prefix expressions.

Each URL is expanded into every host suffix and path prefix that could match a rule. Matching is
then an equi-join on a short prefix of the expressions' digests, regardless of the number of rules.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.support.expressions import coalesce_empty
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.workspace import materialize_as_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by ``classify_urls``."""
    schema = pa.schema([(name, pa.string()) for name in UrlRule._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` per input row.

    ``rules`` has the columns of ``UrlRule`` and may be of any size. The host is the text after the
    first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; the path extends to ``?`` or
    ``#``. Both are empty if the URL is null or lacks ``://``. The longest matching rule applies,
    with ties going to ``block`` and then to the longer host. Unmatched URLs get ``default``.

    Rules without a host or verdict are ignored, a null path is treated as empty, and duplicate
    rules have no effect. URLs are not truncated, duplicate rows and null ids are preserved, extra
    columns are ignored, and empty input produces empty output.
    """
    rules = _prepare_rules(rules, prefix_bytes)
    # Safe to collect: the size of both lists is bounded by the length of the longest rule.
    label_counts, path_lengths = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    url = coalesce_empty("url")
    parsed = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    # Deduplicate on host and path (up to the longest rule path) so each key is expanded once.
    site_key = ["host", "path_head"]
    keyed = parsed.withColumn(
        "path_head", F.left("path", F.lit(max(path_lengths, default=0)))
    )
    sites = materialize_as_table(keyed.groupBy(*site_key).count())
    expressions = _build_lookup_expressions(
        sites, label_counts, path_lengths, prefix_bytes
    )
    candidates = lookup(
        expressions, rules, ["prefix"], hot=find_hot_keys(expressions, ["prefix"])
    )
    best_matches = materialize_as_table(
        candidates.filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(*site_key)
        .agg(F.max("precedence").alias("winner"))
    )
    return lookup(
        keyed, best_matches, site_key, "left", find_hot_keys(sites, site_key, "count")
    ).select(
        *parsed.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column | str) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    # "?" is an unambiguous separator because it cannot occur in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii("host")
    path = coalesce_empty("path")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return rules.filter((F.col("host") != "") & F.isnotnull("verdict")).select(
        F.substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("path_length"),
        precedence.alias("precedence"),
    )


def _build_lookup_expressions(
    sites: DataFrame,
    label_counts: list[int],
    path_lengths: list[int],
    prefix_bytes: int,
) -> DataFrame:
    """Return the ``digest`` and its ``prefix`` for each site's (host suffix, path prefix) pairs."""

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("suffix_labels")
    )
    return (
        sites.withColumn(
            "suffix_labels", explode_sizes(label_counts, _count_host_labels("host"))
        )
        .withColumn("prefix_length", explode_sizes(path_lengths, F.length("path_head")))
        .withColumn("digest", _digest(suffix, F.left("path_head", "prefix_length")))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
        .select("host", "path_head", "digest", "prefix")
    )
