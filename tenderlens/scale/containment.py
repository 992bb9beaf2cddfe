"""Exact substring containment join that avoids all-pairs comparison in large groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.scale.groups import lookup
from tenderlens.workspace import materialize

# Up to this many left-side rows per group, direct comparison is cheaper than a prefix index.
DIRECT_LIMIT = 512

_PREFIX_LENGTH = 8


def either_contains(first: Column, second: Column) -> Column:
    """Return whether either string contains the other."""
    return first.contains(second) | second.contains(first)


def containment_join(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    left_col: str,
    right_col: str,
    direct_limit: int = DIRECT_LIMIT,
) -> DataFrame:
    """Join rows within a group where one non-empty string equals or contains the other.

    Small groups are compared pairwise. Large groups use equi-joins on substrings, which produce
    only true matches but may return duplicate pairs.
    """
    group_sizes = left.groupBy(group_col).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > direct_limit).select(group_col)
    )
    is_match = either_contains(F.col(left_col), F.col(right_col))
    if large_groups.isEmpty():
        return lookup(left, right, [group_col]).filter(is_match)

    direct_matches = lookup(
        lookup(left, large_groups, [group_col], "left_anti"), right, [group_col]
    ).filter(is_match)
    left, right = (
        materialize(lookup(side, large_groups, [group_col], "semi"))
        for side in (left, right)
    )
    left_in_right = _find_substring_matches(left, left_col, right, right_col, group_col)
    right_in_left = _find_substring_matches(right, right_col, left, left_col, group_col)
    return direct_matches.unionByName(left_in_right).unionByName(right_in_left)


def _find_substring_matches(
    patterns: DataFrame,
    pattern_col: str,
    texts: DataFrame,
    text_col: str,
    group_col: str,
) -> DataFrame:
    """Return the row pairs where ``text_col`` contains ``pattern_col`` as a literal substring.

    Patterns are indexed by prefix. At each offset where a text matches a prefix, extract one
    substring per pattern length for that prefix, then join those substrings to the patterns.
    """
    prefix_index = patterns.groupBy(
        group_col, F.left(pattern_col, F.lit(_PREFIX_LENGTH)).alias("_head")
    ).agg(F.collect_set(F.length(pattern_col)).alias("_lengths"))
    prefix_lengths = prefix_index.groupBy(group_col).agg(
        F.collect_set(F.length("_head")).alias("_widths")
    )
    ngrams = (
        lookup(texts, prefix_lengths, [group_col])
        .withColumn("_width", F.explode("_widths"))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), F.length(text_col))))
        .select(
            *texts.columns,
            "_start",
            F.substr(text_col, "_start", "_width").alias("_head")
        )
    )
    candidates = (
        lookup(ngrams, prefix_index, [group_col, "_head"])
        .withColumn("_length", F.explode("_lengths"))
        .select(
            *texts.columns, F.substr(text_col, "_start", "_length").alias(pattern_col)
        )
    )
    return lookup(candidates, patterns, [group_col, pattern_col])
