"""Exact set-similarity self-join that avoids pairing all owners of a frequent element.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With every set sorted by ascending
element frequency, two sets that share ``k`` elements must share one that is not among the last
``k - 1`` of either. The most frequent elements therefore never generate candidate pairs; they are
used only to verify the candidates generated by rarer elements.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.scale.groups import lookup, tiled_join
from tenderlens.scale.sequences import OrderedGroups
from tenderlens.workspace import materialize


def find_overlapping_sets(
    members: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_size: int = 1,
) -> DataFrame:
    """Find pairs of owners with overlapping sets, given distinct (``owner``, ``element``) rows.

    A pair qualifies if both sets have at least ``min_size`` elements, share at least
    ``min_shared``, and have a Jaccard similarity of at least ``min_jaccard``. Returns ``owner_a``
    < ``owner_b`` with ``shared``, ``size_a``, ``size_b`` and ``jaccard``. ``members`` is read
    several times, so materialize it first.
    """
    # Candidate pairs far outnumber the input rows, so encode owners and elements as numeric ids.
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    sizes = _with_numeric_id(
        sizes.filter(F.col("size") >= max(min_size, min_shared)).dropna()
    )
    pairs = _count_overlaps(_rank_by_rarity(members, sizes), min_shared, min_jaccard)
    for side in "ab":
        owners = sizes.select("number", F.struct("owner", "size"))
        pairs = lookup(pairs, owners.toDF(f"owner_{side}", side), [f"owner_{side}"])
    ordered_pair = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    return pairs.select(
        *[
            ordered_pair[side][name].alias(f"{name}_{side}")
            for name in ("owner", "size")
            for side in ordered_pair
        ],
        "shared",
        "jaccard",
    )


def _with_numeric_id(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("number", F.monotonically_increasing_id()))


def _count_overlaps(
    ranked: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    min_set_overlap = F.greatest(
        F.lit(min_shared), _exact_ceil_product(F.col("size"), min_jaccard)
    )
    ranked = ranked.withColumn("prefix", F.col("size") - min_set_overlap + 1)
    in_prefix = F.col("position") <= F.col("prefix")

    size_a, size_b = F.col("size_a"), F.col("size_b")
    # From shared / (size_a + size_b - shared) >= min_jaccard, solved for shared.
    min_pair_overlap = _exact_ceil_product(
        size_a + size_b, min_jaccard / (1 + min_jaccard)
    )
    min_pair_overlap = F.greatest(F.lit(min_shared), min_pair_overlap)

    # Any overlap beyond the prefixes is in the suffix of the set whose prefix ends at the rarer
    # element, so only that suffix is probed against the other set.
    prefix_ends = ranked.filter(F.col("position") == F.col("prefix")).select(
        "owner", F.struct("owners", "element").alias("prefix_end")
    )
    prefixes = lookup(
        ranked.filter(in_prefix & (F.col("owners") > 1)), prefix_ends, ["owner"]
    )
    a_ends_first = F.col("prefix_end_a") <= F.col("prefix_end_b")
    suffix_length = F.when(a_ends_first, size_a - F.col("prefix_a")).otherwise(
        size_b - F.col("prefix_b")
    )
    max_remaining = F.least(
        suffix_length, size_a - F.col("position_a"), size_b - F.col("position_b")
    )
    pair_cols = ["owner_a", "owner_b", "size_a", "size_b"]
    candidates = (
        tiled_join(
            _suffix_columns(prefixes, "a"),
            _suffix_columns(prefixes, "b"),
            ["element"],
            "owners",
            "owner_b",
        )
        .filter(
            (F.col("owner_a") < F.col("owner_b"))
            & (F.least(size_a, size_b) >= min_pair_overlap)
        )
        .groupBy(*pair_cols, a_ends_first.alias("a_ends_first"))
        .agg(F.count("*").alias("in_prefixes"), F.min(max_remaining).alias("left_over"))
        .filter(F.col("in_prefixes") + F.col("left_over") >= min_pair_overlap)
    )

    def select_by_prefix_end(if_a_first: str, if_b_first: str) -> Column:
        return F.when(F.col("a_ends_first"), F.col(if_a_first)).otherwise(
            F.col(if_b_first)
        )

    probes = lookup(
        candidates.withColumn("owner", select_by_prefix_end("owner_a", "owner_b")),
        ranked.filter(~in_prefix).select("owner", "element"),
        ["owner"],
        "left",
    ).withColumn("owner", select_by_prefix_end("owner_b", "owner_a"))
    memberships = ranked.select("owner", "element", "position").hint("merge")
    shared = F.col("shared")
    return (
        lookup(probes, memberships, ["owner", "element"], "left")
        .groupBy(*pair_cols)
        .agg((F.max("in_prefixes") + F.count("position")).alias("shared"))
        .filter(shared >= min_pair_overlap)
        .withColumn("jaccard", shared / (size_a + size_b - shared))
    )


def _rank_by_rarity(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Encode the sets in ``sizes`` as numeric ids and add ``position``, rarest element first."""
    frequencies = _with_numeric_id(
        members.groupBy("element").agg(F.count("*").alias("owners"))
    )
    encoded = members
    for key, id_table in (("owner", sizes), ("element", frequencies)):
        encoded = (
            lookup(encoded, id_table, [key])
            .withColumn(key, F.col("number"))
            .drop("number")
        )
    ordered = OrderedGroups.of(encoded, ["owner"], ["owners", "element"])
    return materialize(ordered.with_position("position").rows)


def _suffix_columns(prefixes: DataFrame, side: str) -> DataFrame:
    side_cols = ("owner", "size", "position", "prefix", "prefix_end")
    return prefixes.withColumnsRenamed({name: f"{name}_{side}" for name in side_cols})


def _exact_ceil_product(count: Column, ratio: Fraction) -> Column:
    """Return ``ceil(count * ratio)``, using integer arithmetic to avoid floating-point error."""
    scaled = count * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator))
