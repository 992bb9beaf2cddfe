"""Collusion indicators for pairs and groups of vendors that repeatedly bid together.

A bid with ``n`` vendors yields ``O(n^2)`` pairs, so no report expands every bid into pairs. Large
bids are still counted: they are probed for the candidate pairs generated from smaller ones.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.bids import (
    BUYER_KEY,
    bids,
    aggregate_bid_vendors,
    has_buyer,
    get_named_offers,
)
from tenderlens.scale.components import connected_components
from tenderlens.scale.groups import hash_prefilter, lookup, tiled_join
from tenderlens.scale.overlap import find_overlapping_sets
from tenderlens.workspace import materialize

# A bid is crowded if ties produce more (first place, second place) vendor pairs than this.
CROWDED_BID_THRESHOLD = 1024

_PAIR_KEY = ["vendor_a", "vendor_b"]
_OWNER_TO_VENDOR_COLUMNS = {"owner_a": "vendor_a", "owner_b": "vendor_b"}


def cobidding_pairs(records: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find vendor pairs that share at least ``min_shared`` bids, with their wins in those bids."""
    participation = _get_vendor_participation(records)
    pairs = find_overlapping_sets(participation, min_shared).withColumnsRenamed(
        _OWNER_TO_VENDOR_COLUMNS
    )

    declared_winners = (
        bids(records).select("winner_name", "bid_id").toDF("owner", "element")
    )
    winners = declared_winners.join(
        participation.hint("merge"), ["owner", "element"], "left_semi"
    )
    matchups = lookup(participation, winners.toDF("winner", "element"), ["element"])
    head_to_head = _count_head_to_head(matchups, "winner", "owner")
    return pairs.join(head_to_head, _PAIR_KEY, "left").select(
        *_PAIR_KEY,
        F.col("shared").alias("shared_bids"),
        F.col("size_a").alias("bids_a"),
        F.col("size_b").alias("bids_b"),
        F.col("jaccard").alias("overlap"),
        F.zeroifnull("a_leads").alias("wins_a"),
        F.zeroifnull("b_leads").alias("wins_b"),
    )


def rings(
    records: DataFrame,
    min_shared: int = 3,
    min_overlap: Fraction = Fraction(2, 5),
    *,
    entered: DataFrame | None = None,
) -> DataFrame:
    """Find connected components of co-bidding vendors, each labelled by its smallest vendor name.

    Two vendors are linked if they share at least ``min_shared`` bids with a Jaccard similarity of
    at least ``min_overlap``. ``ring_bids`` counts the bids with two or more ring members.
    Pass a materialized ``aggregate_bid_vendors(records)`` as ``entered`` to avoid recomputing it.
    """
    participation = _get_vendor_participation(records, entered)
    edges = materialize(find_overlapping_sets(participation, min_shared, min_overlap))
    members = connected_components(edges, "owner_a", "owner_b").toDF(
        "owner", "ring_name"
    )
    degrees = edges.select(F.explode(F.array("owner_a", "owner_b")).alias("owner"))
    degrees = degrees.groupBy("owner").agg(F.count("*").alias("tied_vendors"))
    ring_stats = (
        lookup(hash_prefilter(participation, members, ["owner"]), members, ["owner"])
        .groupBy("ring_name", "element")
        .count()
        .groupBy("ring_name")
        .agg(F.count_if(F.col("count") >= 2).alias("ring_bids"))
        .join(
            members.groupBy("ring_name").agg(F.count("*").alias("ring_size")),
            "ring_name",
        )
    )
    return lookup(members.join(degrees, "owner"), ring_stats, ["ring_name"]).select(
        F.col("owner").alias("vendor_name"),
        "ring_name",
        "ring_size",
        "tied_vendors",
        "ring_bids",
    )


def rivals(
    records: DataFrame, min_buyers: int = 5, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find vendor pairs with similar sets of buyers, whether or not they share any bids."""
    offers = get_named_offers(records).filter(has_buyer())
    vendor_buyers = offers.select(
        "vendor_name", F.to_json(F.array(*BUYER_KEY))
    ).distinct()
    vendor_buyers = materialize(vendor_buyers.toDF("owner", "element"))
    pairs = find_overlapping_sets(
        vendor_buyers, min_jaccard=min_similarity, min_size=min_buyers
    )
    return pairs.withColumnsRenamed(_OWNER_TO_VENDOR_COLUMNS).select(
        *_PAIR_KEY,
        F.col("shared").alias("shared_buyers"),
        F.col("jaccard").alias("similarity"),
    )


def rotation_pairs(
    records: DataFrame, crowded_threshold: int = CROWDED_BID_THRESHOLD
) -> DataFrame:
    """Find vendor pairs where each has ranked first while the other ranked second."""
    min_leads = F.least("a_leads", "b_leads")
    max_leads = F.greatest("a_leads", "b_leads")
    pairs = _count_head_to_head(
        _get_leader_follower_pairs(records, crowded_threshold), "leader", "follower"
    )
    return pairs.filter(min_leads > 0).withColumn("balance", min_leads / max_leads)


def _count_head_to_head(
    matchups: DataFrame, leader_col: str, follower_col: str
) -> DataFrame:
    """Count how often each vendor led the other, with the vendors in each pair ordered by name."""
    pair_key = [
        F.least(leader_col, follower_col).alias("vendor_a"),
        F.greatest(leader_col, follower_col).alias("vendor_b"),
    ]
    return matchups.groupBy(pair_key).agg(
        F.count_if(F.col(leader_col) < F.col(follower_col)).alias("a_leads"),
        F.count_if(F.col(leader_col) > F.col(follower_col)).alias("b_leads"),
    )


def _get_leader_follower_pairs(records: DataFrame, crowded_threshold: int) -> DataFrame:
    """Return ``bid_id``, ``leader`` and ``follower`` rows, complete for every rotating pair."""
    top_two = materialize(
        aggregate_bid_vendors(records)
        .filter("is_first or is_second")
        .drop("is_rejected")
    )
    bid_stats = top_two.groupBy("bid_id").agg(
        (F.count_if("is_first").cast("double") * F.count_if("is_second")).alias(
            "combinations"
        ),
        F.count_if("is_second").alias("seconds"),
    )
    crowded_bids = materialize(
        bid_stats.filter(F.col("combinations") > crowded_threshold)
    )
    uncrowded_rows = lookup(top_two, crowded_bids, ["bid_id"], "left_anti")
    uncrowded_pairs = lookup(
        _select_vendors_by_role(uncrowded_rows, "leader"),
        _select_vendors_by_role(uncrowded_rows, "follower"),
        ["bid_id"],
    )
    if crowded_bids.isEmpty():
        return uncrowded_pairs

    # A rotating pair swaps ranks across two bids and is found in the less crowded one. A crowded
    # bid therefore only needs to pair vendors that hold the other rank in a bid at least as crowded.
    crowded_rows = lookup(top_two, crowded_bids, ["bid_id"])
    combinations = F.col("combinations")
    max_combinations = crowded_rows.groupBy("vendor_name").agg(
        F.max(F.when(F.col("is_first"), combinations)).alias("first_up_to"),
        F.max(F.when(F.col("is_second"), combinations)).alias("second_up_to"),
    )
    rows_with_max = lookup(crowded_rows, max_combinations, ["vendor_name"])
    crowded_pairs = tiled_join(
        _select_vendors_by_role(
            rows_with_max.filter(combinations <= F.col("second_up_to")),
            "leader",
            "seconds",
        ),
        _select_vendors_by_role(
            rows_with_max.filter(combinations <= F.col("first_up_to")),
            "follower",
            "seconds",
        ),
        ["bid_id"],
        "seconds",
        "follower",
    )
    observed_pairs = crowded_pairs.drop("seconds").unionByName(uncrowded_pairs)
    candidates = (
        observed_pairs.select("leader", "follower")
        .union(observed_pairs.select("follower", "leader"))
        .distinct()
    )
    probes = lookup(
        candidates, _select_vendors_by_role(crowded_rows, "leader"), ["leader"]
    )
    followers = _select_vendors_by_role(crowded_rows, "follower")
    return uncrowded_pairs.unionByName(
        lookup(probes, followers, ["bid_id", "follower"], "left_semi")
    )


def _select_vendors_by_role(
    bid_vendors: DataFrame, role: str, *columns: str
) -> DataFrame:
    """Select first-ranked vendors as ``leader`` or second-ranked vendors as ``follower``."""
    rank_flag = "is_first" if role == "leader" else "is_second"
    return bid_vendors.filter(rank_flag).select(
        "bid_id", F.col("vendor_name").alias(role), *columns
    )


def _get_vendor_participation(
    records: DataFrame, entered: DataFrame | None = None
) -> DataFrame:
    """Return one row per vendor (``owner``) and bid it entered (``element``)."""
    if entered is None:
        entered = materialize(
            aggregate_bid_vendors(records).select("vendor_name", "bid_id")
        )
    return entered.select("vendor_name", "bid_id").toDF("owner", "element")
