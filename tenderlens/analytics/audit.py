"""Audit worklists: bids that raise a red flag, and bids with no recorded winner."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.analytics import awards, collusion, prices
from tenderlens.functions.prices import valid_price_or_null
from tenderlens.functions.text import is_rejected, null_to_empty, remove_whitespace
from tenderlens.operators.bids import BUYER_KEY, bids
from tenderlens.operators.cleaning import filter_with_bid_id, normalise
from tenderlens.scale.groups import hash_prefilter, find_hot_keys, lookup
from tenderlens.scale.parallel import run_concurrently
from tenderlens.scale.sequences import OrderedGroups
from tenderlens.schemas import FIRST_RANK
from tenderlens.workspace import materialize

_AWARD_KEY = (*BUYER_KEY, "winner_name")


def audit_list(records: DataFrame) -> DataFrame:
    """Return every red-flagged bid, ranked within its ministry by flag count and then price."""
    # Grouping by bid and vendor shuffles nearly every record, so the checks share one result.
    bid_vendors = materialize(prices.quoted_entries(records))
    tenders = materialize(_get_bids_with_vendor_counts(records, bid_vendors))
    checks = {
        "single_bidder": lambda: tenders.filter("named_vendors = 1"),
        "passed_over": lambda: prices.passed_over(records).filter("NOT was_rejected"),
        "identical_quotes": lambda: prices.quote_spread(
            records, entered=bid_vendors
        ).filter("identical_quotes > 0"),
        "overpriced": lambda: prices.unit_price_outliers(records).filter(
            "is_outlier AND unit_price > median_unit_price"
        ),
        "favoured_winner": lambda: _find_favoured_winner_bids(records, tenders),
        "split_purchase": lambda: awards.bids_in_bursts(records),
        "ring": lambda: _find_ring_bids(records, bid_vendors),
    }
    results = run_concurrently(records.sparkSession, *checks.values())
    flag_dfs = [
        df.select("bid_id", F.lit(flag).alias("flag"))
        for flag, df in zip(checks, results)
    ]
    raised_flags = F.array(
        *[F.when(F.bool_or(F.col("flag") == flag), flag) for flag in checks]
    )
    flagged_bids = (
        reduce(lambda acc, df: acc.union(df), flag_dfs)
        .groupBy("bid_id")
        .agg(F.array_compact(raised_flags).alias("flags"))
        .join(tenders.select("bid_id", "ministry", "winner_price"), "bid_id")
    )
    priority = F.struct(
        -F.size("flags"), F.isnull("winner_price"), -F.col("winner_price")
    )
    ordered = OrderedGroups.of(
        flagged_bids.withColumn("priority", priority),
        ["ministry"],
        ["priority", "bid_id"],
    )
    return ordered.with_position("place").rows.select(
        "bid_id",
        "ministry",
        F.col("place").cast("int"),
        F.size("flags").alias("flag_count"),
        F.array_join("flags", "; ").alias("red_flags"),
        "winner_price",
    )


def missing_winners(records: DataFrame) -> DataFrame:
    """Return bids without an L1, with the ``cause`` and any winner inferred from rank or price."""
    rank = F.replace(F.upper(remove_whitespace("vendor_rank")), F.lit("-"))
    price = F.col("vendor_price")
    rejected = is_rejected("status_flag")
    offer = F.struct("record_id", "vendor_name", "vendor_price")
    is_valid_quote = ~rejected & valid_price_or_null(price).isNotNull()
    cause = (
        F.when(F.isnotnull("misspelt"), "rank_misspelt")
        .when(F.col("all_rejected"), "all_rejected")
        .when(F.isnull("cheapest"), "no_prices")
        .otherwise("not_ranked")
    )
    likely_winner = F.coalesce("misspelt", "cheapest")
    matches_first_rank = rank.rlike(f"^{FIRST_RANK}(?![0-9])")
    return (
        normalise(filter_with_bid_id(records), only=("vendor_name", "vendor_price"))
        .groupBy("bid_id")
        .agg(
            F.bool_or(F.col("vendor_rank").eqNullSafe(FIRST_RANK)).alias("has_first"),
            F.bool_and(rejected).alias("all_rejected"),
            F.min_by(offer, F.when(matches_first_rank, F.col("record_id"))).alias(
                "misspelt"
            ),
            F.min_by(offer, F.when(is_valid_quote, F.struct(price, "record_id"))).alias(
                "cheapest"
            ),
        )
        .filter(~F.col("has_first"))
        .select(
            "bid_id",
            cause.alias("cause"),
            likely_winner["record_id"].alias("likely_record_id"),
            likely_winner["vendor_name"].alias("likely_winner"),
            likely_winner["vendor_price"].alias("likely_price"),
        )
    )


def _get_bids_with_vendor_counts(
    records: DataFrame, bid_vendors: DataFrame
) -> DataFrame:
    """Return each bid's ministry and award, with ``named_vendors`` counted from ``bid_vendors``."""
    vendor_counts = bid_vendors.groupBy("bid_id").agg(
        F.count("*").alias("named_vendors")
    )
    return (
        bids(records)
        .select(
            "bid_id",
            null_to_empty("ministry").alias("ministry"),
            "winner_price",
            *_AWARD_KEY,
        )
        .join(vendor_counts, "bid_id", "left")
        .fillna({"named_vendors": 0})
    )


def _find_favoured_winner_bids(records: DataFrame, tenders: DataFrame) -> DataFrame:
    favoured = materialize(
        awards.favoured_winners(records, tenders=tenders).select(*_AWARD_KEY)
    )
    candidates = hash_prefilter(tenders, favoured, _AWARD_KEY)
    return lookup(
        candidates,
        favoured,
        _AWARD_KEY,
        "left_semi",
        find_hot_keys(candidates, _AWARD_KEY),
    )


def _find_ring_bids(records: DataFrame, bid_vendors: DataFrame) -> DataFrame:
    rings = collusion.rings(records, entered=bid_vendors)
    members = materialize(rings.select("vendor_name", "ring_name"))
    member_bids = lookup(
        hash_prefilter(bid_vendors, members, ["vendor_name"]), members, ["vendor_name"]
    )
    return member_bids.groupBy("bid_id", "ring_name").count().filter("count >= 2")
