"""Detection of suspicious award patterns within each buying office."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.prices import sum_valid_prices
from tenderlens.functions.text import is_filled
from tenderlens.operators.bids import BUYER_KEY, bids, has_buyer
from tenderlens.scale.groups import hash_prefilter, find_hot_keys, lookup
from tenderlens.scale.sequences import OrderedGroups
from tenderlens.workspace import materialize

BURST_GAP = timedelta(days=14)

_AWARD_ORDER = ("award_time", "bid_id")
_BURST_PARTITION_KEY = (*BUYER_KEY, "item_category")


def favoured_winners(
    records: DataFrame,
    min_wins: int = 3,
    min_share: float = 0.25,
    *,
    tenders: DataFrame | None = None,
) -> DataFrame:
    """Find vendors that win a large share of a buyer's awards, and count their wins elsewhere.

    Pass a materialized ``bids(records)`` as ``tenders`` to avoid recomputing it.
    """
    tenders = bids(records) if tenders is None else tenders
    win_counts = materialize(
        tenders.filter(has_buyer() & F.col("winner_name").isNotNull())
        .groupBy(*BUYER_KEY, "winner_name")
        .agg(
            F.count("*").alias("wins"),
            F.count_if(F.col("named_vendors") == 1).alias("uncontested_wins"),
        )
    )
    buyer_totals = win_counts.groupBy(*BUYER_KEY).agg(F.sum("wins").alias("awards"))
    winner_totals = win_counts.groupBy("winner_name").agg(
        F.sum("wins").alias("all_wins")
    )
    favoured = (
        lookup(win_counts.filter(F.col("wins") >= min_wins), buyer_totals, BUYER_KEY)
        .withColumn("win_share", F.col("wins") / F.col("awards"))
        .filter(F.col("win_share") >= min_share)
    )
    return lookup(favoured, winner_totals, ["winner_name"]).select(
        *BUYER_KEY,
        "winner_name",
        "wins",
        "awards",
        "win_share",
        "uncontested_wins",
        (F.col("all_wins") - F.col("wins")).alias("wins_elsewhere"),
    )


def winner_streaks(records: DataFrame, min_wins: int = 3) -> DataFrame:
    """Find runs of consecutive dated awards from one buyer to the same vendor."""
    awards = _get_dated_bids(records, "winner_name").filter(
        F.col("winner_name").isNotNull()
    )
    streaks = OrderedGroups.of(awards, BUYER_KEY, _AWARD_ORDER).with_run_number(
        "streak", F.col("winner_name"), lambda previous, current: previous != current
    )
    return (
        streaks.rows.groupBy(*BUYER_KEY, "winner_name", "streak")
        .agg(*_build_run_aggregates("wins"))
        .filter(F.col("wins") >= min_wins)
        .select(
            "first_bid_id", *BUYER_KEY, "winner_name", "wins", "started_at", "ended_at"
        )
    )


def purchase_bursts(
    records: DataFrame, max_gap: timedelta = BURST_GAP, min_bids: int = 3
) -> DataFrame:
    """Sessionize bids by buyer and category into bursts with gaps of at most ``max_gap``.

    A burst may be a single purchase that was split to stay below an approval limit.
    """
    return (
        _assign_burst_ids(records, max_gap, "winner_price")
        .groupBy(*_BURST_PARTITION_KEY, "burst")
        .agg(
            *_build_run_aggregates("bids"),
            sum_valid_prices(F.col("winner_price")).alias("awarded_value"),
        )
        .filter(F.col("bids") >= min_bids)
        .select(
            "first_bid_id",
            *_BURST_PARTITION_KEY,
            "bids",
            "started_at",
            "ended_at",
            "awarded_value",
        )
    )


def bids_in_bursts(
    records: DataFrame, max_gap: timedelta = BURST_GAP, min_bids: int = 3
) -> DataFrame:
    """Return the ``bid_id`` of every bid in a burst reported by ``purchase_bursts``."""
    burst_key = [*_BURST_PARTITION_KEY, "burst"]
    burst_bids = materialize(
        _assign_burst_ids(records, max_gap).select("bid_id", *burst_key)
    )
    large_bursts = materialize(
        burst_bids.groupBy(*burst_key).count().filter(F.col("count") >= min_bids)
    )
    candidates = hash_prefilter(burst_bids, large_bursts, burst_key)
    hot_keys = find_hot_keys(large_bursts, burst_key, "count")
    return lookup(candidates, large_bursts, burst_key, "left_semi", hot_keys).select(
        "bid_id"
    )


def _assign_burst_ids(
    records: DataFrame, max_gap: timedelta, *columns: str
) -> DataFrame:
    purchases = _get_dated_bids(records, "item_category", *columns)
    ordered = OrderedGroups.of(
        purchases.filter(is_filled("item_category")), _BURST_PARTITION_KEY, _AWARD_ORDER
    )
    return ordered.with_run_number(
        "burst",
        F.col("award_time"),
        lambda previous, current: current - previous > F.lit(max_gap),
    ).rows


def _get_dated_bids(records: DataFrame, *columns: str) -> DataFrame:
    dated_bids = bids(records).filter(has_buyer() & F.col("award_time").isNotNull())
    return dated_bids.select(*BUYER_KEY, *_AWARD_ORDER, *columns)


def _build_run_aggregates(count_alias: str) -> list[Column]:
    """Build the aggregates for a run's first bid, bid count, start time and end time."""
    return [
        F.min_by("bid_id", F.struct(*_AWARD_ORDER)).alias("first_bid_id"),
        F.count("*").alias(count_alias),
        F.min("award_time").alias("started_at"),
        F.max("award_time").alias("ended_at"),
    ]
