"""Aggregate raw vendor records to one row per bid, or per bid and vendor.

Both views expose every column that any report needs. Spark prunes the aggregates and input
columns that the caller does not select.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import is_filled, is_valid_name, is_rejected
from tenderlens.operators.cleaning import filter_with_bid_id, normalise
from tenderlens.schemas import (
    BUYER_PLACE_FIELDS,
    FIRST_RANK,
    LISTING_DETAILS,
    SECOND_RANK,
    WINNER_FIELDS,
)

# Office names are not unique, so a buyer's composite key includes the organisation.
BUYER_KEY = ("organisation", "office")

_BID_FIELDS = (*LISTING_DETAILS, *BUYER_PLACE_FIELDS, *WINNER_FIELDS)


def has_buyer() -> Column:
    """Check that both buyer key columns are populated."""
    return is_filled("organisation") & is_filled("office")


def lowest_price_at(rank: str) -> Column:
    """Return an aggregate expression for the lowest price among offers with the given rank."""
    return F.min(F.when(F.col("vendor_rank") == rank, F.col("vendor_price")))


def price_gap(winner_price: Column, runner_up_price: Column) -> Column:
    """Return the runner-up's price minus the winner's, or null if missing or negative."""
    return F.when(runner_up_price >= winner_price, runner_up_price - winner_price)


def bids(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per bid with cleaned listing, buyer and winner fields and offer statistics.

    If a bid was saved twice, its fields come from the first record. ``extra_aggs`` adds aggregates
    over the bid's records, evaluated after vendor names and prices are cleaned.
    """
    detail_cols = [name for name in _BID_FIELDS if name in records.columns]
    offers = normalise(
        filter_with_bid_id(records), only=("vendor_name", "vendor_price")
    )
    offer_aggs = {
        "offers": F.count("*"),
        "lowest_price": F.min("vendor_price"),
        "highest_price": F.max("vendor_price"),
        "l1_price": lowest_price_at(FIRST_RANK),
        "l2_price": lowest_price_at(SECOND_RANK),
        **extra_aggs,
    }
    aggregated = offers.groupBy("bid_id").agg(
        *[F.min_by(name, "record_id").alias(name) for name in detail_cols],
        *[expr.alias(name) for name, expr in offer_aggs.items()],
    )
    # Run the distinct count separately, or every other aggregate would be shuffled once per vendor.
    vendor_counts = offers.groupBy("bid_id").agg(
        F.count_distinct("vendor_name").alias("named_vendors")
    )
    aggregated = aggregated.join(vendor_counts, "bid_id", "left")
    return normalise(aggregated, only=detail_cols).withColumnRenamed(
        "award_date", "award_time"
    )


def get_named_offers(records: DataFrame) -> DataFrame:
    """Keep records with a bid id and a valid vendor name, and clean the vendor name and price."""
    named_offers = filter_with_bid_id(records).filter(is_valid_name("vendor_name"))
    return normalise(named_offers, only=("vendor_name", "vendor_price"))


def aggregate_bid_vendors(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per bid and named vendor, flagging any L1, L2 or rejected offer.

    ``extra_aggs`` adds aggregates over each group, as in ``bids``.
    """
    rank = F.col("vendor_rank")
    return (
        get_named_offers(records)
        .groupBy("bid_id", "vendor_name")
        .agg(
            F.bool_or(rank.eqNullSafe(FIRST_RANK)).alias("is_first"),
            F.bool_or(rank.eqNullSafe(SECOND_RANK)).alias("is_second"),
            F.bool_or(is_rejected("status_flag")).alias("is_rejected"),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )
