"""Bid competition metrics by category, buyer and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.dates import month_number, month_start, quarter_start
from tenderlens.functions.prices import clean_price, sum_valid_prices
from tenderlens.functions.text import (
    is_filled,
    is_rejected,
    null_to_empty,
    normalise_whitespace,
)
from tenderlens.operators.bids import bids
from tenderlens.operators.cleaning import filter_with_bid_id
from tenderlens.operators.flags import anomaly_rules
from tenderlens.operators.insights import CONTESTED_ABOVE, TOP_PLACES
from tenderlens.scale.groups import top_n, lookup, top_per_key
from tenderlens.schemas import FIRST_RANK

BUYER_LEVELS = ("ministry", "department", "organisation")


def winner_counts(records: DataFrame) -> DataFrame:
    """Count the bids won by each vendor."""
    awards = bids(records).filter(F.col("winner_name").isNotNull())
    return awards.groupBy("winner_name").agg(F.count("*").alias("wins"))


def top_winners(records: DataFrame, limit: int = TOP_PLACES) -> DataFrame:
    """Return the vendors that won the most bids."""
    return top_n(winner_counts(records), "wins", "winner_name", limit)


def category_competition(records: DataFrame) -> DataFrame:
    """Compute bid count and records per bid by category. A bid in two categories counts in both."""
    bid_count = F.count_distinct("bid_id")
    return (
        filter_with_bid_id(records)
        .filter(F.col("item_category").isNotNull())
        .groupBy("item_category")
        .agg(bid_count.alias("bids"), (F.count("*") / bid_count).alias("avg_bidders"))
    )


def top_categories(records: DataFrame, limit: int = TOP_PLACES) -> DataFrame:
    """Return the categories with the most records per bid."""
    return top_n(category_competition(records), "avg_bidders", "item_category", limit)


def buyer_rollup(records: DataFrame) -> DataFrame:
    """Roll up competition and awarded value by buyer hierarchy ``depth``; '*' marks a subtotal."""
    offers = F.col("offers")
    tenders = bids(records).withColumns(
        {level: null_to_empty(level) for level in BUYER_LEVELS}
    )
    totals = tenders.rollup(*BUYER_LEVELS).agg(
        F.count("*").alias("bids"),
        F.avg(offers).alias("avg_bidders"),
        _percent_where(offers == 1).alias("single_bidder_pct"),
        _percent_where(offers > CONTESTED_ABOVE).alias("above_3_bidders_pct"),
        sum_valid_prices(F.col("winner_price")).alias("awarded_value"),
    )
    depth = F.size(F.array_compact(F.array(*BUYER_LEVELS)))
    return totals.select(depth.alias("depth"), "*").fillna("*", subset=BUYER_LEVELS)


def category_trend(records: DataFrame) -> DataFrame:
    """Compute bidders per bid by category and quarter, with a trailing four-quarter average."""
    quarterly_totals = (
        bids(records)
        .filter(is_filled("item_category") & F.col("award_time").isNotNull())
        .groupBy("item_category", quarter_start("award_time").alias("award_quarter"))
        .agg(F.count("*").alias("bids"), F.sum("offers").alias("offers"))
    )
    year_window = Window.partitionBy("item_category").orderBy(
        month_number("award_quarter")
    )
    year_window = year_window.rangeBetween(-9, 0)
    return quarterly_totals.withColumns(
        {
            "avg_bidders": F.col("offers") / F.col("bids"),
            "trailing_bids": F.sum("bids").over(year_window),
            "trailing_avg_bidders": F.sum("offers").over(year_window)
            / F.sum("bids").over(year_window),
        }
    ).drop("offers")


def concentration(records: DataFrame) -> DataFrame:
    """Compute each category's top winner and Herfindahl index (sum of squared win shares)."""
    wins = F.col("count")
    total_awards = F.sum(wins)
    return (
        bids(records)
        .filter(is_filled("item_category") & F.col("winner_name").isNotNull())
        .groupBy("item_category", "winner_name")
        .count()
        .groupBy("item_category")
        .agg(
            total_awards.alias("awards"),
            F.count("*").alias("winners"),
            F.min_by("winner_name", F.struct(-wins, "winner_name")).alias("top_winner"),
            (F.max(wins) / total_awards).alias("top_share"),
            (F.sum(wins**2) / total_awards**2).alias("concentration"),
        )
    )


def anomaly_trend(records: DataFrame) -> DataFrame:
    """Compute the percentage of bids with a flagged record, by award month and anomaly reason."""
    # A rule matches some record of a bid if and only if it matches the bid's most extreme price.
    price_extremes = bids(
        records,
        lowest_estimate=F.min(clean_price("bid_value")),
        lowest_award=F.min(clean_price("winner_price")),
        highest_award=F.max(clean_price("winner_price")),
        has_first_rank=F.bool_or(F.col("vendor_rank").eqNullSafe(FIRST_RANK)),
    )
    min_prices = {
        "bid_value": F.col("lowest_estimate"),
        "winner_price": F.col("lowest_award"),
        "vendor_price": F.col("lowest_price"),
    }
    reason_counts = [
        F.struct(
            F.lit(reason).alias("reason"), F.count_if(condition).alias("flagged_bids")
        )
        for reason, condition in anomaly_rules(
            min_prices, F.col("highest_award")
        ).items()
    ]
    month_window = Window.partitionBy("reason").orderBy(month_number("award_month"))
    return (
        price_extremes.filter(F.col("award_time").isNotNull())
        .groupBy(month_start("award_time").alias("award_month"))
        .agg(F.count("*").alias("bids"), F.array(*reason_counts).alias("counts"))
        .select("award_month", "bids", F.inline("counts"))
        .select("award_month", "reason", "bids", "flagged_bids")
        .withColumn("flagged_pct", 100 * F.col("flagged_bids") / F.col("bids"))
        .withColumn(
            "previous_pct", F.max("flagged_pct").over(month_window.rangeBetween(-1, -1))
        )
    )


def rejection_reasons(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return each ministry's most common rejection remarks, as percentages of its rejections."""
    rejected = filter_with_bid_id(records).filter(is_rejected("status_flag"))
    reason_counts = rejected.groupBy(
        null_to_empty("ministry").alias("ministry"),
        F.lower(normalise_whitespace("remarks")).alias("reason"),
    ).agg(F.count("*").alias("offers"))
    ministry_totals = rejected.groupBy(
        null_to_empty("ministry").alias("ministry")
    ).count()
    top_reasons = top_per_key(
        reason_counts.filter(is_filled("reason")),
        ["ministry"],
        [F.desc("offers"), "reason"],
        limit,
    )
    share_pct = 100 * F.col("offers") / F.col("count")
    return lookup(top_reasons, ministry_totals, ["ministry"]).select(
        "ministry", "place", "reason", "offers", share_pct.alias("share_pct")
    )


def _percent_where(condition: Column) -> Column:
    return 100 * F.count_if(condition) / F.count("*")
