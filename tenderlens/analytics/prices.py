"""Award price analytics: comparisons with the runner-up, estimate, category and last purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.prices import is_finite, valid_price_or_null, unit_count
from tenderlens.functions.text import is_filled, is_rejected, null_to_empty
from tenderlens.operators.bids import bids, aggregate_bid_vendors, price_gap
from tenderlens.operators.columns import with_computed
from tenderlens.operators.flags import exceeds_price
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.scale.sequences import OrderedGroups, compute_medians
from tenderlens.workspace import materialize


def gaps(records: DataFrame) -> DataFrame:
    """Compute the gap from the lowest L1 price to the lowest L2 price, for bids that have one."""
    l1_price, gap = F.col("l1_price"), F.col("gap")
    return (
        bids(records)
        .select(
            "bid_id",
            "l1_price",
            "l2_price",
            price_gap(l1_price, F.col("l2_price")).alias("gap"),
        )
        .filter(gap.isNotNull())
        .withColumn("gap_pct", F.when(l1_price > 0, 100 * gap / l1_price))
    )


def gap_quantiles(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of finite gaps per ministry, with rank error at most ``1 / accuracy``."""
    gap = price_gap(F.col("l1_price"), F.col("l2_price"))
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(gap, [pct / 100 for pct in percentiles], accuracy)
    return (
        bids(records)
        .filter(is_finite(gap))
        .groupBy(null_to_empty("ministry").alias("ministry"))
        .agg(
            F.count("*").alias("bids"),
            *[quantiles[i].alias(f"gap_p{pct}") for i, pct in enumerate(percentiles)],
        )
    )


def award_register(records: DataFrame) -> DataFrame:
    """Return one row per bid with competition metrics, winner and savings against the estimate."""
    estimate = valid_price_or_null(F.col("bid_value"))
    winner_price = valid_price_or_null(F.col("winner_price"))
    return bids(records).select(
        "bid_id",
        "item_category",
        "organisation",
        "award_time",
        "offers",
        "named_vendors",
        "winner_name",
        "winner_price",
        "bid_value",
        "lowest_price",
        "highest_price",
        (100 * (estimate - winner_price) / estimate).alias("saving_pct"),
    )


def quoted_entries(records: DataFrame) -> DataFrame:
    """Return one row per bid and named vendor, with its lowest valid price or null as ``quote``."""
    quote = F.min(valid_price_or_null(F.col("vendor_price")))
    return aggregate_bid_vendors(records, quote=quote).select(
        "bid_id", "vendor_name", "quote"
    )


def quote_spread(
    records: DataFrame, min_quotes: int = 3, *, entered: DataFrame | None = None
) -> DataFrame:
    """Measure quote dispersion per bid; unusually low dispersion can indicate collusion.

    A vendor's quote is its lowest valid price. ``variation`` is the coefficient of variation,
    and ``identical_quotes`` counts the vendors whose quote matches another vendor's.
    Pass the materialized ``quoted_entries`` of the records as ``entered`` to reuse them.
    """
    quotes = (
        materialize(_get_non_null_quotes(quoted_entries(records)))
        if entered is None
        else _get_non_null_quotes(entered)
    )
    variation = F.when(
        F.min("quote") < F.max("quote"), F.stddev_samp("quote") / F.avg("quote")
    )
    quote_stats = quotes.groupBy("bid_id").agg(
        F.count("*").alias("quotes"),
        F.avg("quote").alias("mean_quote"),
        variation.otherwise(0.0).alias("variation"),
    )
    duplicate_quotes = (
        quotes.groupBy("bid_id", "quote").count().filter(F.col("count") > 1)
    )
    duplicate_counts = duplicate_quotes.groupBy("bid_id").agg(
        F.sum("count").alias("identical_quotes")
    )
    return (
        quote_stats.filter(F.col("quotes") >= min_quotes)
        .join(duplicate_counts, "bid_id", "left")
        .fillna({"identical_quotes": 0})
    )


def passed_over(records: DataFrame) -> DataFrame:
    """Find bids awarded above their lowest valid quote and flag whether that quote was rejected."""
    price = F.col("vendor_price")
    cheapest_offer = F.min_by(
        F.struct("vendor_name", "vendor_price", "status_flag"),
        F.when(valid_price_or_null(price).isNotNull(), F.struct(price, "record_id")),
    )
    winner_price = valid_price_or_null(F.col("winner_price"))
    cheapest_price = F.col("cheapest.vendor_price")
    return (
        bids(records, cheapest=cheapest_offer)
        .filter(exceeds_price(winner_price, cheapest_price))
        .select(
            "bid_id",
            "winner_name",
            "winner_price",
            F.col("cheapest.vendor_name").alias("cheapest_vendor"),
            cheapest_price.alias("cheapest_price"),
            (winner_price - cheapest_price).alias("extra_cost"),
            is_rejected("cheapest.status_flag").alias("was_rejected"),
        )
    )


def unit_price_outliers(
    records: DataFrame, factor: float = 3, min_bids: int = 5
) -> DataFrame:
    """Compare each award's unit price with the exact median for its category.

    Outliers differ by a ratio above ``factor``, in a category with at least ``min_bids`` bids.
    """
    purchases = materialize(_get_priced_purchases(records))
    category_medians = compute_medians(
        purchases, ["item_category"], "unit_price", "bid_id"
    )
    price = F.col("unit_price")
    median = F.col("median")
    exceeds_threshold = (price > factor * median) | (median > factor * price)
    hot_keys = find_hot_keys(purchases, ["item_category"])
    return lookup(purchases, category_medians, ["item_category"], hot=hot_keys).select(
        "bid_id",
        "item_category",
        "unit_price",
        F.col("size").alias("category_bids"),
        median.alias("median_unit_price"),
        (exceeds_threshold & (F.col("size") >= min_bids)).alias("is_outlier"),
    )


def last_purchases(records: DataFrame) -> DataFrame:
    """Compare each award's unit price with the previous one for its organisation and category.

    Only strictly earlier awards are considered; the highest bid ID breaks ties on award time.
    """
    group_keys = ["organisation", "item_category"]
    purchases = materialize(
        _get_priced_purchases(records, "organisation", "award_time")
    ).filter(is_filled("organisation") & F.col("award_time").isNotNull())
    last_per_timestamp = purchases.groupBy(*group_keys, "award_time").agg(
        F.max(F.struct("bid_id", "unit_price")).alias("last")
    )
    lagged = OrderedGroups.of(
        last_per_timestamp, group_keys, ["award_time"]
    ).with_previous("previous", F.col("last"))
    return lookup(purchases, lagged.rows, [*group_keys, "award_time"]).select(
        "bid_id",
        *group_keys,
        "award_time",
        "unit_price",
        F.col("previous.bid_id").alias("previous_bid_id"),
        F.col("previous.unit_price").alias("previous_unit_price"),
        F.try_divide("unit_price", "previous.unit_price").alias("price_ratio"),
    )


def _get_non_null_quotes(entered: DataFrame) -> DataFrame:
    return entered.filter(F.col("quote").isNotNull()).select("bid_id", "quote")


def _get_priced_purchases(records: DataFrame, *columns: str) -> DataFrame:
    """Return bids with a category and a non-null ``unit_price``."""
    unit_price = valid_price_or_null(F.col("winner_price")) / unit_count(
        F.col("quantity")
    )
    return (
        bids(records)
        .filter(is_filled("item_category"))
        .transform(with_computed, unit_price=unit_price)
        .filter(F.col("unit_price").isNotNull())
        .select("bid_id", "item_category", *columns, "unit_price")
    )
