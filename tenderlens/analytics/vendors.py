"""Vendor metrics, per vendor and aggregated by label, cohort and ministry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.dates import quarter_label, quarter_start
from tenderlens.functions.prices import sum_valid_prices
from tenderlens.functions.text import bracket_labels, is_rejected, null_to_empty
from tenderlens.operators.bids import bids, aggregate_bid_vendors, get_named_offers
from tenderlens.operators.cleaning import filter_with_bid_id, normalise
from tenderlens.operators.columns import with_computed
from tenderlens.schemas import FIRST_RANK

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_PRECISION = 14

# A frequent-items sketch of this size never undercounts, and overcounts by at most 0.00011 of
# the total.
_MAX_TRACKED_VENDORS = 24_000
_SKETCH_MERGE_GROUPS = 256


def scorecard(records: DataFrame) -> DataFrame:
    """Aggregate bids, wins, second places, rejections and total value won per vendor."""
    winner = F.col("winner_name").alias("vendor_name")
    awards = bids(records).select(
        "bid_id", winner, "winner_price", F.lit(True).alias("won")
    )
    return (
        aggregate_bid_vendors(records)
        .join(awards, ["bid_id", "vendor_name"], "left")
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("bids"),
            F.count("won").alias("wins"),
            F.count_if("is_second").alias("second_places"),
            F.count_if("is_rejected").alias("rejections"),
            (F.count("won") / F.count("*")).alias("win_rate"),
            sum_valid_prices(F.col("winner_price")).alias("won_value"),
        )
    )


def label_outcomes(records: DataFrame) -> DataFrame:
    """Count L1 and rejected offers by bracketed label in the vendor name; '' means no label."""
    count_exprs = {
        "offers": F.count("*"),
        "named_vendors": F.lit(1),
        "l1_offers": F.count_if(F.col("vendor_rank") == FIRST_RANK),
        "rejected_offers": F.count_if(is_rejected("status_flag")),
    }
    return (
        get_named_offers(records)
        .groupBy("vendor_name")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumn("label", F.explode_outer(bracket_labels("vendor_name")))
        .groupBy(null_to_empty("label").alias("vendor_label"))
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
        .withColumn("l1_pct", 100 * F.col("l1_offers") / F.col("offers"))
    )


def entry_cohorts(records: DataFrame) -> DataFrame:
    """Count active and L1 vendors per quarter, in cohorts based on the quarter of their first bid.

    Partitions of both windows contain at most one row per quarter.
    """
    offers = normalise(get_named_offers(records), only=["award_date"])
    vendor_window = Window.partitionBy("vendor_name")
    cohort_window = Window.partitionBy("entry_quarter")
    return (
        with_computed(offers, active_quarter=quarter_start("award_date"))
        .filter(F.col("active_quarter").isNotNull())
        .groupBy("vendor_name", "active_quarter")
        .agg(F.bool_or(F.col("vendor_rank") == FIRST_RANK).alias("came_first"))
        .withColumn("entry_quarter", F.min("active_quarter").over(vendor_window))
        .groupBy("entry_quarter", "active_quarter")
        .agg(
            F.count("*").alias("active_vendors"),
            F.count_if("came_first").alias("l1_vendors"),
        )
        .withColumn("entrants", F.max("active_vendors").over(cohort_window))
        .select(
            "entry_quarter",
            "active_quarter",
            "entrants",
            "active_vendors",
            "l1_vendors",
        )
    )


def reach_sketches(records: DataFrame) -> DataFrame:
    """Count offers and build mergeable vendor and bid HLL sketches per ministry and quarter."""
    period = F.coalesce(quarter_label("award_date"), F.lit("undated"))
    return (
        normalise(filter_with_bid_id(records), only=["vendor_name", "award_date"])
        .groupBy(
            null_to_empty("ministry").alias("ministry"), period.alias("award_period")
        )
        .agg(
            F.count("*").alias("offers"),
            F.hll_sketch_agg("vendor_name", _SKETCH_PRECISION).alias("vendors"),
            F.hll_sketch_agg("bid_id", _SKETCH_PRECISION).alias("bids"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``reach_sketches``, with ministry totals as period 'all'."""
    return (
        sketches.withColumn(
            "award_period", F.explode(F.array("award_period", F.lit("all")))
        )
        .groupBy("ministry", "award_period")
        .agg(
            F.sum("offers").alias("offers"),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("approx_vendors"),
            F.hll_sketch_estimate(F.hll_union_agg("bids")).alias("approx_bids"),
        )
    )


def frequent_bidders(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find vendors with at least ``min_share`` of all offers; may include some just below it.

    Only fixed-size sketches are shuffled, never vendor rows. They are merged in two stages so
    that no task receives a sketch from every input partition.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", "vendor_name", F.lit(_MAX_TRACKED_VENDORS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(_MAX_TRACKED_VENDORS)
    )
    top_vendors = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(_MAX_TRACKED_VENDORS)
    )
    return (
        get_named_offers(records)
        .select(
            "vendor_name",
            (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("offers"))
        .groupBy(
            F.lit("all")
        )  # Without a grouping key, the merge fails on empty partitions.
        .agg(top_vendors.alias("vendors"), F.sum("offers").alias("total_offers"))
        .select(
            F.inline("vendors").alias("vendor_name", "approx_offers"), "total_offers"
        )
        .filter(F.col("approx_offers") / F.col("total_offers") >= min_share)
    )
