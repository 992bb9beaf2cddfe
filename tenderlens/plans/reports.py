"""Jobs that report on competition, prices, vendors and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.analytics import competition, items, prices, vendors
from tenderlens.functions.dates import month_start
from tenderlens.sources.tables import read_records, read_table, write_table
from tenderlens.workspace import resolve_output_folder


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap between the winner and the runner-up for each bid."""
    return prices.gaps(read_records(spark, data_dir))


def winner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards per winning vendor."""
    return competition.winner_counts(read_records(spark, data_dir))


def top_repeat_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five vendors with the most awards."""
    return competition.top_winners(read_records(spark, data_dir))


def category_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bid count and bidders per bid for each category."""
    return competition.category_competition(read_records(spark, data_dir))


def top_competitive_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five categories with the most bidders per bid."""
    return competition.top_categories(read_records(spark, data_dir))


def bid_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the award register, one row per bid, partitioned by award month ('undated' if null)."""
    folder = resolve_output_folder(spark, "bid_outcomes", output_dir)
    month = F.coalesce(month_start("award_time").cast("string"), F.lit("undated"))
    awards = prices.award_register(read_records(spark, data_dir)).withColumn(
        "award_month", month
    )
    return write_table(awards, folder, "award_register", "award_month").drop(
        "award_month"
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bids, wins, second places, rejections and awarded value per vendor."""
    return vendors.scorecard(read_records(spark, data_dir))


def buyer_competition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up competition metrics and awarded value by ministry, department and organisation."""
    return competition.buyer_rollup(read_records(spark, data_dir))


def monthly_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of bids flagged by each anomaly rule month over month."""
    return competition.anomaly_trend(read_records(spark, data_dir))


def category_competition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's bidders per bid by quarter and over the trailing year."""
    return competition.category_trend(read_records(spark, data_dir))


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of awards among vendors in each category."""
    return competition.concentration(read_records(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most common offer rejection reasons per ministry."""
    return competition.rejection_reasons(read_records(spark, data_dir))


def item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids and buyers for each individual item in the listings."""
    return items.demand(read_table(spark, data_dir, "listings"))


def item_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that are often tendered together and might be bought jointly."""
    return items.bundles(read_records(spark, data_dir))


def vendor_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes by the labels in vendor names, such as '(SME)'."""
    return vendors.label_outcomes(read_records(spark, data_dir))


def new_vendor_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each quarterly cohort of new vendors over subsequent quarters."""
    return vendors.entry_cohorts(read_records(spark, data_dir))


def approx_vendor_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write vendor and bid sketches per ministry and quarter, and estimate distinct counts."""
    folder = resolve_output_folder(spark, "approx_vendor_reach", output_dir)
    sketches = vendors.reach_sketches(read_records(spark, data_dir))
    return vendors.reach(write_table(sketches, folder, "reach_sketches"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each ministry's price gaps."""
    return prices.gap_quantiles(read_records(spark, data_dir))


def approx_frequent_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that account for at least 0.1% of all offers."""
    return vendors.frequent_bidders(read_records(spark, data_dir))
