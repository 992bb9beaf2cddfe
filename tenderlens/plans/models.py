"""Jobs that train machine learning models on the vendor records.

Prediction jobs train on bids awarded before ``cutoff`` and score the later ones. Each writes the
fitted ``model`` and a ``quality.json`` comparing it with a baseline to its output directory.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.models import (
    catalogue,
    markets,
    outliers,
    predictions,
    recommendation,
    segments,
)
from tenderlens.sources.summary import QUALITY, write_document
from tenderlens.sources.tables import read_records, read_table, write_table
from tenderlens.workspace import resolve_output_folder

log = logging.getLogger(__name__)

CUTOFF = date(2025, 7, 1)


def predict_rejection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that each offer fails the technical evaluation."""
    folder = resolve_output_folder(spark, "predict_rejection", output_dir)
    return _backtest(
        predictions.rejection_risk, read_records(spark, data_dir), cutoff, folder
    )


def predict_competition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that each tender attracts more than three bidders."""
    folder = resolve_output_folder(spark, "predict_competition", output_dir)
    return _backtest(
        predictions.competition_chance, read_records(spark, data_dir), cutoff, folder
    )


def predict_winning_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each tender's winning price, since listings rarely include a value."""
    folder = resolve_output_folder(spark, "predict_winning_price", output_dir)
    return _backtest(
        predictions.winning_price, read_records(spark, data_dir), cutoff, folder
    )


def recommend_vendors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Recommend the ten vendors most likely to bid on each tender."""
    folder = resolve_output_folder(spark, "recommend_vendors", output_dir)
    return _backtest(
        recommendation.recommend, read_records(spark, data_dir), cutoff, folder
    )


def vendor_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster vendors into five segments and write each segment's size and feature means."""
    folder = resolve_output_folder(spark, "vendor_segments", output_dir)
    segmented = segments.segment_vendors(read_records(spark, data_dir))
    write_table(segments.segment_profiles(segmented), folder, "segment_profiles")
    return segmented


def market_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vendor to a market: a community of vendors that mostly bid against each other."""
    return markets.markets(read_records(spark, data_dir))


def unusual_bid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each bid from its prices, participation and rejections."""
    return outliers.score_bid_outliers(read_records(spark, data_dir))


def category_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category string to a product and a product family."""
    listings = read_table(spark, data_dir, "listings")
    return catalogue.category_families(read_records(spark, data_dir), listings)


def _backtest(
    predictor: Callable[[DataFrame, date, str], predictions.Scored],
    records: DataFrame,
    cutoff: date,
    folder: str,
) -> DataFrame:
    result = predictor(records, cutoff, f"{folder}/model")
    write_document(records.sparkSession, result.quality, f"{folder}/{QUALITY}")
    log.info("%s: %s", predictor.__name__, result.quality)
    return result.rows
