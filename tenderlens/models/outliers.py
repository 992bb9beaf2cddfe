"""Multivariate outlier scoring for bids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.prices import valid_price_or_null, unit_count
from tenderlens.functions.text import is_filled, is_rejected
from tenderlens.models.catalogue import learn_vocabulary, with_products
from tenderlens.operators.bids import bids
from tenderlens.operators.cleaning import filter_with_bid_id, normalise
from tenderlens.operators.columns import with_computed
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.workspace import materialize

FEATURES = (
    "bidders",  # number of vendors
    "recurring_field",  # number of bids with exactly the same vendors
    "unit_price",  # winning price per unit
    "quote_spread",  # dispersion of the quotes
    "runner_up_gap",  # second-ranked price relative to the first
    "winner_premium",  # winning price relative to the lowest quote
    "rejections",  # fraction of vendors rejected
)

# Features centred on per-product medians. A median requires at least _MIN_PEERS bids.
_PER_PRODUCT_FEATURES = ("bidders", "unit_price")
_MIN_PEERS = 5

# Quotes with a relative spread below this are treated as identical.
_SPREAD_FLOOR = 0.001

# A normal distribution has this many standard deviations between its 5th and 95th percentile.
_NORMAL_RANGE = 3.29


def score_bid_outliers(records: DataFrame) -> DataFrame:
    """Return each bid's outlier ``score``, top feature (``main_trait``) and feature deviations.

    A deviation is a robust z-score around the median, damped so that one extreme price cannot
    dominate; it is 0 where the feature is missing. The score is the Mahalanobis norm of the
    deviations, so rare combinations also score high.
    """
    features = materialize(_build_features(records))
    deviations = with_computed(features, **_scaled_deviations(features)).drop(*FEATURES)
    columns = [F.col(f"{feature}_deviation") for feature in FEATURES]

    moments_expr = F.array(
        *[F.avg(left * right) for left in columns for right in columns]
    )
    moments = np.array(deviations.agg(moments_expr).first()[0], dtype=float)
    moments = np.nan_to_num(moments).reshape(len(FEATURES), len(FEATURES))
    whitening = np.linalg.inv(np.linalg.cholesky(moments + 0.1 * np.eye(len(FEATURES))))
    squared_norm = sum(
        sum(weight * column for weight, column in zip(row, columns)) ** 2
        for row in whitening.tolist()
    )

    magnitudes = [
        F.struct(F.abs(column).alias("size"), F.lit(feature).alias("trait"))
        for feature, column in zip(FEATURES, columns)
    ]
    return deviations.select(
        "bid_id",
        F.sqrt(squared_norm).alias("score"),
        F.greatest(*magnitudes)["trait"].alias("main_trait"),
        *columns,
    )


def _build_features(records: DataFrame) -> DataFrame:
    """Build one feature row per bid. Prices and counts are log-transformed to compare ratios."""
    log_winner_price = _log_price("winner_price")
    bid_stats = materialize(
        bids(records)
        .join(_fields(records), "bid_id")
        .select(
            "bid_id",
            "item_category",
            "field",
            "bidders",
            "quote_spread",
            "rejections",
            (log_winner_price - F.ln(unit_count(F.col("quantity")))).alias(
                "unit_price"
            ),
            (_log_price("l2_price") - _log_price("l1_price")).alias("runner_up_gap"),
            (log_winner_price - F.col("cheapest")).alias("winner_premium"),
        )
    )
    vendor_set_counts = bid_stats.filter(F.col("field").isNotNull()).groupBy("field")
    vendor_set_counts = vendor_set_counts.agg(
        F.ln(F.count("*")).alias("recurring_field")
    )
    bid_products = with_products(bid_stats, learn_vocabulary(bid_stats))
    features = lookup(
        bid_products,
        vendor_set_counts,
        ["field"],
        "left",
        find_hot_keys(bid_stats, ["field"]),
    )
    return _normalize_by_peers(materialize(features)).select("bid_id", *FEATURES)


def _fields(records: DataFrame) -> DataFrame:
    """Aggregate statistics over each bid's distinct vendors. ``field`` is a hash of their names."""
    vendors = (
        normalise(filter_with_bid_id(records), only=("vendor_name", "vendor_price"))
        .groupBy("bid_id", "vendor_name")
        .agg(
            F.min(_log_price("vendor_price")).alias("quote"),
            F.bool_or(is_rejected("status_flag")).alias("is_rejected"),
            F.bool_or(is_filled("status_flag")).alias("is_judged"),
        )
    )
    # Smooth by adding 2 to the denominator, so 9 rejections out of 10 rank above 1 out of 1.
    rejection_rate = F.count_if("is_rejected") / (F.count_if("is_judged") + 2)
    return vendors.groupBy("bid_id").agg(
        F.when(F.count("vendor_name") > 1, F.bit_xor(F.xxhash64("vendor_name"))).alias(
            "field"
        ),
        F.ln(F.count("*")).alias("bidders"),
        F.min("quote").alias("cheapest"),
        F.ln(F.stddev_samp("quote") + _SPREAD_FLOOR).alias("quote_spread"),
        F.when(F.bool_or("is_judged"), rejection_rate).alias("rejections"),
    )


def _log_price(col_name: str) -> Column:
    return F.ln(valid_price_or_null(F.col(col_name)))


def _normalize_by_peers(features: DataFrame) -> DataFrame:
    medians = [
        F.when(F.count(feature) >= _MIN_PEERS, F.percentile_approx(feature, 0.5)).alias(
            feature
        )
        for feature in _PER_PRODUCT_FEATURES
    ]
    exploded = features.select(
        "bid_id", F.explode("products").alias("product"), *_PER_PRODUCT_FEATURES
    )
    product_medians = exploded.groupBy("product").agg(F.struct(*medians).alias("usual"))
    means = [
        F.avg(F.col("usual")[feature]).alias(feature)
        for feature in _PER_PRODUCT_FEATURES
    ]
    joined = lookup(
        exploded, product_medians, ["product"], hot=find_hot_keys(exploded, ["product"])
    )
    bid_baselines = joined.groupBy("bid_id").agg(F.struct(*means).alias("usual"))
    centred = {
        feature: F.col(feature) - F.col("usual")[feature]
        for feature in _PER_PRODUCT_FEATURES
    }
    return features.join(bid_baselines, "bid_id", "left").withColumns(centred)


def _scaled_deviations(features: DataFrame) -> dict[str, Column]:
    """Scale each feature by its p5-p95 range, or by its standard deviation if mostly constant."""
    summaries = [
        F.array_append(
            F.percentile_approx(feature, [0.05, 0.5, 0.95]), F.stddev_pop(feature)
        )
        for feature in FEATURES
    ]
    deviations = {}
    for feature, summary in zip(FEATURES, features.agg(*summaries).first()):
        p5, median, p95, stddev = summary or (0.0, 0.0, 0.0, 0.0)
        scale = (p95 - p5) / _NORMAL_RANGE if p5 < median < p95 else stddev
        damped = 2 * F.asinh((F.col(feature) - median) / (2 * (scale or 1.0)))
        deviations[f"{feature}_deviation"] = F.coalesce(damped, F.lit(0.0))
    return deviations
