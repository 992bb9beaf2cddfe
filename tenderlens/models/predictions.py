"""Predict rejections, competition and prices from historical bids.

Each predictor trains on bids awarded before a cutoff date, saves its model, scores later bids with
the saved model, and reports metrics against a simple baseline. To avoid leakage, scoring uses only
features that are known before a bid's offers are evaluated.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.prices import valid_price_or_null, unit_count
from tenderlens.functions.text import is_qualified, is_rejected
from tenderlens.models.regression import ModelSpec, EffectsRegression
from tenderlens.operators.bids import BUYER_KEY, bids
from tenderlens.operators.cleaning import filter_with_bid_id, normalise
from tenderlens.operators.insights import CONTESTED_ABOVE
from tenderlens.scale.groups import lookup
from tenderlens.scale.sequences import compute_medians
from tenderlens.workspace import materialize

REJECTION_SPEC = ModelSpec(
    "record_id", ("vendor_name", "firm", "product", "organisation", "buyer")
)
COMPETITION_SPEC = ModelSpec(
    "bid_id", ("item", "product", "organisation", "buyer"), ("log_units",)
)
UNIT_PRICE_SPEC = ModelSpec(
    "bid_id",
    ("item", "product", "organisation"),
    ("log_units",),
    "gaussian",
    smoothing=0.1,
    dilution=2.0,
)

# Clip predicted log prices to this magnitude so that exp() stays positive and finite.
_LOG_PRICE_LIMIT = 700.0


class Scored(NamedTuple):
    """Scored rows and evaluation metrics for the model and its baseline."""

    rows: DataFrame
    quality: dict


def is_before(cutoff: date) -> Column:
    """Return whether ``award_time`` is before ``cutoff``, or null for undated rows."""
    return F.to_date("award_time") < F.lit(cutoff)


def rejection_risk(records: DataFrame, cutoff: date, model_dir: str) -> Scored:
    """Predict the ``risk`` that an offer fails the technical evaluation.

    The baseline is the vendor's historical rejection rate. The model also accounts for buyer
    strictness and the vendor's history under other name variants.
    """
    evaluated = filter_with_bid_id(records).filter(
        is_rejected("status_flag") | is_qualified("status_flag")
    )
    offers = normalise(evaluated, only=["vendor_name", "award_date"]).select(
        "record_id",
        "vendor_name",
        *_tender_columns(),
        F.trim(F.substring_index("vendor_name", "(", 1)).alias("firm"),
        F.col("award_date").alias("award_time"),
        is_rejected("status_flag").cast("double").alias("label"),
    )
    scored = _fit_and_score(
        REJECTION_SPEC, offers, cutoff, model_dir, "vendor_name", _mean_labels
    )
    rows = scored.select("record_id", F.col("label") == 1, "prediction")
    return Scored(
        rows.toDF("record_id", "rejected", "risk"), _compute_auc_metrics(scored)
    )


def competition_chance(records: DataFrame, cutoff: date, model_dir: str) -> Scored:
    """Predict the ``chance`` that a bid receives more than ``CONTESTED_ABOVE`` offers.

    The baseline is the historical rate for its category.
    """
    contested = (F.col("offers") > CONTESTED_ABOVE).cast("double")
    tenders = bids(records).select(
        *_tender_columns(), "award_time", _log_units(), contested.alias("label")
    )
    scored = _fit_and_score(
        COMPETITION_SPEC, tenders, cutoff, model_dir, "item_category", _mean_labels
    )
    rows = scored.select("bid_id", F.col("label") == 1, "prediction")
    return Scored(
        rows.toDF("bid_id", "above_3_bidders", "chance"), _compute_auc_metrics(scored)
    )


def winning_price(records: DataFrame, cutoff: date, model_dir: str) -> Scored:
    """Compute the ``predicted_price`` for bids with a known quantity and price.

    The model predicts the log unit price and can learn volume discounts.
    The baseline is the category's historical median.
    """
    label = F.ln(valid_price_or_null(F.col("winner_price"))) - F.col("log_units")
    tenders = (
        bids(records)
        .select(*_tender_columns(), "award_time", "winner_price", _log_units())
        .withColumn("label", label)
    )
    scored = _fit_and_score(
        UNIT_PRICE_SPEC, tenders, cutoff, model_dir, "item_category", _median_labels
    )
    metrics = scored.agg(
        F.count("*").alias("scored"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model_log_error"),
        F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("baseline_log_error"),
    )
    limit = F.lit(_LOG_PRICE_LIMIT)
    log_price = F.greatest(
        -limit, F.least(limit, F.col("prediction") + F.col("log_units"))
    )
    rows = scored.select(
        "bid_id", "winner_price", F.exp(log_price).alias("predicted_price")
    )
    return Scored(rows, metrics.first().asDict())


def _tender_columns() -> list[Column | str]:
    buyer = F.to_json(F.array(*BUYER_KEY)).alias("buyer")
    return ["bid_id", "item_category", "organisation", buyer]


def _log_units() -> Column:
    return F.ln(unit_count(F.col("quantity"))).alias("log_units")


def _mean_labels(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.avg("label").alias("baseline"))


def _median_labels(rows: DataFrame, key: str) -> DataFrame:
    return compute_medians(rows, [key], "label", "bid_id").select(
        key, F.col("median").alias("baseline")
    )


def _fit_and_score(
    spec: ModelSpec,
    rows: DataFrame,
    cutoff: date,
    model_dir: str,
    key: str,
    baseline_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and add a ``prediction`` to those on or after it.

    ``baseline_fn`` computes the ``baseline`` from training labels with the same ``key``, falling
    back to all training labels for null or unseen keys.
    """
    rows = materialize(rows).filter(F.col("label").isNotNull())
    train_df = rows.filter(is_before(cutoff))
    test_df = rows.filter(~is_before(cutoff))
    EffectsRegression.fit(spec, train_df).save(model_dir)
    predictions = EffectsRegression.load(rows.sparkSession, spec, model_dir).predict(
        test_df
    )

    key_baselines = baseline_fn(train_df.filter(F.col(key).isNotNull()), key)
    global_baseline = baseline_fn(train_df.withColumn(key, F.lit("")), key).first()
    with_baseline = lookup(test_df, key_baselines, [key], "left").fillna(
        {"baseline": global_baseline.baseline if global_baseline else 0.0}
    )
    return materialize(with_baseline.join(predictions, spec.row_id))


def _compute_auc_metrics(scored: DataFrame) -> dict:
    """Compute the ROC AUC of the model and the baseline."""
    count = scored.count()

    def compute_auc(column: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        return evaluator.evaluate(scored) if count else None

    return {
        "scored": count,
        "model_auc": compute_auc("prediction"),
        "baseline_auc": compute_auc("baseline"),
    }
