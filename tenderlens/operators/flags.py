"""Duplicate and anomaly flags on normalised vendor records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.columns import column_or_null
from tenderlens.scale.groups import SkewAwareGroups
from tenderlens.schemas import FIRST_RANK, PRICE_FIELDS

# Anomaly reasons as they appear in the output. The first is formatted with a price column name.
NOT_POSITIVE = "Negative/Zero {}"
WINNER_NOT_CHEAPEST = "Winner price > minimum vendor price"
NO_FIRST_RANK = "Missing L1 vendor in bid"

# Prices that differ by no more than this count as equal.
PRICE_TOLERANCE = 0.01


def exceeds_price(price: Column, reference_price: Column) -> Column:
    """Check whether ``price`` exceeds ``reference_price`` by more than the tolerance."""
    return price > reference_price + PRICE_TOLERANCE


def anomaly_rules(
    prices: Mapping[str, Column], winner_price: Column
) -> dict[str, Column]:
    """Map each anomaly reason to its condition, in output order.

    The conditions require the bid-level ``lowest_price`` and ``has_first_rank`` columns.
    """
    return {
        **{NOT_POSITIVE.format(name): prices[name] <= 0 for name in PRICE_FIELDS},
        WINNER_NOT_CHEAPEST: exceeds_price(winner_price, F.col("lowest_price")),
        NO_FIRST_RANK: ~F.col("has_first_rank"),
    }


def with_flags(bid_groups: SkewAwareGroups) -> DataFrame:
    """Add ``duplicate_vendor_flag``, ``anomaly_flag`` and ``anomaly_reason`` to each bid's records.

    A vendor is a duplicate if its name occurs more than once in a bid. Null names count as equal.
    """
    if "vendor_name" not in bid_groups.rows.columns:
        return with_anomalies(bid_groups.transform(_with_false_duplicate_flag))
    with_counts = bid_groups.with_aggregates(
        _bid_aggregates(bid_groups.rows), "vendor_name", {"_copies": F.count("*")}
    )
    flagged = with_counts.withColumn("duplicate_vendor_flag", F.col("_copies") > 1)
    return _with_anomaly_reasons(flagged.drop("_copies"))


def with_row_flags(offers: DataFrame) -> DataFrame:
    """Add the ``with_flags`` columns to records without ``bid_id``, using row-level rules only."""
    null_aggs = {
        "lowest_price": F.lit(None),
        "has_first_rank": F.lit(None).cast("boolean"),
    }
    return _with_anomaly_reasons(
        _with_false_duplicate_flag(offers).withColumns(null_aggs)
    )


def with_anomalies(bid_groups: SkewAwareGroups) -> DataFrame:
    """Add ``anomaly_flag`` and ``anomaly_reason``, which lists the reasons joined by '; '."""
    return _with_anomaly_reasons(
        bid_groups.with_aggregates(_bid_aggregates(bid_groups.rows))
    )


def alerts(bid_groups: SkewAwareGroups) -> DataFrame:
    """Return one row per bid and reason, with the flagged record count and first record id.

    Every bid also has a row with a null reason, unless all rules fire for all its records.
    """
    reasons = F.explode(F.array(*_anomaly_reasons(bid_groups.rows))).alias("reason")
    return (
        bid_groups.with_aggregates(_bid_aggregates(bid_groups.rows))
        .select("bid_id", "record_id", reasons)
        .groupBy("bid_id", "reason")
        .agg(
            F.count("*").alias("flagged_records"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def _bid_aggregates(offers: DataFrame) -> dict[str, Column]:
    return {
        "lowest_price": F.min(column_or_null(offers, "vendor_price", "double")),
        "has_first_rank": F.bool_or(
            column_or_null(offers, "vendor_rank") == FIRST_RANK
        ),
    }


def _with_false_duplicate_flag(offers: DataFrame) -> DataFrame:
    return offers.withColumn("duplicate_vendor_flag", F.lit(False))


def _anomaly_reasons(offers: DataFrame) -> list[Column]:
    """Return one expression per rule: its reason if the rule fires, otherwise null."""
    prices = {name: column_or_null(offers, name, "double") for name in PRICE_FIELDS}
    rules = anomaly_rules(prices, prices["winner_price"])
    return [F.when(condition, reason) for reason, condition in rules.items()]


def _with_anomaly_reasons(offers: DataFrame) -> DataFrame:
    reason = F.concat_ws("; ", *_anomaly_reasons(offers))
    flagged = offers.withColumns(
        {"anomaly_flag": reason != "", "anomaly_reason": reason}
    )
    return flagged.drop("lowest_price", "has_first_rank")
