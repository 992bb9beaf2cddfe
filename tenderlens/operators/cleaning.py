"""From raw vendor records to the analysis dataset.

Every rule applies only where its columns exist, so narrower datasets take the same path.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.dates import portal_time
from tenderlens.functions.prices import clean_price
from tenderlens.functions.text import clean_name, clean_status, is_filled, is_rejected
from tenderlens.operators.flags import with_flags, with_row_flags
from tenderlens.scale.groups import SkewAwareGroups
from tenderlens.schemas import PRICE_FIELDS

NAME_FIELDS = ("vendor_name", "winner_name")
DATE_FIELDS = ("award_date", "bid_end_date")

# What stands in for a missing value.
DEFAULTS = {"remarks": "", "vendor_rank": "Unknown"}


def filter_with_bid_id(rows: DataFrame) -> DataFrame:
    """The rows that belong to a bid."""
    return rows.filter(is_filled("bid_id"))


def filter_missing_bid_id(rows: DataFrame) -> DataFrame:
    """The rows to quarantine, because their bid id is null or empty."""
    return rows.filter(~is_filled("bid_id"))


def normalise(records: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Clean names, statuses, prices and dates and fill in defaults; ``only`` limits the columns.

    This is a plain projection: the columns that a later step does not read cost nothing.
    """
    values = {
        name: _clean_value(name, data_type == "string")
        for name, data_type in records.dtypes
        if only is None or name in only
    }
    return records.withColumns(
        {name: value for name, value in values.items() if value is not None}
    )


@cache
def _clean_value(name: str, is_text: bool) -> Column | None:
    """A column's clean value, if it has a rule. Prices and dates that are not text are kept."""
    if name in NAME_FIELDS:
        return clean_name(name)
    if name in PRICE_FIELDS:
        return (
            clean_price(name)
            if is_text
            else F.nanvl(F.col(name).cast("double"), F.lit(None))
        )
    if name in DATE_FIELDS:
        return portal_time(name) if is_text else F.col(name).cast("timestamp_ntz")
    if name in DEFAULTS:
        return F.coalesce(name, F.lit(DEFAULTS[name]))
    return clean_status(name) if name == "status_flag" else None


def normalise_bids(records: DataFrame) -> SkewAwareGroups:
    """The normalised records of all bids, ready to be flagged."""
    return SkewAwareGroups.of(filter_with_bid_id(records), "bid_id").transform(
        normalise
    )


def clean_records(records: DataFrame) -> DataFrame:
    """The dataset: the normalised records of all bids, with duplicate and anomaly flags."""
    if "bid_id" not in records.columns:
        return with_row_flags(_with_normalized_vendor_name(normalise(records)))
    return with_flags(normalise_bids(records).transform(_with_normalized_vendor_name))


def _with_normalized_vendor_name(offers: DataFrame) -> DataFrame:
    if "vendor_name" not in offers.columns:
        return offers
    return offers.withColumn("normalized_vendor_name", F.col("vendor_name"))


def build_name_mapping(records: DataFrame) -> DataFrame:
    """Every raw spelling with its clean name and how often it stands for a vendor or a winner."""
    mentions = records.select(
        F.posexplode(F.array(*NAME_FIELDS)).alias("field", "raw_name")
    )
    is_vendor = F.col("field") == NAME_FIELDS.index("vendor_name")
    return (
        mentions.filter(F.col("raw_name").isNotNull())
        .groupBy("raw_name")
        .agg(
            F.count_if(is_vendor).alias("as_vendor"),
            F.count_if(~is_vendor).alias("as_winner"),
        )
        .select(
            "raw_name",
            clean_name("raw_name").alias("clean_name"),
            "as_vendor",
            "as_winner",
        )
    )


def build_status_mapping(records: DataFrame) -> DataFrame:
    """Every raw status with its clean form, whether it means rejection, and how often it occurs."""
    statuses = (
        records.filter(F.col("status_flag").isNotNull()).groupBy("status_flag").count()
    )
    return statuses.select(
        F.col("status_flag").alias("raw_status"),
        clean_status("status_flag").alias("clean_status"),
        is_rejected("status_flag").alias("rejected"),
        F.col("count").alias("records"),
    )
