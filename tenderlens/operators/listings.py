"""Validation, upserts and version history for bid listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import is_filled
from tenderlens.operators.cleaning import filter_with_bid_id
from tenderlens.operators.extraction import MISSING_URL
from tenderlens.scale.groups import last_per_key
from tenderlens.scale.sequences import OrderedGroups
from tenderlens.schemas import LISTING_DETAILS, LISTING_FIELDS
from tenderlens.workspace import materialize

MISSING_BID_ID = "Missing bid_id"


def with_validation_error(listings: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the listing's validation error, or null if it is valid."""
    error = F.when(~is_filled("bid_id"), MISSING_BID_ID)
    return listings.withColumn(
        "problem", error.when(~is_filled("result_page_url"), MISSING_URL)
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each bid, with ``collected_at`` renamed to ``seen_at``."""
    latest = last_per_key(
        filter_with_bid_id(listings), ["bid_id"], ["collected_at", "listing_id"]
    )
    return latest.drop("listing_id").withColumnRenamed("collected_at", "seen_at")


def upsert_cards(current_listings: DataFrame, cards: DataFrame) -> DataFrame:
    """Upsert scraped cards into the output of ``get_latest_listings`` and add ``merge_action``.

    A bid's latest card updates its listing only if it was fetched after ``seen_at``, and blank
    card fields do not overwrite existing values. The upsert is idempotent.
    """
    order_cols = ["fetched_at", "snapshot_id", "card_idx"]
    latest_cards = last_per_key(
        cards.select(*LISTING_FIELDS, *order_cols), ["bid_id"], order_cols
    ).select("bid_id", "fetched_at", F.struct(*LISTING_DETAILS).alias("card"))
    is_insert = F.col("seen_at").isNull()
    is_update = F.col("fetched_at") > F.col("seen_at")
    card = F.col("card")
    merged_cols = [
        F.when(is_insert | (is_update & (card[name] != "")), card[name])
        .otherwise(F.col(name))
        .alias(name)
        for name in LISTING_DETAILS
    ]
    action = F.when(is_insert, "inserted").when(is_update, "updated").otherwise("kept")
    return current_listings.join(latest_cards, "bid_id", "full").select(
        "bid_id",
        *merged_cols,
        F.greatest("seen_at", "fetched_at").alias("seen_at"),
        action.alias("merge_action"),
    )


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build each bid's SCD Type 2 history, with one version per run of unchanged listings."""
    details = F.struct(*LISTING_DETAILS)
    ordered_listings = OrderedGroups.of(
        filter_with_bid_id(listings), ["bid_id"], ["collected_at", "listing_id"]
    )
    versioned_listings = ordered_listings.with_run_number(
        "version_no", details, lambda old, new: old != new
    ).rows
    versions = versioned_listings.groupBy("bid_id", "version_no", *LISTING_DETAILS).agg(
        F.min("collected_at").alias("valid_from"), F.count("*").alias("sightings")
    )
    versions = materialize(
        versions.withColumn("version_no", F.col("version_no").cast("int"))
    )
    end_times = versions.select(
        "bid_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["bid_id", "version_no"], "left").select(
        "bid_id", "version_no", *LISTING_DETAILS, "valid_from", "valid_to", "sightings"
    )
