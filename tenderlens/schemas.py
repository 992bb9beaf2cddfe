"""Field lists and schemas for the input tables and published outputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LISTING_DETAILS = (
    "item_category",
    "buyer_name",
    "quantity",
    "bid_value",
    "award_date",
    "result_page_url",
)
LISTING_FIELDS = ("bid_id", *LISTING_DETAILS)
BUYER_PLACE_FIELDS = (
    "address",
    "ministry",
    "department",
    "organisation",
    "office",
    "state",
)
BUYER_FIELDS = ("buyer_name", *BUYER_PLACE_FIELDS)
EVALUATION_FIELDS = (
    "vendor_name",
    "vendor_rank",
    "vendor_price",
    "status_flag",
    "remarks",
    "num_bidders",
)
WINNER_FIELDS = ("winner_name", "winner_price")
RECORD_FIELDS = (
    *LISTING_FIELDS,
    *BUYER_PLACE_FIELDS,
    *EVALUATION_FIELDS,
    *WINNER_FIELDS,
)
DATASET_FIELDS = (
    *RECORD_FIELDS,
    "normalized_vendor_name",
    "duplicate_vendor_flag",
    "anomaly_flag",
    "anomaly_reason",
)
PRICE_FIELDS = ("bid_value", "winner_price", "vendor_price")
ORIGIN_FIELDS = ("listing_id", "saved_at")
FAILURE_FIELDS = ("bid_id", "url", "error")

# Published insight metrics, in the order they appear in the summary document.
METRICS = (
    "total_bids",
    "total_vendors",
    "avg_bidders_per_bid",
    "bids_above_3_bidders_pct",
    "avg_l1_l2_gap",
    "top_repeat_winners",
    "most_competitive_categories",
    "duplicate_vendors",
    "anomalies_detected",
    "malformed_prices",
)
RANKED_METRICS = ("top_repeat_winners", "most_competitive_categories")
MEAN_METRICS = (
    "avg_bidders_per_bid",
    "bids_above_3_bidders_pct",
    "avg_l1_l2_gap",
    "most_competitive_categories",
)

# Ranks the portal assigns to the winning offer and the runner-up.
FIRST_RANK = "L1"
SECOND_RANK = "L2"

_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _build_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema from ``names`` in order. Columns not listed in ``types`` are strings."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


TABLES = {
    "listing_pages": _build_schema(
        "snapshot_id",
        "crawl_id",
        "page_num",
        "fetched_at",
        "html",
        snapshot_id=_LONG,
        crawl_id=_LONG,
        page_num=_INT,
        fetched_at=_TIME,
    ),
    "listings": _build_schema(
        "listing_id",
        *LISTING_FIELDS,
        "collected_at",
        listing_id=_LONG,
        collected_at=_TIME,
    ),
    "result_pages": _build_schema(
        "fetch_id",
        "url",
        "fetched_at",
        "error",
        "html",
        fetch_id=_LONG,
        fetched_at=_TIME,
    ),
    "technical_rows": _build_schema(
        "bid_id", "row_idx", "vendor_name", "status_flag", "remarks", row_idx=_INT
    ),
    "financial_rows": _build_schema(
        "bid_id", "row_idx", "vendor_name", "price_text", "vendor_rank", row_idx=_INT
    ),
    "buyer_records": _build_schema("bid_id", *BUYER_FIELDS),
    "offer_records": _build_schema(
        "record_id",
        *RECORD_FIELDS,
        "saved_at",
        record_id=_LONG,
        num_bidders=_INT,
        saved_at=_TIME,
    ),
    "past_failures": _build_schema(*FAILURE_FIELDS, "failed_at", failed_at=_TIME),
}

LISTING_FILE = _build_schema("listing_id", *LISTING_FIELDS, listing_id=_LONG)
RECORD_FILE = _build_schema(
    "record_id", *RECORD_FIELDS, record_id=_LONG, num_bidders=_INT
)

# Prices are stored as strings so a checkpoint can hold both currency-formatted and numeric values.
CHECKPOINT = _build_schema(
    *RECORD_FIELDS,
    "row_idx",
    *ORIGIN_FIELDS,
    num_bidders=_INT,
    row_idx=_LONG,
    listing_id=_LONG,
    saved_at=_TIME,
)

DATASET = _build_schema(
    *DATASET_FIELDS,
    **dict.fromkeys(PRICE_FIELDS, DoubleType()),
    award_date=_TIME,
    num_bidders=_INT,
    duplicate_vendor_flag=BooleanType(),
    anomaly_flag=BooleanType(),
)
