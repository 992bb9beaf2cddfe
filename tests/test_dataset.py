"""Tests for cleaning, flags and the insight summary, using handwritten records."""

import json
import math
from datetime import datetime

import pytest

from tenderlens.operators.cleaning import clean_records
from tenderlens.plans.dataset import clean_offers, summarise_records
from tenderlens.sources.tables import read_output
from tests.support import create_df, to_sorted_tuples, write_tables

OFFER_SCHEMA = "record_id long, bid_id string, vendor_name string, vendor_rank string, vendor_price string"


def test_anomaly_reasons_are_listed_in_order(spark):
    records_df = create_df(
        spark,
        f"{OFFER_SCHEMA}, winner_price string, bid_value string",
        [
            (1, "A", "Acme", "l1", "-5", "0", "₹0"),
            (2, "A", " ACME", None, None, None, None),
            (3, "B", None, "L1", "100", "100.01", ""),
            (4, "B", "nan", "L2", "200", "100.02", ""),
            (5, "B", "Acme", "", "N/A", None, ""),
            (6, "", "Acme", "L1", "1", "1", "1"),
        ],
    )
    assert to_sorted_tuples(
        clean_records(records_df),
        "record_id",
        "duplicate_vendor_flag",
        "anomaly_reason",
    ) == [
        (
            1,
            True,
            "Negative/Zero bid_value; Negative/Zero winner_price; Negative/Zero vendor_price; "
            "Winner price > minimum vendor price; Missing L1 vendor in bid",
        ),
        (2, True, "Missing L1 vendor in bid"),
        (3, True, ""),
        (4, True, "Winner price > minimum vendor price"),
        (5, False, ""),
    ]


def test_skips_rules_when_required_columns_are_missing(spark):
    prices_df = create_df(spark, "vendor_price double", [(0.0,), (0.0,), (math.nan,)])
    assert to_sorted_tuples(clean_records(prices_df)) == [
        (None, False, False, ""),
        *[(0.0, False, True, "Negative/Zero vendor_price")] * 2,
    ]
    end_dates_df = create_df(
        spark, "bid_id string, bid_end_date string", [("A", "05-06-2025 9:00 PM")] * 2
    )
    assert (
        to_sorted_tuples(clean_records(end_dates_df))
        == [("A", datetime(2025, 6, 5, 21), False, False, "")] * 2
    )


def test_cleaning_quarantines_invalid_records_and_writes_quality_report(
    spark, tmp_path
):
    records = [{"bid_id": "A", "vendor_price": "5"}, {"bid_id": ""}, {"bid_id": None}]
    clean_offers(
        spark, write_tables(tmp_path, offer_records=records), str(tmp_path / "out")
    )
    assert to_sorted_tuples(
        read_output(spark, tmp_path / "out", "quarantine"), "record_id"
    ) == [(2,), (3,)]
    assert json.loads((tmp_path / "out" / "quality.json").read_text()) == {
        "rows": 1,
        "duplicate_vendor": 0,
        "anomaly": 1,
        "missing_bid_value": 1,
        "missing_winner_price": 1,
        "missing_vendor_price": 0,
    }
