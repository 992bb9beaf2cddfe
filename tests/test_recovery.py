"""Test simulated faults: interrupted runs, unreadable pages, repeated writes and unusual inputs."""

import json
import math

import pytest
from tenderlens.operators.cleaning import clean_records
from tenderlens.plans import dataset
from tenderlens.sources.json_arrays import read_listing_files
from tests.support import to_sorted_tuples, table


def test_missing_listing_ids_are_assigned_in_file_order(spark, tmp_path):
    files = {"1": [{"bid_id": "a"}, {"bid_id": "given", "listing_id": 1}]}
    files["2"] = [{"bid_id": bid_id, "item_category": "x" * 999} for bid_id in "bcd"]
    for name, listings in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(listings))
    listings_df = read_listing_files(spark, str(tmp_path)).rows
    assert to_sorted_tuples(listings_df, "listing_id", "bid_id") == list(
        enumerate(["given", *"abcd"], 1)
    )


def test_summary_reports_quality_metrics_without_bid_id_column(spark, tmp_path):
    records = [{"vendor_price": "0", "bid_value": "-1", "vendor_rank": "L1"}, {}, {}]
    records.append({"vendor_price": "5", "vendor_rank": "L2", "winner_name": "Acme"})
    input_df = table(spark, "offer_records", records).drop("bid_id")
    assert to_sorted_tuples(
        dataset.summarise_records(input_df, str(tmp_path), export=True)
    ) == [
        ("anomalies_detected", 0, "", 1.0),
        ("avg_l1_l2_gap", 0, "", 0.0),
        ("duplicate_vendors", 0, "", 0.0),
        ("malformed_prices", 0, "", 2.0),
    ]
    assert len(json.loads((tmp_path / "summary.json").read_text())) == 6
    assert spark.read.json(f"{tmp_path}/dataset_json").count() == 4
