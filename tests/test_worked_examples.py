"""Test page reports, trends and rollups on synthetic tenders against hand-computed results."""

from datetime import date, datetime

import pytest

from tenderlens.plans import dataset, integrity, pages, reports
from tests.support import assert_same_rows, to_sorted_tuples, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))
NEXT_YEAR = date(2026, 1, 1)
IN_APRIL = datetime(2025, 4, 1)
WIDE_HEADER = (
    "No",
    "Seller",
    "Status of EMD",
    "Status",
    "Reason",
    "Amount",
    "Position",
)


def make_bid_records(bid_id, month, *offers, **fields):
    """Build a bid's records from (vendor, rank, price, status, remarks) tuples."""
    columns = ("vendor_name", "vendor_rank", "vendor_price", "status_flag", "remarks")
    fields |= {"bid_id": bid_id, "award_date": f"{month:%d-%m-%Y} 9:00 AM"}
    return [dict(zip(columns, offer)) | fields for offer in offers]


def test_rival_vendors_require_min_office_count_and_jaccard_similarity(spark, tmp_path):
    offices_by_vendor = {
        "a": range(6),
        "b": range(2, 8),
        "c": range(3, 9),
        "small": range(4),
    }
    records = [
        {
            "bid_id": "A",
            "vendor_name": vendor,
            "organisation": "Port",
            "office": str(office),
        }
        for vendor in offices_by_vendor
        for office in offices_by_vendor[vendor]
    ]
    rivals_df = integrity.approx_rival_vendors(
        spark, write_tables(tmp_path, offer_records=records)
    )
    assert_same_rows(
        to_sorted_tuples(rivals_df), [("A", "B", 4, 0.5), ("B", "C", 5, 5 / 7)]
    )
