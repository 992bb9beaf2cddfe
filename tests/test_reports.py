"""Test reports and integrity screens on small synthetic bids against hand-computed results."""

from datetime import date, datetime

import numpy as np
import pytest

from tenderlens.analytics import audit, awards, price_levels, prices
from tenderlens.plans import dataset, integrity, reports
from tests.support import assert_same_rows, to_sorted_tuples, table, write_tables


def make_bid_records(bid_id, *offers, **fields):
    """Build a bid's records from (vendor, rank, price, status) tuples."""
    columns = ("vendor_name", "vendor_rank", "vendor_price", "status_flag")
    return [
        {"bid_id": bid_id, **dict(zip(columns, offer)), **fields} for offer in offers
    ]


def make_purchase_records(bid_id, category, price, month=1, vendors=1, **fields):
    offers = [(f"{bid_id} {i}",) for i in range(vendors)]
    fields = {"award_date": f"15-{month:02d}-2025 9:00 AM", "quantity": "1"} | fields
    return make_bid_records(
        bid_id, *offers, item_category=category, winner_price=str(price), **fields
    )


def records(spark, *bids):
    return table(spark, "offer_records", [record for bid in bids for record in bid])


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write a dataset where one office buys ink five times: X wins three, then nobody, then Y."""

    def make_ink_bid(bid_number, award_day, winner, price, *offers):
        office = {"organisation": "Port", "office": "North", "item_category": "Ink"}
        award = {
            "award_date": f"0{award_day}-01-2025 12:00 AM",
            "quantity": "2",
            "bid_value": "Rs. 20",
        }
        return make_bid_records(
            f"B{bid_number}",
            *offers,
            winner_name=winner,
            winner_price=price,
            **office,
            **award,
        )

    bids = [
        make_ink_bid(
            1, 1, " x", "10", ("x", "L1", "10"), ("X ", "L1", "11"), ("y", "L2", "12")
        ),
        make_ink_bid(
            2,
            2,
            "X",
            "8",
            ("x", "L1", "8"),
            ("y", "L2", "2", "Disqualified"),
            ("z", "", "2"),
        ),
        make_ink_bid(3, 2, "x", "30", ("x", "L1", "30")),
        make_ink_bid(4, 3, "None", None, (None,), ("nan",)),
        make_ink_bid(5, 4, "y", "15", ("y", "L1", "15"), ("x", "L2", "14.995")),
        make_bid_records("B4", ("z",), item_category="Tar", winner_name="z"),
        make_bid_records("B6", ("w",), item_category="", winner_name="w"),
        make_bid_records("", ("x", "L1"), item_category="Ink", winner_name="x"),
    ]
    rows = [record for bid in bids for record in bid]
    return write_tables(tmp_path_factory.mktemp("market"), offer_records=rows)


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


EXPECTED_MARKET_REPORTS = {
    reports.top_repeat_winners: [(1, "X", 3), (2, "W", 1), (3, "Y", 1)],
    reports.top_competitive_categories: [
        (1, "Ink", 5, 2.2),
        (2, "", 1, 1.0),
        (3, "Tar", 1, 1.0),
    ],
    reports.category_concentration: [("Ink", 4, 2, "X", 0.75, 0.625)],
    reports.vendor_scorecard: [
        ("W", 1, 1, 0, 0, 1.0, 0.0),
        ("X", 4, 3, 1, 0, 0.75, 48.0),
        ("Y", 3, 1, 2, 1, 1 / 3, 15.0),
        ("Z", 2, 0, 0, 0, 0.0, 0.0),
    ],
    dataset.duplicate_vendors: [(1, "B1", "X", 2, 2, 2), (8, "B4", None, 2, 1, 0)],
    integrity.favoured_winners: [("Port", "North", "X", 3, 4, 0.75, 1, 0)],
    integrity.winner_streaks: [("B1", "Port", "North", "X", 3, day(1), day(2))],
    integrity.cobidding_pairs: [("X", "Y", 3, 4, 3, 0.75, 2, 1)],
    integrity.winner_rotation_pairs: [("X", "Y", 2, 1, 0.5)],
    integrity.quote_spread_screen: [("B2", 3, 4.0, 12**0.5 / 4, 2)],
    integrity.passed_over_quotes: [("B2", "X", 8.0, "Y", 2.0, 6.0, True)],
    integrity.last_purchase_price: [
        ("B1", "Port", "Ink", day(1), 5.0, None, None, None),
        ("B2", "Port", "Ink", day(2), 4.0, "B1", 5.0, 0.8),
        ("B3", "Port", "Ink", day(2), 15.0, "B1", 5.0, 3.0),
        ("B5", "Port", "Ink", day(4), 7.5, "B3", 15.0, 0.5),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_MARKET_REPORTS)
def test_reports_on_small_market(spark, market_dir, job):
    assert_same_rows(
        to_sorted_tuples(job(spark, market_dir)), EXPECTED_MARKET_REPORTS[job]
    )


def test_bid_outcomes_are_partitioned_by_month(spark, market_dir, tmp_path):
    outcomes_df = reports.bid_outcomes(spark, market_dir, str(tmp_path))
    assert to_sorted_tuples(
        outcomes_df, "bid_id", "offers", "named_vendors", "winner_name", "saving_pct"
    ) == [
        ("B1", 3, 2, "X", 50),
        ("B2", 3, 3, "X", 60),
        ("B3", 1, 1, "X", -50),
        ("B4", 3, 1, None, None),
        ("B5", 2, 2, "Y", 25),
        ("B6", 1, 1, "W", None),
    ]
    assert sorted(
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("*/*=*")
    ) == [1, 5]


def test_price_gaps_use_lowest_prices_and_allow_ties(spark):
    input_df = records(
        spark,
        make_bid_records(
            "A",
            ("a", "L1", "12"),
            ("b", "L1", "10"),
            ("c", "L2", "15"),
            ("d", "L2", "99"),
        ),
        make_bid_records("tie", ("a", "L1", "0"), ("b", "L2", "0")),
        make_bid_records("upside down", ("a", "L1", "9"), ("b", "L2", "8")),
        make_bid_records("unpriced", ("a", "L1", "9"), ("b", "L2", None)),
    )
    assert to_sorted_tuples(prices.gaps(input_df)) == [
        ("A", 10, 15, 5, 50),
        ("tie", 0, 0, 0, None),
    ]


def test_outliers_differ_from_median_by_more_than_threefold(spark):
    price_by_bid = {"a": 9, "b": 10, "c": 30, "d": 90, "e": 91}
    input_df = records(
        spark,
        *(
            make_purchase_records(bid_id, "Ink", price)
            for bid_id, price in price_by_bid.items()
        ),
    )
    assert to_sorted_tuples(
        prices.unit_price_outliers(input_df).filter("is_outlier")
    ) == [
        ("a", "Ink", 9, 5, 30, True),
        ("e", "Ink", 91, 5, 30, True),
    ]


def test_purchase_bursts_allow_gaps_up_to_fourteen_days(spark):
    timestamps = [
        "01-01-2025 9:00",
        "15-01-2025 9:00",
        "29-01-2025 9:00",
        "12-02-2025 9:01",
    ]
    office = {"organisation": "Port", "office": "North"}
    bids = [
        make_purchase_records(ts, "Ink", 5, award_date=f"{ts} AM", **office)
        for ts in timestamps
    ]
    bursts_df = awards.purchase_bursts(records(spark, *bids))
    assert to_sorted_tuples(bursts_df, "first_bid_id", "bids", "awarded_value") == [
        (timestamps[0], 3, 15)
    ]


def test_missing_winners(spark):
    input_df = records(
        spark,
        make_bid_records("fine", ("a", "L1", "1"), ("b", "l1", "1")),
        make_bid_records(
            "misspelt",
            ("a", "L10", "1"),
            ("b", " l-\xa01(S)", None, "Disqualified"),
            ("c", "l1"),
        ),
        make_bid_records("rejected", ("a", None, "1", " NON-COMPLIANT")),
        make_bid_records(
            "unpriced", ("a", "", "1", "disqualified"), ("b", "", "0"), ("c", "", "inf")
        ),
        make_bid_records(
            "unranked", ("a", "L2", "7"), ("b", None, "5"), ("c", None, "5")
        ),
    )
    assert to_sorted_tuples(audit.missing_winners(input_df)) == [
        ("misspelt", "rank_misspelt", 4, "B", None),
        ("rejected", "all_rejected", None, None, None),
        ("unpriced", "no_prices", None, None, None),
        ("unranked", "not_ranked", 11, "B", 5.0),
    ]


def test_audit_list(skew_spark):
    cartel_fields = {
        "ministry": "M",
        "organisation": "Port",
        "office": "North",
        "item_category": "Tar",
        "winner_name": "x",
        "award_date": "01-01-2025 9:00 AM",
    }
    input_df = records(
        skew_spark,
        *(
            make_bid_records(price, ("x",), ("y",), winner_price=price, **cartel_fields)
            for price in ("1", "2", "none")
        ),
        *(
            make_purchase_records(f"ink {price}", "Ink", price, vendors=2)
            for price in (1, 10, 11, 12, 99)
        ),
        make_bid_records(
            "dear", ("p", "", "5"), ("q", "", "5"), ("r", "L1", "8"), winner_price="8"
        ),
        make_bid_records(
            "excused",
            ("s", "", "5", "Disqualified"),
            ("t", "L1", "8"),
            winner_price="8",
        ),
        make_bid_records("alone", ("u",), (None,), ministry="M", winner_price="500"),
    )
    cartel_flags = "favoured_winner; split_purchase; ring"
    assert to_sorted_tuples(audit.audit_list(input_df)) == [
        ("1", "M", 2, 3, cartel_flags, 1),
        ("2", "M", 1, 3, cartel_flags, 2),
        ("alone", "M", 4, 1, "single_bidder", 500),
        ("dear", "", 1, 2, "passed_over; identical_quotes", 8),
        ("ink 99", "", 2, 1, "overpriced", 99),
        ("none", "M", 3, 3, cartel_flags, None),
    ]


def test_price_index_chains_months_by_shared_categories(spark):
    purchases = [
        ("Ink", 5, 1),
        ("Ink", 20, 1),
        ("Ink", 20, 2),
        ("Tar", 900, 2),
        ("Tar", 1350, 4),
    ]
    purchases += [("Van", 7, 3), ("Oil", 8, 5), ("Oil", 4, 6)]
    input_df = records(
        spark, *(make_purchase_records(str(i), *row) for i, row in enumerate(purchases))
    )
    expected = [(1, 2, 1, 100.0), (2, 2, 1, 200.0), (3, 1, 3, 100.0), (4, 1, 1, 300.0)]
    expected += [(5, 1, 5, 100.0), (6, 1, 5, 50.0)]
    assert_same_rows(
        to_sorted_tuples(price_levels.price_index(input_df)),
        [
            (date(2025, month, 1), count, date(2025, base, 1), index)
            for month, count, base, index in expected
        ],
    )


def test_competition_effect_matches_regression_on_category_dummies(spark):
    purchases = [
        ("Ink", 10, 1),
        ("Ink", 9, 2),
        ("Ink", 7, 5),
        ("Tar", 90, 2),
        ("Tar", 85, 4),
    ]
    bids = [
        make_purchase_records(str(i), *row[:2], vendors=row[2])
        for i, row in enumerate(purchases)
    ]
    input_df = records(
        spark, *bids, make_purchase_records("only", "Van", 3, ministry="M")
    )
    design = np.array(
        [
            [np.log2(n), category == "Ink", category == "Tar"]
            for category, _, n in purchases
        ]
    )
    (slope, *_), (rss,), *_ = np.linalg.lstsq(
        design, np.log([row[1] for row in purchases])
    )
    std_error = np.sqrt(rss / 2 * np.linalg.inv(design.T @ design)[0, 0])
    ratios = np.exp(slope + 1.96 * std_error * np.array([0, -1, 1])).tolist()
    expected = [("all", "*", 6, 3, *ratios), ("ministry", "", 5, 2, *ratios)]
    expected.append(("ministry", "M", 1, 1, None, None, None))
    assert_same_rows(
        to_sorted_tuples(price_levels.competition_effect(input_df)), expected
    )


@pytest.mark.parametrize(
    "job", [integrity.unit_price_index, integrity.competition_price_effect]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
