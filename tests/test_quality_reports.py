"""Test status, format, conflict and totals reports against hand-computed results."""

from tenderlens.analytics.competition import category_competition, winner_counts
from tenderlens.operators.cleaning import build_status_mapping
from tests.support import to_sorted_tuples, table


def records(spark, columns, *rows):
    return table(
        spark, "offer_records", [dict(zip(columns.split(), row)) for row in rows]
    )


def test_status_mapping_lists_raw_and_normalised_values(spark):
    statuses = [" qualified", " qualified", "NON-COMPLIANT", "", None]
    assert to_sorted_tuples(
        build_status_mapping(records(spark, "status_flag", *zip(statuses)))
    ) == [
        ("", "", False, 1),
        (" qualified", "Qualified", False, 2),
        ("NON-COMPLIANT", "Non-Compliant", True, 1),
    ]


def test_winner_counts_use_first_record_per_bid(spark):
    rows = [
        ("1", "acme"),
        ("1", "Bolt"),
        ("2", " ACME"),
        ("3", "nan"),
        ("", "Acme"),
        ("4", "Colt"),
    ]
    wins_df = winner_counts(records(spark, "bid_id winner_name", *rows))
    assert to_sorted_tuples(wins_df) == [("ACME", 2), ("COLT", 1)]


def test_bid_is_counted_in_each_of_its_categories(spark):
    rows = [
        ("1", "Ink"),
        ("1", "Ink"),
        ("1", "Tar"),
        ("2", "Ink"),
        ("3", None),
        (None, "Tar"),
    ]
    competition_df = category_competition(records(spark, "bid_id item_category", *rows))
    assert to_sorted_tuples(competition_df) == [("Ink", 2, 1.5), ("Tar", 1, 1.0)]
