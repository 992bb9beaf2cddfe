"""Tests that normalised tables are built and joined without shuffling bid columns per offer."""

import re

import pytest

from tenderlens.operators.cleaning import clean_records
from tenderlens.schemas import DATASET_FIELDS
from tenderlens.sources import database
from tenderlens.sources.database import DatabaseTables
from tests.support import assert_same_rows, to_sorted_tuples, settings, table

QUANTITIES = ("1", None, "", "1", None)
RECORDS = [
    {"bid_id": "A", "num_bidders": 5, "quantity": quantity} for quantity in QUANTITIES
]


def test_offer_and_buyer_columns_are_not_shuffled_together(spark, tmp_path, capsys):
    tables = DatabaseTables.write(
        clean_records(table(spark, "offer_records", RECORDS)), str(tmp_path)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tables.joined().explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange.*\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert exchanges and not any(
        "record_id#" in exchange and "address#" in exchange for exchange in exchanges
    )


def test_skewed_bid_versions_are_keyed_by_first_record_id(skew_spark, tmp_path):
    tables = DatabaseTables.write(
        clean_records(table(skew_spark, "offer_records", RECORDS)), str(tmp_path)
    )
    tables.validate()
    assert to_sorted_tuples(
        tables.joined(), "record_id", "bid_version_key", "quantity"
    ) == [
        (1, 1, "1"),
        (2, 2, None),
        (3, 3, ""),
        (4, 1, "1"),
        (5, 2, None),
    ]


def test_version_key_assignment_adds_one_sort_and_copies_no_columns(
    spark, tmp_path, monkeypatch, capsys
):
    materialized_dfs = []
    original_materialize = database.materialize
    monkeypatch.setattr(
        database,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    DatabaseTables.write(
        clean_records(table(spark, "offer_records", RECORDS)), str(tmp_path)
    )
    materialized_dfs[0].select("*").explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 2
    assert "struct(" not in plan and "normalized_vendor_name" not in plan


@pytest.mark.parametrize("session", ["spark", "skew_spark"])
def test_versions_distinguish_null_from_empty_and_duplicate_ids_fail_validation(
    request, session, tmp_path
):
    records = [
        {"bid_id": "A", "office": "x"},
        {"bid_id": "A", "state": "x"},
        {"bid_id": "A", "state": "x", "office": ""},
        {"bid_id": "A", "bid_value": "0", "winner_price": "inf"},
        {"bid_id": "A", "bid_value": "-0", "winner_price": "Infinity"},
        {"bid_id": "A", "winner_price": "inf"},
        {"bid_id": "A", "bid_value": "0", "winner_price": "inf", "record_id": 5},
        {"bid_id": "B"},
        {"bid_id": ""},
        {"bid_id": None},
    ]
    records = [{"num_bidders": 1, **record} for record in records]
    cleaned_df = clean_records(
        table(request.getfixturevalue(session), "offer_records", records)
    )
    tables = DatabaseTables.write(cleaned_df, str(tmp_path))
    joined_df = tables.joined()
    assert to_sorted_tuples(joined_df, "record_id", "bid_version_key") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (5, 4),
        (6, 6),
        (8, 8),
    ]
    assert_same_rows(
        to_sorted_tuples(joined_df, *DATASET_FIELDS),
        to_sorted_tuples(cleaned_df, *DATASET_FIELDS),
    )
    with pytest.raises(ValueError, match="offers has 2 rows for the key 5"):
        tables.validate()


def test_empty_input_produces_empty_tables(spark, tmp_path):
    tables = DatabaseTables.write(
        clean_records(table(spark, "offer_records", [])), str(tmp_path)
    )
    tables.validate()
    assert all(df.isEmpty() for df in (*tables, tables.joined()))
