"""Tests that the stages building the audit list shuffle only narrow rows."""

import re

import pytest

from tenderlens.analytics.audit import audit_list
from tenderlens.operators.bids import bids
from tenderlens.scale import groups, overlap
from tenderlens.sources.tables import read_records
from tests.support import create_df, to_sorted_tuples, table, write_tables


def test_bid_columns_are_not_shuffled_per_vendor(spark, capsys):
    records_df = table(
        spark, "offer_records", [{"bid_id": "A", "vendor_name": name} for name in "XXY"]
    )
    bids_df = bids(records_df).select("ministry", "named_vendors")
    bids_df.explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange.*\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert [
        exchange.count("#") for exchange in exchanges if "vendor_name#" in exchange
    ] == [2]
    assert to_sorted_tuples(bids_df) == [(None, 2)]


def test_candidate_pair_join_excludes_string_columns(spark, monkeypatch):
    join_inputs = []
    original_join = overlap.tiled_join
    monkeypatch.setattr(
        overlap,
        "tiled_join",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    sets = {"Z": "abc", "M": "ab", "A": "bcde"}
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    pairs_df = overlap.find_overlapping_sets(
        create_df(spark, "owner string, element string", rows), 2
    )
    assert to_sorted_tuples(pairs_df) == [
        ("A", "Z", 4, 3, 2, 2 / 5),
        ("M", "Z", 2, 3, 2, 2 / 3),
    ]
    assert "string" not in join_inputs[0].schema.simpleString()


def test_audit_screens_shuffle_by_bid_and_vendor_once(
    spark, tmp_path, monkeypatch, capsys
):
    offers = [{"bid_id": bid, "vendor_name": name} for bid in "ABC" for name in "XY"]
    records_df = read_records(spark, write_tables(tmp_path, offer_records=offers))
    original_checkpoint = type(records_df).checkpoint
    monkeypatch.setattr(
        type(records_df),
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )
    audit_list(records_df).explain()
    plans = capsys.readouterr().out
    assert len(re.findall(r"hashpartitioning\(bid_id#\d+, vendor_name#", plans)) == 1


@pytest.mark.parametrize("session", ["spark", "skew_spark"])
def test_audit_list_handles_nulls_and_duplicate_records(request, session):
    shared_fields = {
        "organisation": "Port",
        "office": "North",
        "item_category": "Tar",
        "winner_name": "x",
        "award_date": "01-01-2025 9:00 AM",
        "ministry": "M",
    }
    offers = [
        {"bid_id": bid, "vendor_name": name, **shared_fields}
        for bid in "123"
        for name in "xy"
    ]
    offers += [
        {"bid_id": bid, "vendor_name": name, "vendor_price": price}
        for bid, quotes in {
            None: [("x", "5")],
            "": [("y", "5")],
            "nameless": [(None, "5"), ("nan", "5"), (" ", "5")],
            "spellings": [("a", "5"), (" A ", "5"), (None, "5")],
            "unpriced": [("b", "5"), ("c", "5"), ("d", None), ("e", "0")],
            "tied": [("f", "9"), ("f", "5"), ("g", "5"), ("h", "7")],
        }.items()
        for name, price in quotes
    ]
    records_df = table(request.getfixturevalue(session), "offer_records", offers)
    bid_rigging_flags = "favoured_winner; split_purchase; ring"
    assert to_sorted_tuples(audit_list(records_df.union(records_df))) == [
        *[(str(rank), "M", rank, 3, bid_rigging_flags, None) for rank in (1, 2, 3)],
        ("spellings", "", 1, 1, "single_bidder", None),
        ("tied", "", 2, 1, "identical_quotes", None),
    ]


def test_empty_input_returns_empty_audit_list(spark, empty_dir):
    assert audit_list(read_records(spark, empty_dir)).isEmpty()


def test_hash_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    keys = [(None, None), (None, 1), ("", 1), ("a", 1), ("a", 1), ("a", 2), ("b", None)]
    df, filter_keys_df = (
        create_df(spark, "name string, run long", rows) for rows in (keys, keys[:5])
    )
    assert (
        to_sorted_tuples(groups.hash_prefilter(df, filter_keys_df, df.columns))
        == keys[:5]
    )
    monkeypatch.setattr(groups, "HASH_SIEVE_BITS", 1)
    assert (
        to_sorted_tuples(groups.hash_prefilter(df, filter_keys_df, df.columns)) == keys
    )
