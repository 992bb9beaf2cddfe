"""Tests that market detection joins only the edges of nodes that changed market."""

from tenderlens.models import markets
from tenderlens.workspace import IntermediateTables
from tests.support import create_df, to_sorted_tuples


def test_market_weights_update_joins_only_affected_edges(spark, monkeypatch):
    join_row_counts = []
    original_lookup = markets.lookup
    monkeypatch.setattr(
        markets,
        "lookup",
        lambda *args: join_row_counts.append(args[0].count()) or original_lookup(*args),
    )
    offers = [(1, 60, bid, 10) for bid in range(6)] + [(2, 10, 5, 10)]
    edges_df = create_df(
        spark, "vendor long, vendor_strength long, bid long, weight long", offers
    )
    before_df, after_df = (
        create_df(spark, "bid long, market long", enumerate([7] * 5 + [last_market]))
        for last_market in (7, 8)
    )
    with IntermediateTables(spark) as intermediates:
        market_weights = markets._MarketWeights(intermediates, edges_df, "vendor")
        assert to_sorted_tuples(market_weights.to(before_df)) == [
            (1, 60, 7, 60),
            (2, 10, 7, 10),
        ]
        assert to_sorted_tuples(market_weights.to(after_df)) == [
            (1, 60, 7, 50),
            (1, 60, 8, 10),
            (2, 10, 8, 10),
        ]
    assert join_row_counts == [7, 2]
