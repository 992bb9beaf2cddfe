"""Tests that dominance score iterations shuffle only numeric columns."""

import pytest

from tenderlens.analytics.dominance import dominance
from tenderlens.workspace import IntermediateTables
from tests.support import to_sorted_tuples, table


def test_iterations_exclude_vendor_names(spark, monkeypatch):
    stored_dfs = []
    original_store = IntermediateTables.store
    monkeypatch.setattr(
        IntermediateTables,
        "store",
        lambda self, df: stored_dfs.append(df) or original_store(self, df),
    )
    offers = [("1", "A", "L1"), ("1", "B", "L2"), ("2", "B", "L1"), ("2", "C", "L2")]
    records = [
        dict(zip(("bid_id", "vendor_name", "vendor_rank"), offer)) for offer in offers
    ]
    scores_df = dominance(
        table(spark, "offer_records", records), iterations=1, damping=1.0
    )
    expected = {"A": 4 / 9, "B": 4 / 9, "C": 1 / 9}
    assert dict(to_sorted_tuples(scores_df, "vendor_name", "score")) == pytest.approx(
        expected
    )
    [iteration_df] = [df for df in stored_dfs if "received" in df.columns]
    assert iteration_df.dtypes == [("winner", "bigint"), ("received", "double")]
