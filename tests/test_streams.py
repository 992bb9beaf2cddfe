"""Test streaming jobs across micro-batches: late data, restarts and batch replays."""

import math
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenderlens import files
from tenderlens.sources import commits
from tenderlens.streaming.listings import ResultDelay
from tenderlens.streaming.pages import FetchHealth
from tenderlens.streaming.records import AnomalyAlerts, InsightRefresh
from tenderlens.streaming.state import StreamHistory
from tests.support import NOON, create_arrow_table, create_df, to_sorted_tuples, table


def run_batch(job, crash=False, **tables):
    """Run one micro-batch. If ``crash`` is set, fail after the writes to force a replay."""
    input_dir = Path(job.folder) / "inbox"
    for name, rows in tables.items():
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows), input_dir / name / f"{uuid.uuid4()}.parquet"
        )
    if crash:

        def apply_then_fail(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            raise ConnectionError("lost")

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="lost"):
            job.start(str(input_dir)).awaitTermination()
        del job.apply
    job.start(str(input_dir)).awaitTermination()
    return job.result()


def make_offer_record(record_id, bid_id, rank, price, **extra_fields):
    fields = {
        "record_id": record_id,
        "bid_id": bid_id,
        "vendor_rank": rank,
        "vendor_price": price,
    }
    return fields | extra_fields


def test_fetch_is_counted_once_per_sliding_window(spark, tmp_path):
    job = FetchHealth(spark, str(tmp_path))
    run_batch(job, result_pages=[{"url": "a"}])
    windows_df = run_batch(
        job, crash=True, result_pages=[{"url": "a"}, {"url": "a", "html": ""}]
    )
    assert to_sorted_tuples(windows_df, "window_start", "fetches", "failure_pct") == [
        (NOON - timedelta(hours=hours), 2, 50.0) for hours in (18, 12, 6, 0)
    ]


def test_result_delay_joins_listings_and_fetches_in_any_arrival_order(spark, tmp_path):
    def make_fetch(fetch_id, url, **delay):
        fetched_at = NOON + timedelta(**delay)
        return {"fetch_id": fetch_id, "url": url, "html": "", "fetched_at": fetched_at}

    def make_listing(listing_id, url):
        return {"listing_id": listing_id, "bid_id": "A", "result_page_url": url}

    job = ResultDelay(spark, str(tmp_path))
    fetches = [make_fetch(1, "a", days=1, microseconds=1), make_fetch(2, "b", days=1)]
    delays_df = run_batch(job, listings=[make_listing(1, "a")], result_pages=fetches)
    assert to_sorted_tuples(delays_df) == [(1, "A", None, None, True)]
    fetches = [make_fetch(3, "a", seconds=1.9), make_fetch(4, "b", seconds=-1)]
    delays_df = run_batch(
        job, crash=True, listings=[make_listing(2, "b")], result_pages=fetches
    )
    assert to_sorted_tuples(delays_df) == [
        (1, "A", 3, 1, False),
        (2, "A", 2, 86400, False),
    ]


def test_late_records_raise_and_retract_alerts(spark, tmp_path):
    job = AnomalyAlerts(spark, str(tmp_path))
    first_batch = [
        make_offer_record(1, "A", "L2", "9"),
        make_offer_record(2, "B", "L1", "9", winner_price="9"),
    ]
    assert to_sorted_tuples(run_batch(job, offer_records=first_batch)) == [
        ("A", "Missing L1 vendor in bid", 1, 1)
    ]
    late_batch = [
        make_offer_record(3, "A", "L1", "8"),
        make_offer_record(4, "B", None, "8"),
    ]
    alerts_df = run_batch(job, crash=True, offer_records=late_batch)
    assert to_sorted_tuples(alerts_df) == [
        ("B", "Winner price > minimum vendor price", 1, 2)
    ]


def test_late_records_retract_stale_summary_values(spark, tmp_path):
    job = InsightRefresh(spark, str(tmp_path))
    l2_prices = {"A": "1.5", "B": "1e300", "C": "inf"}
    first_batch = [
        make_offer_record(10 + i, bid, "L1", "1", winner_name="Old")
        for i, bid in enumerate(l2_prices)
    ]
    first_batch += [
        make_offer_record(20 + i, bid, "L2", l2_prices[bid])
        for i, bid in enumerate(l2_prices)
    ]
    assert ("avg_l1_l2_gap", 0, "", math.inf) in to_sorted_tuples(
        run_batch(job, offer_records=first_batch)
    )
    late_batch = [
        make_offer_record(i, bid, "L2", "3", winner_name="New")
        for i, bid in enumerate(l2_prices)
    ]
    summary = to_sorted_tuples(run_batch(job, crash=True, offer_records=late_batch))
    assert ("avg_l1_l2_gap", 0, "", 1.5) in summary and (
        "total_vendors",
        0,
        "",
        9.0,
    ) in summary
    assert [row for row in summary if row[1]] == [("top_repeat_winners", 1, "NEW", 3.0)]


def test_late_record_matches_bid_after_replayed_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits.BatchLog, "compact_every", 1)
    job = AnomalyAlerts(spark, str(tmp_path))
    run_batch(job, offer_records=[make_offer_record(1, "A", "L2", "9")])
    run_batch(job, crash=True, offer_records=[make_offer_record(2, "B", "L2", "9")])
    alerts_df = run_batch(
        job,
        offer_records=[
            make_offer_record(3, "A", "L3", "9"),
            make_offer_record(4, "B", "L1", "9"),
        ],
    )
    assert to_sorted_tuples(alerts_df) == [("A", "Missing L1 vendor in bid", 2, 1)]


def test_files_read_per_batch_stay_constant_as_history_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "SHELF_COMMITS", 2)
    history = StreamHistory(spark, str(tmp_path), "id long", "id")
    history.compact_every, history.rows_per_file = 1, 10
    late_df = create_df(spark, "id long", [(-1,), (10,), (39,), (9999,)])
    for batch_id in range(8):
        history.add(
            spark.range(20 * batch_id, 20 * batch_id + 20, numPartitions=1), batch_id
        )
        if batch_id in (1, 5, 7):
            matched_df = history.recall(late_df, batch_id + 1)
            assert (
                to_sorted_tuples(matched_df) == [(10,), (39,)]
                and len(matched_df.inputFiles()) == 2
            )
    assert [(commit.first, commit.number) for commit in history.commits(before=7)] == [
        (0, 3),
        (4, 5),
        (6, 6),
    ]

    glob_calls, original_glob = [], files.glob
    monkeypatch.setattr(
        files, "glob", lambda *args: glob_calls.append(args) or original_glob(*args)
    )
    assert history.read().count() == 160 and len(glob_calls) == 2
