"""Jobs that backfill a stream from the stored tables and return the output written so far.

To resume with live data afterwards, call ``start`` on the same streaming job and output directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.sources.tables import read_table
from tenderlens.streaming.listings import NewBids, OfferIngest, ResultDelay
from tenderlens.streaming.pages import FetchHealth, PageUpserts
from tenderlens.streaming.records import AnomalyAlerts, InsightRefresh
from tenderlens.streaming.replay import backfill
from tenderlens.workspace import resolve_output_folder


def stream_offer_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, clean and write each bid once as its listings arrive; return the vendor columns."""
    folder = resolve_output_folder(spark, "stream_offer_ingest", output_dir)
    job = OfferIngest(spark, folder, read_table(spark, data_dir, "result_pages"))
    return backfill(job, data_dir).select(
        "bid_id",
        "row_idx",
        "award_date",
        "vendor_name",
        "vendor_rank",
        "vendor_price",
        "status_flag",
        "winner_name",
        "winner_price",
        "duplicate_vendor_flag",
        "anomaly_reason",
    )


def stream_insight_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the insight summary as vendor records arrive."""
    folder = resolve_output_folder(spark, "stream_insight_refresh", output_dir)
    return backfill(InsightRefresh(spark, folder), data_dir)


def stream_page_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the evaluations for each result URL as new and revised pages arrive."""
    folder = resolve_output_folder(spark, "stream_page_upserts", output_dir)
    return backfill(PageUpserts(spark, folder), data_dir)


def stream_new_bids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each bid when it first appears on a search page."""
    return backfill(
        NewBids(spark, resolve_output_folder(spark, "stream_new_bids", output_dir)),
        data_dir,
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fetch failure rate over one-day windows that slide every six hours."""
    folder = resolve_output_folder(spark, "stream_fetch_health", output_dir)
    return backfill(FetchHealth(spark, folder), data_dir)


def stream_result_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the delay from each listing to its result page, marking it overdue after one day."""
    folder = resolve_output_folder(spark, "stream_result_delay", output_dir)
    return backfill(ResultDelay(spark, folder), data_dir)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise and clear anomaly alerts per bid as vendor records arrive; return the open alerts."""
    folder = resolve_output_folder(spark, "stream_anomaly_alerts", output_dir)
    return backfill(AnomalyAlerts(spark, folder), data_dir)
