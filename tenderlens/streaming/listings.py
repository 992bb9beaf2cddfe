"""Streaming jobs for search pages and listings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tenderlens import schemas
from tenderlens.functions.text import is_filled
from tenderlens.operators.backlog import unprocessed
from tenderlens.operators.cards import PORTAL_URL, harvest
from tenderlens.operators.cleaning import (
    clean_records,
    filter_with_bid_id,
    filter_missing_bid_id,
)
from tenderlens.operators.extraction import ResultPages, decide
from tenderlens.scale.parallel import run_concurrently
from tenderlens.scale.sequences import OrderedGroups
from tenderlens.sources.commits import CommittedTable, KeyedTable
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.state import (
    StreamHistory,
    deduplicate_stream,
    append_and_get_history,
)
from tenderlens.workspace import materialize


class NewBids(StreamJob):
    """Writes one announcement per bid, taken from its first card, to an append-only table."""

    inputs = ("listing_pages",)

    def __init__(self, spark: SparkSession, folder: str, portal_url: str = PORTAL_URL):
        super().__init__(spark, folder)
        self.portal_url = portal_url
        self.announcements = CommittedTable(
            spark,
            f"{folder}/announcements",
            "bid_id string, snapshot_id long, card_idx int, item_category string, "
            "result_page_url string, announced_at timestamp_ntz",
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        cards = harvest(pages, self.portal_url).withColumnRenamed(
            "fetched_at", "announced_at"
        )
        announcements = cards.select(self.announcements.schema.names)
        return deduplicate_stream(announcements, "bid_id", ["snapshot_id", "card_idx"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.announcements.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.announcements.read()


class OfferIngest(StreamJob):
    """Extracts, cleans and appends each listed bid once, using a static table of fetches.

    Pages are parsed and persisted at initialization, so micro-batches never scan HTML and a
    restart parses only new pages. A bid that fails or has no vendors is retried the next time it
    is listed. Failed listings go to ``failures``; listings without a bid ID go to ``quarantine``.
    """

    inputs = ("listings",)

    def __init__(self, spark: SparkSession, folder: str, fetches: DataFrame):
        super().__init__(spark, folder)
        self.pages = _parse_incrementally(ResultPages.of(fetches), f"{folder}/pages")
        schema = StructType([*schemas.DATASET, StructField("row_idx", IntegerType())])
        self.dataset = CommittedTable(spark, f"{folder}/dataset", schema)
        self.failures = CommittedTable(
            spark, f"{folder}/failures", "bid_id string, url string, error string"
        )
        self.quarantine = CommittedTable(
            spark, f"{folder}/quarantine", schemas.TABLES["listings"]
        )
        self.ingested = StreamHistory(
            spark, f"{folder}/ingested", "bid_id string", "bid_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingested_bid_ids = self.ingested.recall(filter_with_bid_id(batch_df), batch_id)
        extraction = decide(
            materialize(unprocessed(batch_df, ingested_bid_ids)), self.pages
        )

        def write_records() -> None:
            commit = self.dataset.append(
                clean_records(materialize(extraction.records)), batch_id
            )
            new_bid_ids = (
                self.dataset.read_commits([commit]).select("bid_id").distinct()
            )
            self.ingested.add(new_bid_ids, batch_id)

        run_concurrently(
            batch_df.sparkSession,
            write_records,
            lambda: self.failures.append(extraction.failures, batch_id),
            lambda: self.quarantine.append(filter_missing_bid_id(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.dataset.read()


def _parse_incrementally(pages: ResultPages, path: str) -> DataFrame:
    """Return parsed pages for ``pages.deciding``, parsing and appending any not yet at ``path``."""
    schema = pages.parse(pages.deciding).schema.toNullable()
    table = CommittedTable(pages.fetches.sparkSession, path, schema)
    table.append(
        pages.parse(pages.deciding.join(table.read(), "fetch_id", "left_anti"))
    )
    return materialize(table.read().join(pages.deciding, "fetch_id", "left_semi"))


class ResultDelay(StreamJob):
    """Measures the delay between each listing and the next successful fetch of its result page.

    A listing is ``overdue`` until a fetch made within ``max_delay`` arrives. A stream-stream join
    would pair every listing of a URL with every fetch of it, so the streams are instead unioned
    and ordered by time per URL, and each listing is matched to the next fetch (an as-of join).
    """

    inputs = ("listings", "result_pages")

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = timedelta(days=1)
    ):
        super().__init__(spark, folder)
        self.patience = max_delay
        self.delays = KeyedTable(
            spark,
            f"{folder}/delays",
            "listing_id long, bid_id string, fetch_id long, delay_seconds long, overdue boolean",
            keys=["listing_id"],
        )

    def prepare(self, listings: DataFrame, fetches: DataFrame) -> DataFrame:
        listing_events = filter_with_bid_id(listings).select(
            F.col("result_page_url").alias("url"),
            F.col("collected_at").alias("time"),
            "listing_id",
            "bid_id",
        )
        fetch_events = fetches.filter(F.col("html").isNotNull()).select(
            "url", F.col("fetched_at").alias("time"), "fetch_id"
        )
        return listing_events.unionByName(
            fetch_events, allowMissingColumns=True
        ).filter(is_filled("url"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = append_and_get_history(
            batch_df, batch_id, f"{self.folder}/events", "url"
        )
        # Listings have a null fetch_id, so they sort before fetches with the same timestamp.
        events_by_url = OrderedGroups.of(
            batch_df.union(history_df).distinct(),
            ["url"],
            ["time", "fetch_id", "listing_id"],
        )
        is_fetch = F.col("fetch_id").isNotNull()
        events = events_by_url.with_next(
            "next", F.when(is_fetch, F.struct("fetch_id", "time"))
        ).rows
        delay = F.col("next.time") - F.col("time")
        is_on_time = F.coalesce(delay <= F.lit(self.patience), F.lit(False))
        delays = events.filter(~is_fetch).select(
            "listing_id",
            "bid_id",
            F.when(is_on_time, F.col("next.fetch_id")).alias("fetch_id"),
            F.when(is_on_time, delay.cast("long")).alias("delay_seconds"),
            (~is_on_time).alias("overdue"),
        )
        self.delays.upsert(delays, batch_id)

    def result(self) -> DataFrame:
        return self.delays.current()
