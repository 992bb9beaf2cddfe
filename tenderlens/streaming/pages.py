"""Streaming jobs for result page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.evaluation import evaluated_pages
from tenderlens.operators.fetches import FETCH_ORDER
from tenderlens.scale.groups import last_per_key
from tenderlens.schemas import EVALUATION_FIELDS
from tenderlens.sources.commits import CommittedTable, KeyedTable
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.state import deduplicate_stream


class PageUpserts(StreamJob):
    """Upserts each URL's evaluations from its latest fetch that contains a vendor.

    A URL's evaluations are stored in a single row, so they are replaced atomically.
    """

    inputs = ("result_pages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pages = KeyedTable(
            spark,
            f"{folder}/evaluations",
            "url string, fetch_id long, evaluations array<struct<row_idx: int, "
            "vendor_name: string, vendor_rank: string, vendor_price: double, "
            "status_flag: string, remarks: string, num_bidders: int>>",
            keys=["url"],
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        pages = fetches.filter(F.col("html").isNotNull()).select(
            "url", *FETCH_ORDER, "html"
        )
        return last_per_key(evaluated_pages(pages), ["url"], FETCH_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pages.upsert(batch_df.drop("fetched_at"), batch_id)

    def result(self) -> DataFrame:
        evaluations = self.pages.current().select(
            "url", "fetch_id", F.inline("evaluations")
        )
        return evaluations.select("url", "row_idx", "fetch_id", *EVALUATION_FIELDS)


class FetchHealth(StreamJob):
    """Counts fetches and failures over sliding windows to help detect portal outages."""

    inputs = ("result_pages",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self.window = F.window("fetched_at", length, slide)
        self.counts = CommittedTable(
            spark,
            f"{folder}/windows",
            "window_start timestamp_ntz, window_end timestamp_ntz, "
            "fetches long, failures long, failure_pct double",
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        failure_flag = F.col("html").isNull().cast("long").alias("failures")
        attempts = fetches.select("fetch_id", "fetched_at", failure_flag)
        return deduplicate_stream(attempts, "fetch_id", ["fetched_at"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.select(self.window, "failures").select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).alias("fetches"),
            "failures",
        )
        totals = (
            increments.unionByName(
                self.counts.read(before=batch_id).drop("failure_pct")
            )
            .groupBy("window_start", "window_end")
            .agg(F.sum("fetches").alias("fetches"), F.sum("failures").alias("failures"))
            .withColumn("failure_pct", 100 * F.col("failures") / F.col("fetches"))
        )
        self.counts.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
