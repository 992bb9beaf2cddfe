"""Streaming jobs for vendor records, where a bid's records may span multiple micro-batches.

A late-arriving record can change the result for its entire bid. Each batch therefore loads the
history of the affected bids and reapplies the batch rules to those bids only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import flags, insights
from tenderlens.operators.cleaning import filter_with_bid_id, normalise
from tenderlens.scale.groups import SkewAwareGroups
from tenderlens.scale.parallel import run_concurrently
from tenderlens.schemas import PRICE_FIELDS
from tenderlens.sources.commits import CommittedTable, KeyedTable
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.state import append_and_get_history
from tenderlens.workspace import materialize

_RULE_FIELDS = ("bid_id", "record_id", "vendor_rank", *PRICE_FIELDS)


class AnomalyAlerts(StreamJob):
    """Maintains the open alerts for each bid, retracting those invalidated by later records."""

    inputs = ("offer_records",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "bid_id string, "
            "alerts array<struct<reason: string, flagged_records: long, first_record_id: long>>",
            keys=["bid_id"],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return normalise(filter_with_bid_id(records).select(*_RULE_FIELDS))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = append_and_get_history(
            batch_df, batch_id, f"{self.folder}/records", "bid_id"
        )
        alert = F.struct("reason", "flagged_records", "first_record_id")
        # A bid has at most one alert per rule. Upsert bids with none too, to clear stale alerts.
        open_alerts = F.collect_list(F.when(F.col("reason").isNotNull(), alert)).alias(
            "alerts"
        )
        bids = SkewAwareGroups.of(materialize(batch_df.union(history_df)), "bid_id")
        self.alerts.upsert(
            flags.alerts(bids).groupBy("bid_id").agg(open_alerts), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.current().select("bid_id", F.inline("alerts"))


class InsightRefresh(StreamJob):
    """Publishes the cumulative insight summary after every micro-batch.

    Running totals are updated incrementally by subtracting the affected bids' previous
    contributions and adding their new ones.
    """

    inputs = ("offer_records",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tally = CommittedTable(
            spark,
            f"{folder}/tally",
            "metric string, subject string, amount double, bids long",
        )
        self.summary = CommittedTable(
            spark,
            f"{folder}/summary",
            "metric string, place int, subject string, metric_value double",
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        fields = (*_RULE_FIELDS, "item_category", "vendor_name", "winner_name")
        return normalise(filter_with_bid_id(records).select(*fields))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = materialize(
            append_and_get_history(
                batch_df, batch_id, f"{self.folder}/records", "bid_id"
            )
        )
        old_contributions, new_contributions = run_concurrently(
            batch_df.sparkSession,
            lambda: _tally(history_df),
            lambda: _tally(batch_df.union(history_df)),
        )
        totals = insights.revise_tally(
            self.tally.read(before=batch_id), old_contributions, new_contributions
        )
        self.tally.replace(totals, batch_id)
        self.summary.replace(insights.summary_of(self.tally.read()), batch_id)

    def result(self) -> DataFrame:
        if self.summary.commits():
            return self.summary.read()
        return insights.summary_of(self.tally.read())


def _tally(offers: DataFrame) -> DataFrame:
    return insights.tally(flags.with_flags(SkewAwareGroups.of(offers, "bid_id")))
