"""Recommend vendors to invite to a tender, based on participation in similar past tenders.

A tender belongs to several *contexts*, from 'this office buying this product family' to the
global context of all tenders. A vendor's score is its highest participation rate in any of them.
Because the score is a maximum, a tender's top vendors are always among the top vendors of its
contexts, so the model only needs to store those.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.text import is_filled
from tenderlens.models.catalogue import Catalogue
from tenderlens.models.predictions import Scored, is_before
from tenderlens.operators.bids import BUYER_KEY, bids, aggregate_bid_vendors
from tenderlens.scale.groups import find_hot_keys, lookup, top_per_key
from tenderlens.sources.tables import read_output, write_table
from tenderlens.workspace import materialize

NUM_RECOMMENDATIONS = 10
CONTEXTS = ((*BUYER_KEY, "family"), ("state", "family"), BUYER_KEY, ("family",), ())

# The participation rate is (count - discount) / (bids + smoothing), which penalises small contexts.
_DISCOUNT = 0.5
_SMOOTHING = 5


@dataclass(frozen=True)
class Recommender:
    """Vendor recommender holding a product catalogue and each context's top vendors by ``score``."""

    catalogue: Catalogue
    favourites: DataFrame

    @classmethod
    def fit(cls, tenders: DataFrame, bid_vendors: DataFrame) -> Self:
        """Fit on one row per bid and the distinct (``bid_id``, ``vendor_name``) pairs."""
        catalogue = Catalogue.learn(tenders)
        bid_contexts = materialize(_build_contexts(tenders, catalogue))
        context = F.explode("contexts").alias("context")
        context_sizes = (
            bid_contexts.select(context)
            .groupBy("context")
            .agg(F.count("*").alias("bids"))
        )
        vendor_counts = (
            lookup(bid_vendors, bid_contexts, ["bid_id"])
            .select(context, "vendor_name")
            .groupBy("context", "vendor_name")
            .count()
        )
        top_vendors = top_per_key(
            vendor_counts,
            ["context"],
            [F.desc("count"), "vendor_name"],
            NUM_RECOMMENDATIONS,
        )
        score = (F.col("count") - _DISCOUNT) / (F.col("bids") + _SMOOTHING)
        scored = top_vendors.join(context_sizes, "context").select(
            "context", "vendor_name", score.alias("score")
        )
        return cls(catalogue, scored)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            Catalogue.load(spark, model_dir),
            read_output(spark, model_dir, "favourites"),
        )

    def save(self, model_dir: str) -> None:
        """Write the model's tables."""
        self.catalogue.save(model_dir)
        write_table(self.favourites, model_dir, "favourites")

    def suggest(self, tenders: DataFrame) -> DataFrame:
        """Return the top vendors for each tender, with their 1-based rank in ``place``."""
        bid_contexts = materialize(_build_contexts(tenders, self.catalogue))
        contexts = bid_contexts.select("bid_id", F.explode("contexts").alias("context"))
        # The global context applies to every tender. Inline its few top vendors to avoid a join.
        is_global = F.col("context") == _context_key(())
        global_literals = [
            F.struct(F.lit(row.vendor_name), F.lit(row.score))
            for row in self.favourites.filter(is_global).take(NUM_RECOMMENDATIONS)
        ]
        global_scores = F.array(*global_literals).cast(
            "array<struct<vendor_name: string, score: double>>"
        )
        specific_contexts = contexts.filter(~is_global)
        scores = (
            lookup(
                specific_contexts,
                self.favourites,
                ["context"],
                hot=find_hot_keys(specific_contexts, ["context"]),
            )
            .select("bid_id", "vendor_name", "score")
            .union(bid_contexts.select("bid_id", F.inline(global_scores)))
            .groupBy("bid_id", "vendor_name")
            .agg(F.max("score").alias("score"))
        )
        top_vendors = top_per_key(
            scores, ["bid_id"], [F.desc("score"), "vendor_name"], NUM_RECOMMENDATIONS
        )
        return top_vendors.select("bid_id", "place", "vendor_name")


def recommend(records: DataFrame, cutoff: date, model_dir: str) -> Scored:
    """Train on bids before ``cutoff`` and recommend vendors for bids on or after it.

    A hit is a recommended vendor that actually bid. The baseline always recommends the most
    active vendors overall.
    """
    bid_details = bids(records).select(
        "bid_id", "award_time", "item_category", "state", *BUYER_KEY
    )
    tenders = materialize(bid_details)
    bid_vendors = materialize(
        aggregate_bid_vendors(records).select("bid_id", "vendor_name")
    )
    train_df = tenders.filter(is_before(cutoff))
    test_df = tenders.filter(~is_before(cutoff))
    Recommender.fit(train_df, bid_vendors).save(model_dir)
    model = Recommender.load(records.sparkSession, model_dir)
    recommendations = materialize(model.suggest(test_df))

    baseline_vendors = model.favourites.filter(F.col("context") == _context_key(()))
    test_bid_vendors = lookup(bid_vendors, test_df, ["bid_id"], "left_semi")
    metrics = {
        "model_hits": recommendations.join(
            bid_vendors.hint("merge"), ["bid_id", "vendor_name"]
        ).count(),
        "baseline_hits": lookup(
            test_bid_vendors, baseline_vendors, ["vendor_name"], "left_semi"
        ).count(),
    }
    return Scored(recommendations, metrics)


def _context_key(fields: tuple[str, ...]) -> Column:
    """Build a JSON key such as '{"family":"KERB STONE"}', or null if any field is missing."""
    if not fields:
        return F.lit("{}")
    return F.when(F.forall(F.array(*fields), is_filled), F.to_json(F.struct(*fields)))


def _build_contexts(tenders: DataFrame, catalogue: Catalogue) -> DataFrame:
    context_keys = F.array_compact(F.array(*map(_context_key, CONTEXTS)))
    return catalogue.classify(tenders).select("bid_id", context_keys.alias("contexts"))
