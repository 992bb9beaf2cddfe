"""Detect changes between result page revisions and upsert revised bids into stored records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.evaluation import evaluated_pages
from tenderlens.operators.fetches import FETCH_ORDER
from tenderlens.scale.groups import lookup
from tenderlens.scale.sequences import OrderedGroups


def detect_vendor_changes(pages: DataFrame) -> DataFrame:
    """Return the vendors added, removed or changed between consecutive fetches of a URL.

    Fetches without vendors are skipped. If a fetch has duplicate vendors, the first row is used.
    """
    vendor_quotes = _find_revised_fetches(pages).select(
        "fetch_id",
        "url",
        F.col("before.fetch_id").alias("previous_fetch_id"),
        F.size("before.quotes").alias("old_quotes"),
        F.posexplode(F.concat("before.quotes", "quotes")).alias("at", "mention"),
    )

    def get_first_quote(condition: Column) -> Column:
        return F.min_by("mention.quote", F.when(condition, F.col("at")))

    is_old = F.col("at") < F.col("old_quotes")
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        vendor_quotes.groupBy(
            "fetch_id", "mention.vendor_name", "url", "previous_fetch_id"
        )
        .agg(
            get_first_quote(is_old).alias("old"), get_first_quote(~is_old).alias("new")
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "fetch_id",
            "vendor_name",
            "url",
            "previous_fetch_id",
            change_kind.alias("change_kind"),
            old["rank"].alias("old_rank"),
            new["rank"].alias("new_rank"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def _find_revised_fetches(pages: DataFrame) -> DataFrame:
    """Return fetches whose ``quotes`` differ from the previous fetch, held in ``before``."""

    def build_vendor_quote(row: Column) -> Column:
        quote = F.struct(
            row["vendor_rank"].alias("rank"), row["vendor_price"].alias("price")
        )
        return F.struct(
            F.upper(row["vendor_name"]).alias("vendor_name"), quote.alias("quote")
        )

    evaluated = evaluated_pages(pages.select("url", *FETCH_ORDER, "html"))
    fetches = evaluated.withColumn(
        "quotes", F.transform("evaluations", build_vendor_quote)
    )
    history = OrderedGroups.of(
        fetches.drop("evaluations").distinct(), ["url"], FETCH_ORDER
    )
    lagged = history.with_previous("before", F.struct("fetch_id", "quotes")).rows
    return lagged.filter(F.col("before.quotes") != F.col("quotes"))


def replace_bids(existing: DataFrame, revised: DataFrame) -> DataFrame:
    """Upsert by ``bid_id``, replacing all existing records of each bid in ``revised``."""
    unchanged = lookup(
        existing, revised.select("bid_id").distinct(), ["bid_id"], "left_anti"
    )
    return unchanged.unionByName(revised)


def build_replacement_report(
    before: DataFrame, revised: DataFrame, after: DataFrame
) -> DataFrame:
    """Report each bid's ``replace_bids`` action and its old and new offer count and min price."""

    def aggregate_offers(records: DataFrame, suffix: str) -> DataFrame:
        return records.groupBy("bid_id").agg(
            F.count("*").alias(f"offers_{suffix}"),
            F.min("vendor_price").alias(f"lowest_price_{suffix}"),
        )

    merge_action = (
        F.when(F.col("offers_revised").isNull(), "kept")
        .when(F.col("offers_before").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        aggregate_offers(after, "after")
        .join(aggregate_offers(before, "before"), "bid_id", "left")
        .join(aggregate_offers(revised, "revised"), "bid_id", "left")
        .select(
            "bid_id",
            merge_action.alias("merge_action"),
            F.coalesce("offers_before", F.lit(0)).alias("offers_before"),
            "offers_after",
            "lowest_price_before",
            "lowest_price_after",
        )
    )
