"""Match technical with financial rows that are stored as tables, and assemble vendor records.

Applies the same rules as ``evaluation``, but uses joins because a bid can have any number of
rows spread across partitions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.prices import clean_price, extract_price
from tenderlens.functions.text import is_filled, normalise_whitespace
from tenderlens.operators.cleaning import filter_with_bid_id
from tenderlens.scale.containment import containment_join
from tenderlens.scale.groups import SkewAwareGroups, first_per_key, lookup
from tenderlens.schemas import (
    BUYER_FIELDS,
    EVALUATION_FIELDS,
    FIRST_RANK,
    LISTING_FIELDS,
    RECORD_FIELDS,
)
from tenderlens.workspace import materialize

ROW_KEY = ["bid_id", "row_idx"]
_NAME_KEY = ["bid_id", "name"]


@dataclass(frozen=True)
class MatchResult:
    """The result of ``match``.

    ``rows`` holds the rows of both tables that have a vendor name, each with bid-level counts
    and the exactly matched ``quote``, if any. ``fallbacks`` holds the partially matched
    ``similar_quote`` for technical names with no exact match.
    """

    rows: DataFrame
    fallbacks: DataFrame

    @property
    def evaluations(self) -> DataFrame:
        """Return one row per named technical row, or per named financial row if a bid has none."""
        is_technical = F.col("is_technical")
        quote = F.coalesce("quote", "similar_quote")
        match_kind = (
            F.when(F.col("quote").isNotNull(), "exact")
            .when(F.col("similar_quote").isNotNull(), "partial")
            .otherwise("none")
        )
        column_choices = {
            "vendor_rank": (quote["vendor_rank"], F.col("vendor_rank")),
            "vendor_price": (quote["vendor_price"], F.col("vendor_price")),
            "num_bidders": (
                F.col("technical_rows").cast("int"),
                F.col("quotes").cast("int"),
            ),
            "match_kind": (match_kind, "financial_only"),
        }
        output_columns = {
            name: F.when(is_technical, technical_value).otherwise(financial_value)
            for name, (technical_value, financial_value) in column_choices.items()
        }
        evaluated = self.rows.filter(is_technical | ~F.col("is_evaluated"))
        matched = lookup(evaluated, self.fallbacks, _NAME_KEY, "left").withColumns(
            output_columns
        )
        return matched.select(*ROW_KEY, *EVALUATION_FIELDS, "match_kind")

    @property
    def audit(self) -> DataFrame:
        """Return the financial rows that are not matched to exactly one technical row.

        Each is flagged as ``overwritten`` (by a later row with the same name), ``unused`` or
        ``shared``.
        """
        fallback_counts = self.fallbacks.groupBy("bid_id", "similar_quote.row_idx").agg(
            F.sum("borrowers").alias("borrowers")
        )
        is_overwritten = F.col("row_idx") < F.col("quote.row_idx")
        match_count = F.when(is_overwritten, 0).otherwise(
            F.col("namesakes") + F.zeroifnull("borrowers")
        )
        finding = F.when(is_overwritten, "overwritten").when(match_count == 0, "unused")
        return (
            self.rows.filter(~F.col("is_technical") & F.col("is_evaluated"))
            .join(fallback_counts, ROW_KEY, "left")
            .filter(match_count != 1)
            .select(
                *ROW_KEY,
                "vendor_name",
                finding.otherwise("shared").alias("finding"),
                match_count.alias("rows_served"),
                F.col("vendor_rank").eqNullSafe(FIRST_RANK).alias("is_l1"),
            )
        )


def match(technical_rows: DataFrame, financial_rows: DataFrame) -> MatchResult:
    """Match each technical name to a quote by exact name, or else by the first partial match.

    The tables are unioned and grouped by bid and name, which resolves exact matches without a
    join. Only the unmatched names go through the containment join.
    """
    is_technical = F.col("is_technical")
    is_named = is_filled("name")
    quote_idx = F.when(~is_technical, F.col("row_idx"))
    bid_aggs = {
        "technical_rows": F.count_if(is_technical),
        "is_evaluated": F.bool_or(is_technical & is_named),
        "quotes": F.count_if(~is_technical & is_named),
    }
    name_aggs = {
        "quote": F.max_by(
            F.struct("row_idx", "vendor_rank", "vendor_price"), quote_idx
        ),
        "position": F.min(quote_idx),
        "namesakes": F.count_if(is_technical),
    }
    combined = technical_rows.withColumn("is_technical", F.lit(True)).unionByName(
        financial_rows.withColumn("is_technical", F.lit(False)),
        allowMissingColumns=True,
    )
    bid_groups = SkewAwareGroups.of(combined, "bid_id").transform(_normalize_rows)
    rows = materialize(
        bid_groups.with_aggregates(bid_aggs, "name", name_aggs).filter(is_named)
    )

    unmatched = (
        rows.filter(F.col("quote").isNull()).select(*_NAME_KEY, "namesakes").distinct()
    )
    candidate_quotes = rows.filter(quote_idx == F.col("position")).select(
        "bid_id", F.col("name").alias("quoted_name"), "position", "quote"
    )
    fallbacks = (
        containment_join(unmatched, candidate_quotes, "bid_id", "name", "quoted_name")
        .groupBy(*_NAME_KEY, F.col("namesakes").alias("borrowers"))
        .agg(F.min_by("quote", "position").alias("similar_quote"))
    )
    return MatchResult(rows, fallbacks)


def _normalize_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, normalise whitespace, parse the price and add the ``name`` match key."""
    text_columns = ("vendor_name", "vendor_rank", "status_flag", "remarks")
    cleaned = rows.distinct().select(
        *ROW_KEY,
        "is_technical",
        *[normalise_whitespace(column).alias(column) for column in text_columns],
        extract_price("price_text").alias("vendor_price"),
    )
    return cleaned.withColumn("name", F.lower("vendor_name"))


def assemble_records(
    listings: DataFrame, buyers: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """Build one raw record per evaluation of a listed bid, with its listing, buyer and winner.

    Bid attributes come from the first listing. The buyer record overrides the listing's buyer
    name even when it is blank or missing. The winner is the first row ranked L1.
    """
    valid_listings = (
        filter_with_bid_id(listings)
        .select("listing_id", *LISTING_FIELDS)
        .drop(*BUYER_FIELDS)
    )
    ranked_first = evaluations.filter(F.col("vendor_rank") == FIRST_RANK).select(
        *ROW_KEY,
        F.col("vendor_name").alias("winner_name"),
        F.col("vendor_price").alias("winner_price"),
    )
    winners = first_per_key(ranked_first, ["bid_id"], ["row_idx"]).drop("row_idx")
    bids = (
        first_per_key(valid_listings, ["bid_id"], ["listing_id"])
        .join(buyers.dropDuplicates(["bid_id"]), "bid_id", "left")
        .fillna("", subset=BUYER_FIELDS)
        .join(winners, "bid_id", "left")
    )
    return lookup(evaluations, bids, ["bid_id"]).select(*RECORD_FIELDS, "row_idx")


def compare_price_parsing(financial_rows: DataFrame) -> DataFrame:
    """Parse each price with both the extraction and cleaning rules, and flag mismatches."""
    parsed = financial_rows.dropDuplicates(ROW_KEY).select(
        *ROW_KEY,
        extract_price("price_text").alias("price_extracted"),
        clean_price("price_text").alias("price_cleaned"),
    )
    return parsed.withColumn(
        "differs", ~F.equal_null("price_extracted", "price_cleaned")
    )
