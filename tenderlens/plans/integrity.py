"""Jobs that screen awards and vendors for favouritism, collusion and duplicate identities."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.analytics import audit, awards, collusion, names, price_levels, prices
from tenderlens.analytics.dominance import dominance
from tenderlens.sources.tables import read_records, read_table, write_table
from tenderlens.workspace import resolve_output_folder


def favoured_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offices where one vendor won at least three awards and at least 25% of the total."""
    return awards.favoured_winners(read_records(spark, data_dir))


def winner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three or more consecutive awards from an office to the same vendor."""
    return awards.winner_streaks(read_records(spark, data_dir))


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more bids per office and category, with gaps of at most 14 days."""
    return awards.purchase_bursts(read_records(spark, data_dir))


def quote_spread_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price dispersion for each bid with at least three quotes."""
    return prices.quote_spread(read_records(spark, data_dir))


def passed_over_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List awards priced above the lowest quote, along with the lowest bidder."""
    return prices.passed_over(read_records(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag awards whose unit price differs from the category median by more than a factor of 3."""
    return prices.unit_price_outliers(read_records(spark, data_dir))


def last_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each award's unit price with the previous one for its organisation and category."""
    return prices.last_purchases(read_records(spark, data_dir))


def cobidding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendor pairs that co-occur in at least three bids."""
    return collusion.cobidding_pairs(read_records(spark, data_dir))


def winner_rotation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendor pairs that rotate between first and second place."""
    return collusion.rotation_pairs(read_records(spark, data_dir))


def bidding_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors that mostly bid together into bidding rings (potential cartels)."""
    return collusion.rings(read_records(spark, data_dir))


def approx_rival_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendor pairs with at least 50% overlap in the offices they bid to."""
    return collusion.rivals(read_records(spark, data_dir))


def vendor_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor by the strength of the competitors it has beaten."""
    return dominance(read_records(spark, data_dir))


def similar_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of vendor names with an edit distance of one."""
    return names.one_slip_apart(read_records(spark, data_dir))


def vendor_alias_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an alias table mapping long and short name variants to a canonical vendor."""
    folder = resolve_output_folder(spark, "vendor_alias_clusters", output_dir)
    aliases = names.alias_clusters(
        read_table(spark, data_dir, "technical_rows"),
        read_table(spark, data_dir, "financial_rows"),
    )
    return write_table(aliases, folder, "aliases")


def bid_audit_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit list of bids flagged by any check, prioritised within each ministry."""
    folder = resolve_output_folder(spark, "bid_audit_list", output_dir)
    return write_table(
        audit.audit_list(read_records(spark, data_dir)), folder, "audit_list"
    )


def explain_missing_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause and the likely winner for each bid with no L1 vendor."""
    return audit.missing_winners(read_records(spark, data_dir))


def unit_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly unit price index, controlling for changes in product mix."""
    return price_levels.price_index(read_records(spark, data_dir))


def competition_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-category difference in unit price when the bidder count doubles."""
    return price_levels.competition_effect(read_records(spark, data_dir))
