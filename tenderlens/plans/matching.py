"""Jobs that process technical and financial rows whose source pages were not retained."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.matching import (
    MatchResult,
    assemble_records,
    match,
    compare_price_parsing,
)
from tenderlens.sources.tables import read_table, write_table
from tenderlens.workspace import materialize, resolve_output_folder


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quoted price and report mismatches between the extraction and cleaning parsers."""
    return compare_price_parsing(read_table(spark, data_dir, "financial_rows"))


def match_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each technically evaluated vendor to its quote by exact or fuzzy name match."""
    return _load_and_match(spark, data_dir).evaluations


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched or reused quotes; an unmatched L1 quote leaves its bid without a winner."""
    return _load_and_match(spark, data_dir).audit


def assemble_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw vendor records built from listings, buyer records and matched evaluations."""
    records = assemble_records(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "buyer_records"),
        materialize(match_vendors(spark, data_dir)),
    )
    return write_table(
        records, resolve_output_folder(spark, "assemble_offers", output_dir), "records"
    )


def _load_and_match(spark: SparkSession, data_dir: str) -> MatchResult:
    technical_rows = read_table(spark, data_dir, "technical_rows")
    return match(technical_rows, read_table(spark, data_dir, "financial_rows"))
