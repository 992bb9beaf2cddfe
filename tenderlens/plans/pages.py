"""Jobs that process fetched result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import buyers, evaluation, fetches, page_tables, revisions
from tenderlens.sources.tables import read_table, write_table
from tenderlens.workspace import resolve_output_folder


def current_result_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest page for each result URL and return fetch statistics per URL."""
    folder = resolve_output_folder(spark, "current_result_pages", output_dir)
    attempts = read_table(spark, data_dir, "result_pages")
    latest_pages = write_table(fetches.get_latest_pages(attempts), folder, "page_store")
    checksums = latest_pages.withColumn("html_sha256", F.sha2("html", 256)).drop("html")
    return fetches.count_fetches(attempts).join(checksums, "url", "left")


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page's table cells with their table, row and cell indices."""
    return page_tables.extract_table_cells(_read_pages(spark, data_dir))


def evaluation_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each page's technical and financial tables and their column roles."""
    return page_tables.detect_layouts(_read_pages(spark, data_dir))


def extract_technical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vendor statuses and remarks from each page's technical table."""
    return page_tables.extract_vendor_rows(
        _read_pages(spark, data_dir), page_tables.TECHNICAL
    )


def extract_financial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vendor prices and ranks from each page's financial table."""
    return page_tables.extract_vendor_rows(
        _read_pages(spark, data_dir), page_tables.FINANCIAL
    )


def extract_buyer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the buyer's identity and location from each page."""
    return buyers.buyer_details(_read_pages(spark, data_dir))


def evaluate_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each page's technical and financial tables into one evaluation per vendor."""
    return evaluation.evaluations(_read_pages(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table layouts by month to detect redesigns that the header rules do not cover."""
    return page_tables.count_headers_by_month(
        _read_pages(spark, data_dir, "fetched_at")
    )


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vendor, rank and price changes between consecutive fetches of a page."""
    return revisions.detect_vendor_changes(
        _read_pages(spark, data_dir, "url", "fetched_at")
    )


def _read_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return fetches.get_fetched_pages(
        read_table(spark, data_dir, "result_pages"), *columns
    )
