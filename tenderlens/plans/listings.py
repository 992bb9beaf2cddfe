"""Jobs that process search pages and bid listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import backlog, listings
from tenderlens.operators.cards import harvest
from tenderlens.sources.commits import CommittedTable
from tenderlens.sources.exports import LISTINGS, write_json
from tenderlens.sources.json_arrays import read_listing_files
from tenderlens.sources.snapshots import archive_snapshots, read_archive
from tenderlens.sources.tables import read_table, write_table
from tenderlens.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def harvest_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one listing per card from the stored search pages and write them as JSON."""
    folder = resolve_output_folder(spark, "harvest_listings", output_dir)
    cards = harvest(read_table(spark, data_dir, "listing_pages").drop("fetched_at"))
    return spark.read.json(write_json(cards, folder, LISTINGS), cards.schema)


def import_listing_files(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON listing files and return all listings, with any validation error in ``problem``.

    Writes valid rows to the ``listings`` table, invalid rows to ``quarantine``, and the list of
    files that could not be read to ``unreadable_files``.
    """
    folder = resolve_output_folder(spark, "import_listing_files", output_dir)
    loaded = read_listing_files(spark, files_dir)
    validated = listings.with_validation_error(loaded.rows)
    write_table(
        validated.filter(F.col("problem").isNull()).drop("problem"), folder, "listings"
    )
    write_table(validated.filter(F.col("problem").isNotNull()), folder, "quarantine")
    if unreadable_count := write_table(
        loaded.unreadable, folder, "unreadable_files"
    ).count():
        log.warning(
            "%d files are unreadable; see %s/unreadable_files.parquet",
            unreadable_count,
            folder,
        )
    return validated


def archive_listing_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each search page's latest HTML and list the snapshots with sizes and checksums."""
    folder = resolve_output_folder(spark, "archive_listing_snapshots", output_dir)
    archive_snapshots(read_table(spark, data_dir, "listing_pages"), folder)
    return read_archive(spark, folder).select(
        "page_num",
        "snapshot_id",
        "crawl_id",
        "fetched_at",
        F.octet_length("html").cast("long").alias("html_bytes"),
        F.sha2("html", 256).alias("html_sha256"),
    )


def pending_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bids pending for the next run, with their URLs and previous failures."""
    return backlog.work_list(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "offer_records"),
        read_table(spark, data_dir, "past_failures"),
    )


def upsert_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert search page cards into the current listings table, keeping one row per bid."""
    folder = resolve_output_folder(spark, "upsert_listings", output_dir)
    existing = listings.get_latest_listings(read_table(spark, data_dir, "listings"))
    existing = existing.withColumn("merge_action", F.lit("kept"))
    table = CommittedTable(spark, f"{folder}/current_listings", existing.schema)
    if not table.commits():
        table.replace(existing)
    cards = harvest(read_table(spark, data_dir, "listing_pages"))
    table.replace(listings.upsert_cards(table.read(), cards))
    return table.read()


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each bid's listing with validity intervals (SCD Type 2)."""
    history = listings.build_version_history(read_table(spark, data_dir, "listings"))
    return write_table(
        history, resolve_output_folder(spark, "listing_history", output_dir), "history"
    )
