"""Jobs that clean, validate, summarise and export the stored vendor records."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tenderlens.operators import cleaning, flags, insights, quality
from tenderlens.scale.parallel import run_concurrently
from tenderlens.schemas import DATASET_FIELDS
from tenderlens.sources import exports
from tenderlens.sources.database import DatabaseTables
from tenderlens.sources.summary import (
    QUALITY,
    SUMMARY,
    summary_document,
    write_document,
)
from tenderlens.sources.tables import read_records, write_table
from tenderlens.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def clean_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned, flagged dataset and quality metrics; quarantine rows with no bid ID."""
    folder = resolve_output_folder(spark, "clean_offers", output_dir)
    records = read_records(spark, data_dir)
    dataset = cleaning.clean_records(records).select("record_id", *DATASET_FIELDS)
    observation = Observation()
    observed = dataset.observe(observation, *quality.quality_counts(dataset))
    written, _ = run_concurrently(
        spark,
        lambda: write_table(observed, folder, "dataset"),
        lambda: write_table(
            cleaning.filter_missing_bid_id(records), folder, "quarantine"
        ),
    )
    write_document(spark, observation.get, f"{folder}/{QUALITY}")
    log.info("Cleaned the vendor records: %s", observation.get)
    return written


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw vendor or winner name to its normalised form."""
    return cleaning.build_name_mapping(read_records(spark, data_dir))


def clean_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw status to its normalised form and a rejection flag."""
    return cleaning.build_status_mapping(read_records(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's bid value, vendor price and winner price as numbers."""
    records = read_records(spark, data_dir)
    return cleaning.normalise(
        records.select("record_id", "bid_value", "vendor_price", "winner_price")
    )


def duplicate_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendors that appear more than once in the same bid."""
    return quality.duplicate_groups(read_records(spark, data_dir))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records flagged by an anomaly rule, with the reasons."""
    bids = cleaning.normalise_bids(read_records(spark, data_dir))
    flagged = flags.with_anomalies(bids).filter("anomaly_flag")
    return flagged.select("record_id", "bid_id", "anomaly_reason")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that are quarantined, flagged or missing a price after cleaning."""
    return quality.quality_report(read_records(spark, data_dir))


def unreadable_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable price and date strings by format pattern."""
    return quality.unreadable_formats(read_records(spark, data_dir))


def conflicting_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bids whose records have conflicting categories, dates, values or winners."""
    return quality.conflicts(read_records(spark, data_dir))


def insight_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise participation, price gaps, top winners, top categories and data quality."""
    return summarise_records(read_records(spark, data_dir), output_dir)


def summarise_records(
    records: DataFrame,
    output_dir: str | None = None,
    export: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Clean raw records using the available columns, then write and return their summary.

    If ``export`` is set, also write the cleaned dataset as CSV and JSON. These exports are many
    times larger than the input; ``compression`` sets their codec, such as 'gzip'.
    """
    folder = resolve_output_folder(records.sparkSession, "insight_summary", output_dir)
    dataset = cleaning.clean_records(records)
    if export:
        dataset = materialize(dataset)
        exports.write_dataset_csv(dataset, folder, compression)
        exports.write_dataset_json(dataset, folder, compression)
    summary = materialize(insights.summarise(dataset))
    write_document(
        records.sparkSession, summary_document(summary), f"{folder}/{SUMMARY}"
    )
    return summary


def export_database_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned dataset as relational tables, validate keys, and return their join."""
    folder = resolve_output_folder(spark, "export_database_tables", output_dir)
    records = read_records(spark, data_dir)
    write_table(cleaning.filter_missing_bid_id(records), folder, "quarantine")
    tables = DatabaseTables.write(cleaning.clean_records(records), folder)
    tables.validate()
    return tables.joined()


def export_dataset_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned dataset as CSV and read it back."""
    folder = resolve_output_folder(spark, "export_dataset_csv", output_dir)
    path = exports.write_dataset_csv(
        cleaning.clean_records(read_records(spark, data_dir)), folder
    )
    return exports.read_dataset_csv(spark, path)


def export_dataset_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned dataset as JSON and read it back."""
    folder = resolve_output_folder(spark, "export_dataset_json", output_dir)
    path = exports.write_dataset_json(
        cleaning.clean_records(read_records(spark, data_dir)), folder
    )
    return exports.read_dataset_json(spark, path)
