"""Read pages saved as individual HTML files into the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_search_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_<number>.html`` files under ``path`` as a single ``listing_pages`` crawl."""
    page_num = F.regexp_extract("stem", r"^page_([0-9]+)\z", 1).try_cast("int")
    return (
        _read_html_files(spark, path)
        .filter(page_num.isNotNull())
        .select(
            F.col("id").alias("snapshot_id"),
            F.lit(0).cast("long").alias("crawl_id"),
            page_num.alias("page_num"),
            "fetched_at",
            "html",
        )
    )


def read_result_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<percent-encoded URL>.html`` files under ``path`` as ``result_pages``."""
    return _read_html_files(spark, path).select(
        F.col("id").alias("fetch_id"),
        F.coalesce(F.try_url_decode("stem"), "stem").alias("url"),
        "fetched_at",
        F.lit(None).cast("string").alias("error"),
        "html",
    )


def _read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with a path hash as ``id`` and modification time as ``fetched_at``."""
    pages = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True
    )
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return pages.select(
        F.xxhash64("_metadata.file_path").alias("id"),
        F.regexp_replace(F.url_decode("_metadata.file_name"), r"\.html\z", "").alias(
            "stem"
        ),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.col("value").alias("html"),
    )
