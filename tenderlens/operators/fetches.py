"""Filter, deduplicate and summarise the log of result page fetch attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.scale.groups import last_per_key
from tenderlens.scale.parallel import repartition_small_scan

FETCH_ORDER = ("fetched_at", "fetch_id")


def get_fetched_pages(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return ``fetch_id``, ``columns`` and ``html`` for every successful fetch.

    Duplicates are kept. Callers deduplicate after parsing to avoid shuffling HTML.
    """
    pages = repartition_small_scan(fetches.select("fetch_id", *columns, "html"))
    return pages.filter(F.col("html").isNotNull())


def select_effective_fetches(fetches: DataFrame) -> DataFrame:
    """Return each ``url`` with the ``fetch_id`` of its latest success, or else latest failure."""
    fetch_metadata = fetches.select(
        "url", F.col("html").isNotNull().alias("has_page"), *FETCH_ORDER
    )
    return last_per_key(fetch_metadata, ["url"], ["has_page", *FETCH_ORDER]).select(
        "url", "fetch_id"
    )


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successfully fetched page for each URL, ignoring later failures."""
    pages = fetches.filter(F.col("html").isNotNull()).select(
        "url", "fetch_id", "fetched_at", "html"
    )
    return last_per_key(pages, ["url"], FETCH_ORDER)


def count_fetches(fetches: DataFrame) -> DataFrame:
    """Count the fetches, failed fetches and distinct HTML versions for each URL."""
    version_counts = fetches.groupBy("url", F.sha2("html", 256).alias("digest")).agg(
        F.count_distinct("fetch_id").alias("fetches")
    )
    failed_count = F.when(F.col("digest").isNull(), F.col("fetches")).otherwise(0)
    return version_counts.groupBy("url").agg(
        F.sum("fetches").alias("fetches"),
        F.sum(failed_count).alias("failed_fetches"),
        F.count("digest").alias("html_versions"),
    )
