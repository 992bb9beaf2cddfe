"""Test that HTML parsing keeps only a few pages in memory per task."""

import weakref

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tenderlens.operators.html import PageExtractor, parse_html
from tenderlens.operators.page_tables import TABLES


def count_retained_pages(spark, html_col):
    """Parse 1,000 pages in one task and count, for each, the earlier results still in memory."""
    result_refs = []

    class Result(list):
        pass

    def count_live_results(page):
        result = Result([sum(ref() is not None for ref in result_refs)])
        result_refs.append(weakref.ref(result))
        return result

    pages_df = spark.range(1000, numPartitions=1).withColumn("html", html_col)
    rows = parse_html(
        pages_df, held=PageExtractor(count_live_results, ArrayType(LongType()))
    ).collect()
    assert [row.id for row in rows] == list(range(1000))
    return [row.held[0] for row in rows]


def test_results_are_emitted_in_small_batches(spark):
    html_col = F.when(F.col("id") % 7 > 0, F.repeat(F.lit("x"), 20_000))
    assert max(count_retained_pages(spark, html_col)) < 100


def test_limits_arrow_input_batch_size(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    html_col = F.concat(F.repeat(F.lit("x"), 20_000), "id")
    pages_df = (
        spark.newSession().range(2000, numPartitions=1).withColumn("html", html_col)
    )
    parse_html(pages_df, tables=TABLES)
    sizes = [
        row.size for row in pages_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) > 40e6
    assert max(sizes) < 5e6


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    parse_html(session.range(1).withColumn("html", F.lit("")), tables=TABLES)
    assert session.conf.get(config_key) == "32m"
