"""Tests that compare sketch-based reports with exact counts."""

import pytest
from pyspark.sql import functions as F

from tenderlens.analytics.vendors import frequent_bidders
from tenderlens.plans import reports, sql
from tests.support import to_sorted_tuples, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(statement, data_dir):
    return run_sql(sql.with_relations(statement), data_dir)[1]


def test_frequent_bidders_when_cardinality_exceeds_sketch_capacity(skew_spark):
    row_id = F.col("id")
    vendor = F.when(row_id % 1000 == 0, "Just enough").when(
        row_id % 1300 == 1, "Too few"
    )
    records_df = skew_spark.range(400_000, numPartitions=3).select(
        F.lit("A").alias("bid_id"),
        vendor.otherwise(row_id.cast("string")).alias("vendor_name"),
    )
    [(name, estimate, total)] = to_sorted_tuples(frequent_bidders(records_df))
    assert (name, total) == ("JUST ENOUGH", 400_000) and 400 <= estimate <= 444
