"""Test intermediate table cleanup and the helpers that control which rows are shuffled."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tenderlens.analytics.dominance import dominance
from tenderlens.models.markets import markets
from tenderlens.scale.components import connected_components
from tenderlens.scale.groups import BITMAP_WORDS, bitmap_prefilter
from tenderlens.scale.parallel import repartition_small_scan
from tenderlens.workspace import IntermediateTables, resolve_shared_folder
from tests.support import create_df, to_sorted_tuples, settings, table


def test_cleanup_deletes_intermediate_tables_and_retains_result(spark):
    with IntermediateTables(spark) as intermediates:
        intermediate_df = intermediates.store(spark.range(3))
        paths = [Path(urlparse(path).path) for path in intermediate_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
        result_df = intermediates.keep(intermediate_df.filter("id > 0"))
    assert not any(path.exists() for path in paths)
    assert to_sorted_tuples(result_df) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (partial(connected_components, one_end="bid_id", other_end="vendor_name"), 5),
        (partial(dominance, iterations=2), 3),
        (markets, 3),
    ],
)
def test_iterative_jobs_retain_only_result_table(spark, job, rows):
    offers = [
        {"bid_id": bid_id, "vendor_name": name, "vendor_rank": f"L{rank}"}
        for bid_id, names in (("1", "AB"), ("2", "BC"))
        for rank, name in enumerate(names, 1)
    ]
    shared_dir = Path(resolve_shared_folder(spark))
    existing_paths = set(shared_dir.glob("*/step-*"))
    result_df = job(table(spark, "offer_records", offers))
    assert len(set(shared_dir.glob("*/step-*")) - existing_paths) == 1
    assert len(result_df.collect()) == rows


def test_repartitions_only_scans_with_few_splits(spark, tmp_path):
    path = str(tmp_path / "with space")
    spark.range(100_000).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert (
        repartition_small_scan(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert repartition_small_scan(df) is df


def test_bitmap_prefilter_keeps_only_matching_and_colliding_keys(spark):
    lookup_keys = [-65, -1, 0, 63, 64]
    colliding_key = 64 * BITMAP_WORDS
    df = create_df(
        spark, "key long", [(key,) for key in (*range(-70, 70), colliding_key)]
    )
    filtered_df = bitmap_prefilter(
        df, create_df(spark, "key long", [(key,) for key in lookup_keys]), "key"
    )
    assert to_sorted_tuples(filtered_df) == [
        (key,) for key in (*lookup_keys, colliding_key)
    ]
