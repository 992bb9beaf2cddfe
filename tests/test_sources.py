"""Test exports, persisted tables and file sources."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tenderlens.operators.cleaning import clean_records
from tenderlens.schemas import LISTING_FILE
from tenderlens.sources import json_arrays
from tenderlens.sources.commits import CommittedTable, KeyedTable
from tenderlens.sources.tables import read_table
from tenderlens.workspace import resolve_shared_folder
from tests.support import create_df, to_sorted_tuples, table

EDGE_CASE_TEXTS = [
    " a ",
    '"b", c',
    "d\\",
    "e\nf",
    "g\rh",
    "i\r\nj",
    "#k",
    "कवि",
    '""',
    "l" * 9000,
]


def read_lines(output_dir):
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for file in part_files for line in file.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def dataset(spark):
    records = [
        {
            "bid_id": "A",
            "remarks": text,
            "quantity": "",
            "award_date": "05-06-2025 9:00 PM",
        }
        for text in EDGE_CASE_TEXTS
    ]
    return clean_records(table(spark, "offer_records", records))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    committed_table = CommittedTable(spark, str(tmp_path), "id long")
    first_commit = committed_table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        committed_table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "stopped").isNull())
        )
    assert to_sorted_tuples(committed_table.read()) == [(0,), (1,), (2,)]
    committed_table.replace(committed_table.read().filter("id > 1"))
    assert committed_table.superseded() == []
    committed_table.append(spark.range(5, 6))
    assert to_sorted_tuples(committed_table.read()) == [(2,), (5,)]
    assert [Path(path).name for path in committed_table.superseded()] == [
        Path(first_commit.path).name
    ]


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "key int, value int", keys=["key"])
    keyed_table.compact_every = 2
    for batch_id in (0, 1, 1, 2, 2, 3):
        changes = [(-1, batch_id), (batch_id, None)]
        keyed_table.upsert(create_df(spark, "key int, value int", changes), batch_id)
    assert to_sorted_tuples(keyed_table.current()) == [
        (-1, 3),
        (0, None),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert [commit.number for commit in keyed_table.commits()] == [2, 3]


def test_missing_record_ids_are_assigned_in_input_order(spark, tmp_path):
    records = [
        {"bid_id": "B", "vendor_price": 2.5},
        {"bid_id": "A", "vendor_price": None},
    ]
    (tmp_path / "saved.json").write_text(json.dumps(records, indent=4))
    records_df = json_arrays.read_record_files(spark, str(tmp_path / "saved.json")).rows
    expected = [(0, "B", "2.5"), (1, "A", None)]
    assert (
        to_sorted_tuples(records_df, "record_id", "bid_id", "vendor_price") == expected
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
