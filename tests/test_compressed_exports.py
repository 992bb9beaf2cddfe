"""Tests for compressed dataset exports."""

import gzip

from tenderlens.plans.dataset import summarise_records
from tests.support import table


def test_gzip_exports_match_uncompressed_exports(spark, tmp_path):
    rows = [{"vendor_name": "Åsa", "vendor_price": "5"}, {"remarks": 'a "b",\nc'}]
    records_df = table(spark, "offer_records", rows).drop("bid_id").coalesce(1)
    summarise_records(records_df, f"{tmp_path}/plain", export=True)
    summarise_records(records_df, f"{tmp_path}/packed", export=True, compression="gzip")
    for name in ("dataset_csv", "dataset_json"):
        [plain_path] = tmp_path.glob(f"plain/{name}/part-*")
        [gzip_path] = tmp_path.glob(f"packed/{name}/part-*.gz")
        assert gzip.decompress(gzip_path.read_bytes()) == plain_path.read_bytes()
