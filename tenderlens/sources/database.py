"""Normalize the clean dataset into four tables for loading into a relational database."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.scale.groups import SkewAwareGroups, find_hot_keys, lookup
from tenderlens.schemas import BUYER_FIELDS, DATASET_FIELDS
from tenderlens.sources.tables import write_table
from tenderlens.workspace import materialize

KEYS = ("bid_version_key", "buyer_key", "vendor_key", "winner_key")

_VERSION_FIELDS = (
    "bid_id",
    "item_category",
    "quantity",
    "bid_value",
    "award_date",
    "result_page_url",
    "num_bidders",
    "winner_price",
    "winner_name",
    *BUYER_FIELDS,
)
_NO_RECORD_ID = -(2**63)


class DatabaseTables(NamedTuple):
    """Tables linked only by foreign keys. A bid with conflicting records has multiple versions."""

    buyers: DataFrame
    vendors: DataFrame
    bid_versions: DataFrame
    offers: DataFrame

    @classmethod
    def write(cls, dataset: DataFrame, folder: str) -> Self:
        """Normalize the dataset and write its tables. Surrogate keys are persisted before use."""

        def build_dimension(rows: DataFrame, key: str) -> DataFrame:
            return rows.distinct().select(
                F.monotonically_increasing_id().alias(key), "*"
            )

        dataset = dataset.select("record_id", *DATASET_FIELDS).drop(
            "normalized_vendor_name"
        )
        dataset = materialize(_with_bid_version_key(dataset))
        names = dataset.select(F.explode(F.array("vendor_name", "winner_name"))).toDF(
            "vendor_name"
        )
        vendors = write_table(
            build_dimension(names.dropna(), "vendor_key"), folder, "vendors"
        )
        buyers = write_table(
            build_dimension(dataset.select(*BUYER_FIELDS), "buyer_key"),
            folder,
            "buyers",
        )
        first_records = dataset.filter(F.col("bid_version_key") == _record_key())
        versions = materialize(
            first_records.select("bid_version_key", *_VERSION_FIELDS)
        )

        offers = _join_with_salting(
            dataset.drop(*_VERSION_FIELDS), (vendors, ["vendor_name"])
        )
        offers = offers.drop("vendor_name")
        keyed_versions = _join_with_salting(
            versions,
            (buyers, BUYER_FIELDS),
            (_alias_as_winners(vendors), ["winner_name"]),
        )
        return cls(
            buyers,
            vendors,
            write_table(
                keyed_versions.drop(*BUYER_FIELDS, "winner_name"),
                folder,
                "bid_versions",
            ),
            write_table(offers, folder, "offers"),
        )

    def validate(self) -> None:
        """Raise ``ValueError`` unless every primary and foreign key identifies exactly one row."""
        key_specs = [
            ("buyers", self.buyers, "buyer_key", 1),
            ("vendors", self.vendors, "vendor_key", 1),
            ("bid_versions", self.bid_versions, "bid_version_key", 1),
            ("offers", self.offers, "record_id", 1),
            ("buyers", self.bid_versions, "buyer_key", 0),
            ("bid_versions", self.offers, "bid_version_key", 0),
            ("vendors", self.bid_versions.dropna(subset="winner_key"), "winner_key", 0),
            ("vendors", self.offers.dropna(subset="vendor_key"), "vendor_key", 0),
        ]
        key_dfs = [
            df.select(F.lit(table), key, F.lit(is_primary))
            for table, df, key, is_primary in key_specs
        ]
        keys = reduce(lambda acc, df: acc.union(df), key_dfs).toDF(
            "table", "key", "holds"
        )
        counts = keys.groupBy("table", "key").agg(F.sum("holds").alias("rows"))
        if violation := counts.filter(F.col("rows") != 1).first():
            raise ValueError(
                f"{violation.table} has {violation.rows} rows for the key {violation.key}"
            )

    def joined(self) -> DataFrame:
        """Denormalize the tables back into the dataset, including each record's keys.

        The widest table is always joined last to avoid shuffling repeated copies of its columns.
        """
        versions = _join_with_salting(
            self.bid_versions,
            (_alias_as_winners(self.vendors), ["winner_key"]),
            (self.buyers, ["buyer_key"]),
        )
        rows = _join_with_salting(
            self.offers, (self.vendors, ["vendor_key"]), (versions, ["bid_version_key"])
        )
        dataset = rows.withColumn("normalized_vendor_name", F.col("vendor_name"))
        return dataset.select("record_id", *DATASET_FIELDS, *KEYS)


def _record_key() -> Column:
    return F.coalesce("record_id", F.lit(_NO_RECORD_ID))


def _with_bid_version_key(dataset: DataFrame) -> DataFrame:
    """Key each bid version by its lowest record id. Input partitioned by bid is not reshuffled."""
    bids = SkewAwareGroups(dataset, "bid_id", find_hot_keys(dataset, ["bid_id"]))
    version_cols = [name for name in _VERSION_FIELDS if name != "bid_id"]
    return bids.with_aggregates(
        {}, version_cols, {"bid_version_key": F.min(_record_key())}
    )


def _alias_as_winners(vendors: DataFrame) -> DataFrame:
    return vendors.toDF("winner_key", "winner_name")


def _join_with_salting(
    rows: DataFrame, *joins: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Left join each table on its join keys, salting the keys that are hot in ``rows``."""
    joined = rows
    for table, join_keys in joins:
        joined = lookup(
            joined, table, join_keys, "left", find_hot_keys(rows, join_keys)
        )
    return joined
