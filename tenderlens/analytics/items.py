"""Reports on the individual items parsed from comma-separated categories."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.dates import portal_time
from tenderlens.functions.text import item_names
from tenderlens.operators.bids import bids
from tenderlens.operators.columns import with_computed
from tenderlens.operators.listings import get_latest_listings
from tenderlens.workspace import materialize


def demand(listings: DataFrame) -> DataFrame:
    """Compute each item's bid counts, distinct buyer count and latest award time."""
    return (
        get_latest_listings(listings)
        .select(
            item_names("item_category").alias("items"),
            F.nullif("buyer_name", F.lit("")).alias("buyer_name"),
            portal_time("award_date").alias("award_time"),
        )
        .withColumn("item_name", F.explode("items"))
        .groupBy("item_name")
        .agg(
            F.count("*").alias("bids"),
            F.count_if(F.size("items") == 1).alias("sole_item_bids"),
            F.count_distinct("buyer_name").alias("buyers"),
            F.max("award_time").alias("last_award_time"),
        )
    )


def bundles(
    records: DataFrame, min_bids: int = 2, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find frequent itemsets of two or more items in multi-item bids."""
    items = with_computed(bids(records), items=item_names("item_category")).select(
        "items"
    )
    baskets = materialize(items.filter(F.size("items") >= 2))
    basket_count = baskets.count()
    min_count = max(min_bids, math.ceil(min_support * basket_count))
    # FPGrowth converts support back to a count; subtracting 0.5 avoids floating-point error there.
    support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), ",").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("bids"),
        (F.col("freq") / basket_count).alias("support"),
    )
